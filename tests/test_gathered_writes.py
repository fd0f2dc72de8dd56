"""Tables stored by report date: one shuffle lies between the landed records and the files."""

import pytest
from pyspark.sql import functions as F

from casetrends.operators import county
from casetrends.plans import archive, versions
from casetrends.sources.tables import read_county_reports
from casetrends.streaming import jobs


class Stored(Exception):
    """Ends a job at its first write."""


@pytest.mark.parametrize("module, job", [
    (jobs, "stream_county_upsert"),
    (archive, "county_csv_archive"),
    (versions, "county_version_history"),
])
def test_rows_are_shuffled_once_before_they_are_stored(spark, sf001, scratch, monkeypatch, module, job):
    shuffles = []

    def store(df, path, partition_by, cluster_by=None, **others):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffles.append(plan.count("Exchange ") + (cluster_by is not None))
        raise Stored
    monkeypatch.setattr(module, "overwrite_partitions", store)
    with pytest.raises(Stored):
        getattr(module, job)(spark, sf001, scratch)
    assert shuffles == [1]


def test_tasks_follow_the_rows_and_hold_whole_reports(spark, sf001, monkeypatch):
    monkeypatch.setattr(county, "ROWS_PER_TASK", 200)
    reports = read_county_reports(spark, sf001)
    gathered = county.gathered_by_date(reports).withColumn("task", F.spark_partition_id()).cache()
    sizes = [r["count"] for r in gathered.groupBy("task").count().collect()]
    assert len(sizes) > reports.count() // 400 and max(sizes) < 1000
    assert gathered.groupBy("uid", "report_date").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0
