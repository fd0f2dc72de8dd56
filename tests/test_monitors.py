"""Monitoring streams equal a batch recomputation, in whatever order files arrive and after restarts."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from casetrends.operators.feed import checked_messages
from casetrends.plans.reference_sql import PUBLISH_MATCHING_SQL
from casetrends.sources.tables import read_feed_messages, read_fetch_attempts
from casetrends.streaming import monitors
from casetrends.testing import duckdb_rows, normalized


def rows(df):
    return normalized(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def topic(sf001, tmp_path_factory):
    """The message table in five files without order, one of them delivered twice."""
    folder = tmp_path_factory.mktemp("topic")
    messages = pd.read_parquet(f"{sf001}/feed_messages.parquet").sample(frac=1, random_state=1)
    for i in range(6):
        messages.iloc[i % 5::5].to_parquet(folder / f"{i}.parquet", index=False)
    return str(folder)


def twice(job, spark, folder, topic, scratch):
    """The result over files read one by one, which a second run must not change."""
    options = dict(warehouse=scratch, topic_dir=topic, file_glob="*.parquet", max_files_per_trigger=1)
    first = rows(job(spark, folder, **options))
    assert rows(job(spark, folder, **options)) == first
    return first


def test_volume_per_hour(spark, sf001, topic, scratch):
    delivered = spark.read.parquet(topic)
    hour = F.date_trunc("hour", "published_at").alias("hour")
    checked = checked_messages(delivered)
    wanted = delivered.groupBy(hour).agg(F.count("*").alias("deliveries")).join(checked.groupBy(hour).agg(
        F.count("*").alias("messages"), F.count_if(~F.col("status").isin("ok", "empty")),
        F.sum(F.when(F.col("status") == "ok", F.col("record_count")).otherwise(0))), "hour")
    assert twice(monitors.stream_hourly_volume, spark, sf001, topic, scratch) == rows(wanted)


def test_alerts_for_absent_pages(spark, sf001, topic, scratch):
    expected = read_fetch_attempts(spark, sf001).where("req_date >= '2021-04-05'").select("req_date", "page_no").distinct()
    alerts = expected.withColumn("alert_at", F.date_add("req_date", 3).cast("timestamp"))
    messages = checked_messages(read_feed_messages(spark, sf001))
    now = messages.agg(F.max("published_at")).first()[0]
    ok = messages.where("status = 'ok'").groupBy("req_date", "page_no").agg(F.min("published_at").alias("first"))
    wanted = alerts.where(F.col("alert_at") <= F.lit(now)).join(ok, ["req_date", "page_no"], "left") \
        .where("first is null or first > alert_at").drop("first")
    got = twice(monitors.stream_absent_page_alerts, spark, sf001, topic, scratch)
    assert got == rows(wanted) and got


def test_left_over_attempts_and_messages(spark, sf001, topic, scratch):
    got = twice(monitors.stream_publish_matching, spark, sf001, topic, scratch)
    assert got == normalized(duckdb_rows(sf001, PUBLISH_MATCHING_SQL)[1]) and got
