"""Plan checks: pushdown, broadcasts, partition pruning and no Python in the hot path."""

import datetime as dt

from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.plans import archive, models, snapshots
from casetrends.sinks.tables import read_present


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_date_range_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(archive.county_extract(spark, sf001, "2021-04-01", "2021-04-04"), capsys)
    assert "GreaterThanOrEqual(date,2021-04-01)" in text
    assert "LessThan(date,2021-04-05)" in text


def test_snapshot_plan_broadcasts_the_lookup_and_stays_in_the_jvm(spark, sf001, capsys):
    text = plan_text(snapshots.state_snapshot_query(spark, sf001), capsys)
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_history_pruning_by_date(spark, sf001, scratch, capsys):
    archive.state_history_load(spark, sf001, warehouse=scratch)
    stored = read_present(spark, scratch + "/state_history", schemas.STATE_HISTORY) \
        .where(F.col("date") == dt.date(2021, 4, 4))
    text = plan_text(stored, capsys)
    assert "PartitionFilters: [isnotnull(date" in text and "2021-04-04" in text


def test_current_rows_read_only_needed_columns(spark, sf001, capsys):
    from casetrends.plans.common import current_rows
    from casetrends.operators.county import HISTORY_CARRY

    text = plan_text(current_rows(spark, sf001, HISTORY_CARRY), capsys)
    schema_line = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "county" not in schema_line and "combined_name" not in schema_line
    assert "fips" not in schema_line


def test_window_jobs_read_only_the_dates_of_the_window(spark, sf001, capsys):
    from casetrends.plans.common import window_rows

    text = plan_text(window_rows(spark, sf001, "2021-04-04"), capsys)
    assert "GreaterThanOrEqual(date,2021-03-22)" in text and "LessThan(date,2021-04-05)" in text


def test_live_rows_decode_messages_once(spark, sf001, capsys):
    from casetrends.plans.feed import live_county_rows

    assert "ArrowEvalPython" not in plan_text(live_county_rows(spark, sf001), capsys)


def test_anomaly_scores_read_the_archive_once(spark, sf001, capsys):
    models.county_anomaly_scores(spark, sf001).explain()
    assert capsys.readouterr().out.count("FileScan") == 1
