"""Streaming jobs equal a batch recomputation, whatever the arrival order, replays or restarts."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.operators import feed as feed_ops
from casetrends.operators.history import rollup_state_daily
from casetrends.plans import feed as feed_plans
from casetrends.sources.tables import read_county_reports, read_state_geo
from casetrends.streaming import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(map(str, t)))


@pytest.fixture(scope="module")
def topic(odd, tmp_path_factory):
    """The odd message table cut into files that arrive out of order, with redeliveries."""
    folder = tmp_path_factory.mktemp("topic")
    msgs = pd.read_parquet(os.path.join(odd, "feed_messages.parquet"))
    msgs = msgs.sample(frac=1.0, random_state=3).reset_index(drop=True)
    parts = [msgs.iloc[i::4] for i in range(4)] + [msgs.iloc[:5]]
    for i, part in enumerate(parts):
        part.to_parquet(folder / f"part-{i:03d}.parquet", index=False)
    return str(folder), pd.concat(parts)


def batch_messages(spark, topic):
    folder, _ = topic
    return spark.read.schema(schemas.FEED_MESSAGES).parquet(folder)


def run(job, spark, sf001, topic, warehouse, **kw):
    folder, _ = topic
    return job(spark, sf001, warehouse=warehouse, topic_dir=folder, file_glob="*.parquet",
               max_files_per_trigger=1, **kw)


def test_ingest_equals_batch_and_restart_is_idempotent(spark, sf001, topic, scratch):
    checked = feed_ops.checked_messages(batch_messages(spark, topic))
    expected = rows(feed_ops.current_records(checked).select(*jobs.INGEST_COLUMNS))
    first = rows(run(jobs.feed_stream_ingest, spark, sf001, topic, scratch))
    assert first == expected
    assert rows(run(jobs.feed_stream_ingest, spark, sf001, topic, scratch)) == expected


def live(spark, topic):
    return feed_ops.live_rows(feed_ops.current_records(
        feed_ops.checked_messages(batch_messages(spark, topic))))


def test_national_and_state_tables(spark, sf001, topic, scratch):
    lv = live(spark, topic)
    national = lv.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("counties"),
        F.coalesce(F.sum("confirmed_daily"), F.lit(0)).cast("bigint").alias("confirmed_daily"),
        F.coalesce(F.sum("deaths_daily"), F.lit(0)).cast("bigint").alias("deaths_daily"))
    assert rows(run(jobs.stream_national_totals, spark, sf001, topic, scratch)) == rows(national)
    assert rows(run(jobs.stream_state_daily_upsert, spark, sf001, topic, scratch)) == \
        rows(rollup_state_daily(lv))


def test_quarantine_counts_and_late_pages(spark, sf001, topic, scratch):
    checked = feed_ops.checked_messages(batch_messages(spark, topic))
    msg_reasons = checked.where(~F.col("status").isin("ok", "empty")) \
        .groupBy("req_date", F.col("status").alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    rec_reasons = feed_ops.message_records(checked) \
        .select("req_date", F.explode("bad_fields").alias("f")) \
        .groupBy("req_date", F.concat(F.lit("record:"), F.col("f")).alias("reason")) \
        .agg(F.count(F.lit(1)).alias("n"))
    expected = msg_reasons.unionByName(rec_reasons)
    assert rows(run(jobs.stream_quarantine_counts, spark, sf001, topic, scratch)) == \
        rows(expected)
    lag = feed_plans.arrival_lag(checked).where("lag_hours > 48") \
        .select("req_date", "page_no", "first_ok_at", "lag_hours")
    assert rows(run(jobs.stream_late_page_alerts, spark, sf001, topic, scratch)) == rows(lag)


def made_up_message(msg_id, published, req_date, page_no, records):
    """A made-up feed message: base64 of a JSON array of county records."""
    import base64
    import json

    data = base64.b64encode(json.dumps(records).encode("utf-8")).decode("ascii")
    return {"msg_id": msg_id, "published_at": pd.Timestamp(published, tz="UTC"),
            "req_date": pd.Timestamp(req_date).date(), "page_no": page_no, "data": data}


def test_a_date_emptied_by_a_correction_disappears(spark, sf001, scratch, tmp_path):
    """Version 2 of a page moves its only records from 2021-04-10 to 2021-04-11."""
    import datetime as dt

    def rec(uid, day, cases):
        return {"uid": uid, "state": "Made Up", "county": f"C{uid}", "population": 100,
                "date": f"{day}T00:00:00.000Z", "confirmed": 5, "deaths": 0,
                "confirmed_daily": cases, "deaths_daily": 0}

    first = [made_up_message(1, "2021-04-11 06:00", "2021-04-10", 0,
                             [rec(7, "2021-04-10", 3), rec(8, "2021-04-10", 4)])]
    second = [made_up_message(2, "2021-04-12 06:00", "2021-04-10", 0,
                              [rec(7, "2021-04-11", 3), rec(8, "2021-04-11", 4)])]
    folder = tmp_path / "topic"
    folder.mkdir()
    as_us = {"published_at": "datetime64[us, UTC]", "page_no": "int32"}
    pd.DataFrame(first).astype(as_us).to_parquet(folder / "a.parquet", index=False)
    kw = dict(warehouse=scratch, topic_dir=str(folder), file_glob="*.parquet")
    dates = lambda df, col: {r[col] for r in df.collect()}
    assert dates(jobs.stream_national_totals(spark, sf001, **kw), "report_date") == \
        {dt.date(2021, 4, 10)}
    assert dates(jobs.stream_state_daily_upsert(spark, sf001, **kw), "date") == \
        {dt.date(2021, 4, 10)}
    assert dt.date(2021, 4, 10) in dates(jobs.feed_stream_ingest(spark, sf001, **kw),
                                         "report_date")
    pd.DataFrame(second).astype(as_us).to_parquet(folder / "b.parquet", index=False)
    assert dates(jobs.stream_national_totals(spark, sf001, **kw), "report_date") == \
        {dt.date(2021, 4, 11)}
    assert dates(jobs.stream_state_daily_upsert(spark, sf001, **kw), "date") == \
        {dt.date(2021, 4, 11)}
    assert dates(jobs.feed_stream_ingest(spark, sf001, **kw), "report_date") == \
        {dt.date(2021, 4, 11)}
    merged = jobs.stream_county_upsert(spark, sf001, **kw)
    assert merged.where("uid IN (7, 8)").select("report_date").distinct().collect()[0][0] == \
        dt.date(2021, 4, 11)


def test_stream_writes_quarantined_messages_and_records(spark, sf001, topic, scratch):
    run(jobs.stream_quarantine_counts, spark, sf001, topic, scratch)
    root = scratch + "/streams/stream_quarantine_counts/landing"
    checked = feed_ops.checked_messages(batch_messages(spark, topic))
    broken = {r["msg_id"] for r in checked.where(~F.col("status").isin("ok", "empty"))
              .select("msg_id").collect()}
    stored = spark.read.parquet(root + "/quarantine")
    assert {r["msg_id"] for r in stored.select("msg_id").distinct().collect()} == broken
    assert stored.where(F.col("status").isNull()).count() == 0
    bad = feed_ops.message_records(checked).where(F.size("bad_fields") > 0)
    landed = spark.read.parquet(root + "/bad_records").dropDuplicates(["msg_id", "position"])
    assert landed.count() == bad.count()


@pytest.mark.parametrize("job", [jobs.stream_county_upsert, jobs.daily_refresh_stream])
def test_failed_write_of_the_marks_loses_no_live_rows(spark, sf001, topic, scratch, monkeypatch, tmp_path_factory, job):
    """The archive gains rows of a streamed date, and the run that takes them over dies at its last write."""
    before, after, fresh = (str(tmp_path_factory.mktemp(name)) for name in ("before", "after", "fresh"))
    landed = read_county_reports(spark, sf001)
    late = landed.where("date >= '2021-04-04'").withColumn("date", F.lit("2021-04-06"))
    for folder, reports in ((before, landed), (after, landed.unionByName(late))):
        reports.write.parquet(f"{folder}/county_reports.parquet")
        read_state_geo(spark, sf001).write.parquet(f"{folder}/state_geo.parquet")
    run_job = lambda data, warehouse: job(spark, data, warehouse=warehouse, topic_dir=topic[0], file_glob="*.parquet")
    run_job(before, scratch)
    real = jobs.overwrite_table

    def failing(df, path, *args):
        real(df.limit(0), path, *args)
        os.remove(f"{path}/_SUCCESS")
        raise RuntimeError("simulated loss while the marks are written")

    monkeypatch.setattr(jobs, "overwrite_table", failing)
    with pytest.raises(RuntimeError):
        run_job(after, scratch)
    monkeypatch.setattr(jobs, "overwrite_table", real)
    assert rows(run_job(after, scratch)) == rows(run_job(after, fresh))
