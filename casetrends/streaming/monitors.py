"""Streams that watch the feed: volume per hour, absent pages and unmatched messages.

Messages arrive in any order and long after their day, so nothing here depends on a watermark, which
would drop them.  Each batch lands its rows by day; then the days whose result the batch may have
changed are worked out again from the landed rows and replace their partition.  A batch therefore
reads a few days, however long the stream has run, and a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.dates import as_date, utc_day, utc_hour
from casetrends.operators.feed import checked_messages
from casetrends.plans.common import table_dir
from casetrends.session import apply_job_conf
from casetrends.sinks.tables import (create_if_absent, overwrite_dates, overwrite_partitions, path_exists, read_folders,
                                     read_partitioned, read_present)
from casetrends.sources.tables import read_fetch_attempts, stream_table

FIRST_DATE = "2021-04-05"
DAY = dt.timedelta(days=1)


class LandedDays:
    """Rows taken from a stream, in one folder per day and batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def land(self, rows: DataFrame, batch_id: int) -> list[dt.date]:
        """Stores the rows of a batch (column ``day``) and returns their days."""
        rows = rows.withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            overwrite_partitions(rows, self.path, ["day", "batch_id"])
            return sorted(r["day"] for r in rows.select("day").distinct().collect())
        finally:
            rows.unpersist()

    def read(self, days: list[dt.date]) -> DataFrame | None:
        """The rows of some days, None if there are none."""
        return read_folders(self.spark, self.path, "day", days)


def _run(stream: DataFrame, root: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Processes everything that has arrived, then stops; the checkpoint knows what was processed."""
    (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


HOURLY = schemas.struct(("hour", schemas.TS), ("deliveries", schemas.L), ("messages", schemas.L), ("broken", schemas.L),
                        ("records", schemas.L), ("day", schemas.D))


def stream_hourly_volume(spark: SparkSession, data_dir: str, warehouse: str | None = None, topic_dir: str | None = None,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries, messages, broken ones and records per hour of publishing, each message once."""
    apply_job_conf(spark)
    root = table_dir(spark, data_dir, "streams/stream_hourly_volume", warehouse)
    table, landed = f"{root}/volume", LandedDays(spark, f"{root}/landed")
    create_if_absent(spark, table, HOURLY, ["day"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = checked_messages(batch).select(
            utc_day(F.col("published_at")).alias("day"), utc_hour(F.col("published_at")).alias("hour"), "msg_id", "deliveries",
            "status", F.when(F.col("status") == "ok", F.col("record_count")).otherwise(0).alias("records"))
        days = landed.land(rows, batch_id)
        if not days:
            return
        once = landed.read(days).groupBy("day", "hour", "msg_id").agg(
            F.sum("deliveries").alias("deliveries"), F.any_value("status").alias("status"), F.any_value("records").alias("records"))
        volume = once.groupBy("day", "hour").agg(
            F.sum("deliveries").alias("deliveries"), F.count("*").alias("messages"),
            F.count_if(~F.col("status").isin("ok", "empty")).alias("broken"), F.sum("records").alias("records"))
        overwrite_partitions(volume, table, ["day"], cluster_by=[])

    _run(stream_table(spark, topic_dir or data_dir, "feed_messages", file_glob, max_files_per_trigger), root, on_batch)
    return read_partitioned(spark, table, HOURLY).drop("day")


ABSENT = schemas.struct(("req_date", schemas.D), ("page_no", schemas.I), ("alert_at", schemas.TS))


def stream_absent_page_alerts(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                              topic_dir: str | None = None, file_glob: str | None = None, first_date=FIRST_DATE,
                              hours: int = 48, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requested pages without a usable message ``hours`` after their report date ended.

    The latest publishing time of any message is the stream's clock.  Once it passes a date's hour,
    the absent pages of that date become alerts, whether or not anything ever arrives for them.  A
    message that was published in time but read later takes its alert back.
    """
    apply_job_conf(spark)
    root = table_dir(spark, data_dir, "streams/stream_absent_page_alerts", warehouse)
    table, clock, landed = f"{root}/alerts", f"{root}/clock", LandedDays(spark, f"{root}/landed")
    create_if_absent(spark, table, ABSENT, ["req_date"])
    expected = (read_fetch_attempts(spark, data_dir).where(F.col("req_date") >= F.lit(as_date(first_date)))
                .select("req_date", "page_no").distinct())
    alert_at = F.timestamp_micros((F.unix_date("req_date").cast("long") + 1) * 86_400_000_000 + hours * 3_600_000_000)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("published_at").alias("latest"), F.lit(batch_id).alias("batch_id"))
        overwrite_partitions(latest, clock, ["batch_id"])
        arrived = checked_messages(batch).where("status = 'ok'").groupBy(F.col("req_date").alias("day"), "page_no").agg(
            F.min("published_at").alias("first_at"))
        touched = landed.land(arrived, batch_id)
        now = spark.read.parquet(clock).agg(F.max("latest").alias("now"))
        due = [r["req_date"] for r in expected.select("req_date").distinct().join(F.broadcast(now), alert_at <= F.col("now")).collect()]
        dates = [d for d in due if d in touched or not path_exists(spark, f"{table}/req_date={d}")]
        if not dates:
            return
        alerts = expected.where(F.col("req_date").isin(dates)).withColumn("alert_at", alert_at)
        pages = landed.read(dates)
        if pages is not None:
            pages = pages.select(F.col("day").alias("req_date"), "page_no", "first_at")
            alerts = alerts.join(pages, (alerts["req_date"] == pages["req_date"]) & (alerts["page_no"] == pages["page_no"])
                                 & (F.col("first_at") <= F.col("alert_at")), "left_anti")
        overwrite_dates(alerts, table, "req_date", dates, cluster_by=[])

    _run(stream_table(spark, topic_dir or data_dir, "feed_messages", file_glob, max_files_per_trigger), root, on_batch)
    return read_present(spark, table, ABSENT)


UNMATCHED = schemas.struct(("issue", schemas.S), ("attempt_id", schemas.L), ("msg_id", schemas.L), ("req_date", schemas.D),
                           ("page_no", schemas.I), ("at", schemas.TS), ("day", schemas.D))


def unmatched(rows: DataFrame) -> DataFrame:
    """Logged attempts and messages without a partner of the same msg_id within 24 hours.

    ``rows`` holds both kinds; messages have no ``attempt_id``.
    """
    rows = rows.dropDuplicates(["attempt_id", "msg_id"])
    attempts, messages = rows.where("attempt_id is not null"), rows.where("attempt_id is null")

    def without(side: DataFrame, other: DataFrame, issue: str) -> DataFrame:
        partner = other.select(F.col("msg_id").alias("partner"), F.col("at").alias("partner_at"))
        near = F.abs(F.unix_micros("at") - F.unix_micros("partner_at")) <= 86_400_000_000
        return side.join(partner, (F.col("msg_id") == F.col("partner")) & near, "left_anti").withColumn("issue", F.lit(issue))
    return without(attempts, messages, "undelivered").unionByName(without(messages, attempts, "unlogged"))


def stream_publish_matching(spark: SparkSession, data_dir: str, warehouse: str | None = None, topic_dir: str | None = None,
                            file_glob: str | None = None, first_date=FIRST_DATE,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """What is left over when the publisher's log and the message stream are matched as both arrive.

    Partners lie within a day of each other, so new rows can only change their own day and its
    neighbours.
    """
    apply_job_conf(spark)
    root = table_dir(spark, data_dir, "streams/stream_publish_matching", warehouse)
    table, landed = f"{root}/unmatched", LandedDays(spark, f"{root}/landed")
    create_if_absent(spark, table, UNMATCHED, ["day"])
    attempts = (stream_table(spark, data_dir, "fetch_attempts", None, max_files_per_trigger)
                .where(F.col("msg_id").isNotNull() & (F.col("req_date") >= F.lit(as_date(first_date))))
                .select("attempt_id", "msg_id", "req_date", "page_no", F.col("attempted_at").alias("at")))
    messages = (stream_table(spark, topic_dir or data_dir, "feed_messages", file_glob, max_files_per_trigger)
                .select(F.lit(None).cast("long").alias("attempt_id"), "msg_id", "req_date", "page_no",
                        F.col("published_at").alias("at")))

    def around(days: list[dt.date]) -> list[dt.date]:
        return sorted({d + k * DAY for d in days for k in (-1, 0, 1)})

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        days = landed.land(batch.withColumn("day", utc_day(F.col("at"))), batch_id)
        if days:
            changed = around(days)
            left = unmatched(landed.read(around(changed))).where(F.col("day").isin(changed))
            overwrite_dates(left.select(*UNMATCHED.names), table, "day", changed, cluster_by=["msg_id"])

    _run(attempts.unionByName(messages), root, on_batch)
    return read_present(spark, table, UNMATCHED).drop("day")
