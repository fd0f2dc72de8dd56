"""The landing store shared by the streaming jobs.

Each micro-batch is checked once (``operators.feed.checked_messages``) and
written in three parts, all partitioned by batch id so that a replayed batch
overwrites exactly what it wrote before:

* ``messages``: one row per delivered message: ids, status, record count,
  the report dates its records carry and its quarantine reasons.
* ``records``: the typed records of valid messages.
* ``holders``: for each report date, the requested dates whose messages hold
  records of it.

Messages and records are also partitioned by requested date, holders by
report date.  A batch opens only the folders of the dates it touches, however
long the stream has run.

Later reads deduplicate by ``msg_id``, so a message delivered in two batches
counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.operators import feed as feed_ops
from casetrends.sinks.tables import overwrite_partitions, path_exists, read_folders

# Folder of the holders of records without a readable report date.
UNDATED = "none"


class LandedBatch:
    """What one landed micro-batch may have changed."""

    def __init__(self, report_dates: list[dt.date], undated: bool, req_dates: list[dt.date]):
        self.report_dates = report_dates
        self.undated = undated
        self.req_dates = req_dates


class FeedLanding:
    """Landed messages and records under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.messages_path = f"{self.root}/messages"
        self.records_path = f"{self.root}/records"
        self.holders_path = f"{self.root}/holders"
        self.quarantine_path = f"{self.root}/quarantine"
        self.bad_records_path = f"{self.root}/bad_records"

    # -- writing ---------------------------------------------------------
    def land(self, batch: DataFrame, batch_id: int) -> "LandedBatch":
        """Land one micro-batch; return the keys it may have changed.

        Changed report dates are those carried by any version of any page
        that received a valid message in this batch; ``undated`` tells
        whether any of those versions has records without a readable date.
        Both lists are bounded by the calendar.
        """
        checked = feed_ops.checked_messages(batch).persist()
        try:
            records = feed_ops.message_records(checked)
            bad = records.select("msg_id", F.explode("bad_fields").alias("field")) \
                .groupBy("msg_id", "field").agg(F.count(F.lit(1)).alias("n")) \
                .groupBy("msg_id").agg(F.collect_list(F.struct(
                    F.concat(F.lit("record:"), F.col("field")).alias("reason"),
                    F.col("n"))).alias("record_reasons"))
            dates = records.groupBy("msg_id").agg(
                F.collect_set("report_date").alias("report_dates"),
                F.max(F.col("report_date").isNull()).alias("undated"))
            broken = ~F.col("status").isin("ok", "empty")
            reasons = F.when(broken, F.array(F.struct(F.col("status").alias("reason"),
                                                      F.lit(1).cast("bigint").alias("n")))) \
                .otherwise(F.coalesce(F.col("record_reasons"),
                                      F.array().cast("array<struct<reason:string,n:bigint>>")))
            index = checked.join(dates, "msg_id", "left").join(bad, "msg_id", "left").select(
                "msg_id", "req_date", "page_no", "published_at", "deliveries", "status",
                "record_count",
                F.coalesce("report_dates", F.array().cast("array<date>")).alias("report_dates"),
                F.coalesce("undated", F.lit(False)).alias("undated"),
                reasons.alias("reasons"), F.lit(batch_id).alias("batch_id"))
            overwrite_partitions(index, self.messages_path, ["req_date", "batch_id"])
            holders = records.select(
                F.coalesce(F.col("report_date").cast("string"), F.lit(UNDATED)).alias("holds"),
                "req_date", F.lit(batch_id).alias("batch_id")).distinct()
            overwrite_partitions(holders, self.holders_path, ["holds", "batch_id"])
            overwrite_partitions(records.withColumn("batch_id", F.lit(batch_id)),
                                 self.records_path, ["req_date", "batch_id"])
            overwrite_partitions(records.where(F.size("bad_fields") > 0)
                                 .withColumn("batch_id", F.lit(batch_id)),
                                 self.bad_records_path, ["batch_id"])
            overwrite_partitions(
                checked.where(broken).select("msg_id", "req_date", "page_no", "published_at",
                                             "status", "data")
                .withColumn("batch_id", F.lit(batch_id)), self.quarantine_path, ["batch_id"])
            pages = checked.where(F.col("status") == "ok").select("req_date", "page_no").distinct().collect()
            req_dates = sorted(r["req_date"] for r in
                               checked.select("req_date").distinct().collect())
        finally:
            checked.unpersist()
        if not pages:
            return LandedBatch([], False, req_dates)
        versions = self.messages(sorted({p["req_date"] for p in pages})).join(
            self.spark.createDataFrame(pages), ["req_date", "page_no"], "left_semi")
        touched = versions.select(F.explode("report_dates").alias("d")).distinct()
        undated = versions.where("undated").limit(1).count() > 0
        return LandedBatch(sorted(r["d"] for r in touched.collect()), undated, req_dates)

    # -- reading ---------------------------------------------------------
    def messages(self, req_dates: list[dt.date] | None = None) -> DataFrame:
        """Landed messages, one row per msg_id, optionally only of some requested dates."""
        raw = read_folders(self.spark, self.messages_path, "req_date", req_dates) if req_dates else None
        if raw is None:
            raw = self.spark.read.parquet(self.messages_path).where(F.lit(req_dates is None))
        return raw.groupBy("msg_id").agg(*[F.any_value(c).alias(c) for c in (
            "req_date", "page_no", "published_at", "status", "record_count", "report_dates",
            "undated", "reasons")])

    def records(self, req_dates: list[dt.date] | None = None) -> DataFrame:
        """Landed records, optionally only of some requested dates."""
        raw = read_folders(self.spark, self.records_path, "req_date", req_dates) if req_dates else None
        if raw is None:
            raw = self.spark.read.parquet(self.records_path).where(F.lit(req_dates is None))
        return raw.dropDuplicates(["msg_id", "position"]).drop("batch_id")

    def report_dates(self) -> list[dt.date]:
        """Every report date that landed records carry; bounded by the calendar."""
        if not path_exists(self.spark, self.holders_path):
            return []
        held = self.spark.read.parquet(self.holders_path).select(F.col("holds").cast("string")).distinct()
        return sorted(dt.date.fromisoformat(r["holds"]) for r in held.collect() if r["holds"] != UNDATED)

    def current_records(self, report_dates: list[dt.date], undated: bool = False) -> DataFrame:
        """Records of current messages that carry some report dates, with ``undated`` also none."""
        held = read_folders(self.spark, self.holders_path, "holds", [*report_dates, *([UNDATED] if undated else [])])
        req_dates = [r["req_date"] for r in held.select("req_date").distinct().collect()] if held else []
        current = feed_ops.current_versions(self.messages(req_dates))
        keep = F.col("report_date").isin(report_dates) if report_dates else F.lit(False)
        if undated:
            keep = keep | F.col("report_date").isNull()
        return self.records(req_dates).where(keep).join(current.select("msg_id"), "msg_id", "left_semi")
