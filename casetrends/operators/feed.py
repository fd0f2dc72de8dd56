"""Message-level operators: delivery dedup, validation, versions and records.

A message is one page of one report date.  Redeliveries repeat a row with
the same ``msg_id``; replays resend identical data under a new id; a
corrected page arrives later under a new id.  For each (req_date, page_no)
the current version is the valid ('ok') message with the latest
``published_at``, then the greatest ``msg_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.messages import decode_message

RECORD_COLUMNS = [f.name for f in schemas.TYPED_RECORD.fields if f.name != "bad_fields"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per msg_id with its number of deliveries.

    Rows with the same msg_id are copies, so any one of them stands for all.
    """
    return messages.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.any_value("published_at").alias("published_at"),
        F.any_value("req_date").alias("req_date"),
        F.any_value("page_no").alias("page_no"),
        F.any_value("data").alias("data"))


def checked_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages with ``status``, ``record_count`` and typed ``records``."""
    distinct = distinct_messages(messages)
    decoded = distinct.withColumn("decoded", decode_message(F.col("data")))
    return decoded.select("msg_id", "req_date", "page_no", "published_at", "deliveries",
                          "data", F.col("decoded.status").alias("status"),
                          F.col("decoded.record_count").alias("record_count"),
                          F.col("decoded.records").alias("records"))


def current_versions(checked: DataFrame) -> DataFrame:
    """(req_date, page_no, msg_id, published_at) of each page's current 'ok' message."""
    ok = checked.where(F.col("status") == "ok")
    best = ok.groupBy("req_date", "page_no").agg(
        F.max(F.struct("published_at", "msg_id")).alias("v"))
    return best.select("req_date", "page_no", F.col("v.msg_id").alias("msg_id"),
                       F.col("v.published_at").alias("published_at"))


def message_records(checked: DataFrame) -> DataFrame:
    """One row per record of every 'ok' message, with its 0-based position."""
    ok = checked.where(F.col("status") == "ok")
    exploded = ok.select("msg_id", "req_date", "page_no", "published_at",
                         F.posexplode("records").alias("position", "r"))
    return exploded.select("msg_id", F.col("position").cast("int"), "req_date", "page_no",
                           "published_at", *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS],
                           F.col("r.bad_fields").alias("bad_fields"))


def current_records(checked: DataFrame) -> DataFrame:
    """Records of the current message of every page."""
    current = current_versions(checked).select("msg_id")
    return message_records(checked).join(current, "msg_id", "left_semi")


def live_rows(records: DataFrame) -> DataFrame:
    """One row per (uid, report_date) from current records.

    When several records qualify, the record from the message published
    last, then the greatest msg_id, then the lowest position wins.
    """
    usable = records.where(F.col("uid").isNotNull() & F.col("report_date").isNotNull())
    carried = ["country_code", "fips", "county", "state", "combined_name", "population",
               "confirmed", "deaths", "confirmed_daily", "deaths_daily"]
    best = usable.groupBy("uid", "report_date").agg(F.max(F.struct(
        F.col("published_at"), F.col("msg_id"), F.negative("position").alias("neg"),
        *[F.col(c) for c in carried])).alias("b"))
    return best.select("uid", "report_date", F.col("b.msg_id").alias("msg_id"),
                       *[F.col(f"b.{c}").alias(c) for c in carried])
