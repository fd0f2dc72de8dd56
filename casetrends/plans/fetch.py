"""Publisher request-log jobs: retries, unpublished pages, reconciliation, error rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.functions.dates import hours_after_day_end, utc_hour
from casetrends.functions.indices import safe_ratio
from casetrends.plans.feed import checked, stored_checks
from casetrends.session import apply_job_conf
from casetrends.sources.tables import read_feed_messages, read_fetch_attempts

OK_STATUS = 200


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_fetch_attempts(spark, data_dir)


def fetch_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested date and page: requests needed and hours until data first arrived."""
    a = _attempts(spark, data_dir)
    ok = F.col("http_status") == OK_STATUS
    per = a.groupBy("req_date", "page_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("http_status").isNull() | (F.col("http_status") != OK_STATUS), 1))
        .alias("failures"),
        F.count(F.when(ok & (F.col("n_records") == 0), 1)).alias("empties"),
        F.min(F.when(ok & (F.col("n_records") > 0), F.col("attempted_at"))).alias("first_data_at"),
        F.max(F.col("msg_id").isNotNull()).alias("published"))
    return per.select("req_date", "page_no", "attempts", "failures", "empties", "first_data_at",
                      hours_after_day_end(F.col("first_data_at"), F.col("req_date"))
                      .alias("hours_to_data"), "published")


def unpublished_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages never published, with the outcome of their last request."""
    a = _attempts(spark, data_dir)
    per = a.groupBy("req_date", "page_no").agg(
        F.count(F.lit(1)).alias("attempts"), F.count("msg_id").alias("published"),
        F.max(F.struct("attempted_at", "attempt_id", "http_status", "n_records")).alias("last"))
    return per.where(F.col("published") == 0).select(
        "req_date", "page_no", "attempts", F.col("last.attempted_at").alias("last_attempt_at"),
        F.col("last.http_status").alias("last_status"),
        F.col("last.n_records").alias("last_n_records"))


def fetch_message_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged messages missing from the stream, filed elsewhere, or with other counts."""
    a = _attempts(spark, data_dir).where(F.col("msg_id").isNotNull())
    raw = read_feed_messages(spark, data_dir)
    bounds = raw.agg(F.min("req_date").alias("lo"), F.max("req_date").alias("hi")) \
        .withColumn("one", F.lit(1))
    in_range = a.withColumn("one", F.lit(1)).join(F.broadcast(bounds), "one") \
        .where(F.col("req_date").between(F.col("lo"), F.col("hi")))
    msgs = checked(spark, data_dir).select(
        "msg_id", F.col("req_date").alias("m_date"), F.col("page_no").alias("m_page"), "status",
        "record_count")
    joined = in_range.join(msgs, "msg_id", "left")
    issue = (F.when(F.col("status").isNull(), F.lit("missing"))
             .when((F.col("m_date") != F.col("req_date")) | (F.col("m_page") != F.col("page_no")),
                   F.lit("misfiled"))
             .when((F.col("status") != "ok")
                   | ~F.col("record_count").eqNullSafe(F.col("n_records").cast("bigint")),
                   F.lit("count_mismatch")))
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "attempt_id", "msg_id", "req_date", "page_no", "n_records", "record_count", "issue")


def fetch_hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request volume and error rate of the publisher."""
    a = _attempts(spark, data_dir)
    per = a.groupBy(utc_hour(F.col("attempted_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("http_status").isNull() | (F.col("http_status") != OK_STATUS), 1))
        .alias("errors"),
        F.count(F.when(F.col("http_status").isNull(), 1)).alias("timeouts"),
        F.count(F.when((F.col("http_status") == OK_STATUS) & (F.col("n_records") == 0), 1))
        .alias("empties"))
    return per.withColumn("error_rate", safe_ratio(F.col("errors"), F.col("attempts")))


def stream_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per streamed date: requested pages, pages with a valid message, and the missing ones.

    Missing pages come from an anti-join; only those (normally few) are
    gathered into the per-date array.
    """
    msgs = stored_checks(spark, data_dir)
    dates = msgs.select("req_date").distinct()
    expected = _attempts(spark, data_dir).select("req_date", "page_no").distinct() \
        .join(dates, "req_date", "left_semi")
    landed = msgs.where(F.col("status") == "ok").select("req_date", "page_no").distinct()
    missing = expected.join(landed, ["req_date", "page_no"], "left_anti") \
        .groupBy("req_date").agg(F.sort_array(F.collect_list("page_no")).alias("missing_pages"))
    e = expected.groupBy("req_date").agg(F.count(F.lit(1)).alias("expected_pages"))
    l_ = landed.groupBy("req_date").agg(F.count(F.lit(1)).alias("landed_pages"))
    out = dates.join(e, "req_date", "left").join(l_, "req_date", "left") \
        .join(missing, "req_date", "left")
    missing_pages = F.coalesce(F.col("missing_pages"), F.array().cast("array<int>"))
    return out.select("req_date", F.coalesce("expected_pages", F.lit(0)).alias("expected_pages"),
                      F.coalesce("landed_pages", F.lit(0)).alias("landed_pages"),
                      missing_pages.alias("missing_pages"),
                      (F.size(missing_pages) == 0).alias("complete"))
