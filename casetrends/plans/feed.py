"""Feed jobs: message checks, versions, live rows, publishing and the day snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrends.functions.dates import (as_date, day_spine, hours_after_day_end, report_date_of,
                                        report_text_between)
from casetrends.functions.messages import KNOWN_FIELDS, encode_records, field_types
from casetrends.operators import feed as feed_ops
from casetrends.operators.geo import trim_spaces
from casetrends.operators.history import rollup_state_daily
from casetrends.operators.ranking import positions
from casetrends.operators.snapshot import snapshot_columns, state_snapshot
from casetrends.plans.common import current_rows, lookup, table_dir, window_history
from casetrends.session import apply_job_conf, ensure_checkpoint_dir
from casetrends.sinks.tables import overwrite_partitions, overwrite_table
from casetrends.sources.tables import read_county_reports, read_feed_messages, read_state_geo


def checked(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return feed_ops.checked_messages(read_feed_messages(spark, data_dir))


def stored_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked messages without their payload, decoded once and stored for jobs that read them repeatedly."""
    ensure_checkpoint_dir(spark)
    return checked(spark, data_dir).withColumn("payload", F.xxhash64("data")).drop("data").checkpoint()


def message_validation(spark: SparkSession, data_dir: str, warehouse: str | None = None
                       ) -> DataFrame:
    """Classify every distinct message as ok, empty or broken (with the reason).

    Every message that is not 'ok' is written to a quarantine folder with
    its status, for monitoring and reprocessing.
    """
    ensure_checkpoint_dir(spark)
    data = F.when(F.col("status") != "ok", F.col("data")).alias("data")
    out = checked(spark, data_dir).select("msg_id", "req_date", "page_no", "published_at",
                                          "deliveries", "status", "record_count", data).checkpoint()
    path = table_dir(spark, data_dir, "message_quarantine", warehouse)
    overwrite_table(out.where(F.col("status") != "ok").drop("record_count"), path)
    return out.drop("data")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every valid message, all versions kept, with the batch label."""
    records = feed_ops.message_records(stored_checks(spark, data_dir))
    labels = records.where(F.col("position") == 0) \
        .select("msg_id", F.col("report_date").alias("batch_label"))
    return records.join(labels, "msg_id", "left").select(
        "msg_id", "position", "published_at", "req_date", "page_no", "batch_label",
        *feed_ops.RECORD_COLUMNS)


def feed_record_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of valid messages, with the fields that could not be typed."""
    records = feed_ops.message_records(checked(spark, data_dir))
    return records.select("msg_id", "position", *feed_ops.RECORD_COLUMNS,
                          (F.size("bad_fields") == 0).alias("valid"), "bad_fields")


def page_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: the version that counts, and how many versions and broken copies were seen."""
    msgs = checked(spark, data_dir)
    ok = F.col("status") == "ok"
    per_page = msgs.groupBy("req_date", "page_no").agg(
        F.max(F.when(ok, F.struct("published_at", "msg_id"))).alias("v"),
        F.count_distinct(F.when(ok, F.col("msg_id"))).alias("versions"),
        F.count_distinct(F.when(ok, F.col("data"))).alias("distinct_payloads"),
        F.count(F.when(F.col("status") == "empty", 1)).alias("empty_count"),
        F.count(F.when(~F.col("status").isin("ok", "empty"), 1)).alias("broken_count"))
    return per_page.select("req_date", "page_no", F.col("v.msg_id").alias("current_msg_id"),
                           F.col("v.published_at").alias("current_published_at"),
                           "versions", "distinct_payloads", "empty_count", "broken_count")


def live_county_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current county row per (uid, report_date) from the stream alone."""
    return feed_ops.live_rows(feed_ops.current_records(stored_checks(spark, data_dir)))


def payload_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose own report date differs from their message's requested date."""
    records = feed_ops.message_records(checked(spark, data_dir))
    return records.where(F.col("report_date").isNotNull()
                         & (F.col("report_date") != F.col("req_date"))).select(
        "msg_id", "position", "req_date", "page_no", "uid", "report_date",
        F.datediff("report_date", "req_date").cast("int").alias("day_offset"))


def message_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested date: redeliveries, replays of identical data and corrections."""
    raw = read_feed_messages(spark, data_dir)
    msgs = checked(spark, data_dir)
    ok = msgs.where(F.col("status") == "ok")
    # In publish order, a page's first message with a given payload is either
    # the page's first message or a correction; every later one is a replay.
    # So per page: replays = messages - payloads, corrections = payloads - 1.
    # Aggregates combine in each task, so a page replayed many times never
    # lands in one task.
    pages = ok.groupBy("req_date", "page_no").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("data").alias("payloads"))
    kinds = pages.groupBy("req_date").agg(
        F.sum(F.col("n") - F.col("payloads")).alias("replays"),
        F.sum(F.col("payloads") - 1).alias("corrections"))
    counts = raw.groupBy("req_date").agg(F.count(F.lit(1)).alias("delivered_rows"),
                                         F.count_distinct("msg_id").alias("messages"))
    out = counts.join(kinds, "req_date", "left")
    return out.select("req_date", "delivered_rows", "messages",
                      (F.col("delivered_rows") - F.col("messages")).alias("redelivered"),
                      F.coalesce("replays", F.lit(0)).cast("bigint").alias("replays"),
                      F.coalesce("corrections", F.lit(0)).cast("bigint").alias("corrections"))


def arrival_lag(msgs: DataFrame) -> DataFrame:
    """Per page with a valid message: first valid arrival, lag, and out-of-order flag."""
    ok = msgs.where(F.col("status") == "ok")
    first = ok.groupBy("req_date", "page_no").agg(F.min("published_at").alias("first_ok_at"))
    later = Window.partitionBy("page_no").orderBy(F.col("req_date").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    flagged = first.withColumn("later_min", F.min("first_ok_at").over(later))
    return flagged.select(
        "req_date", "page_no", "first_ok_at",
        hours_after_day_end(F.col("first_ok_at"), F.col("req_date")).alias("lag_hours"),
        F.coalesce(F.col("later_min") < F.col("first_ok_at"), F.lit(False)).alias("out_of_order"))


def message_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each page first arrived in usable form, and whether out of date order."""
    return arrival_lag(checked(spark, data_dir))


def page_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties whose counts differ between a page's first and current valid versions."""
    msgs = stored_checks(spark, data_dir).where(F.col("status") == "ok")
    pages = msgs.groupBy("req_date", "page_no").agg(
        F.count_distinct("payload").alias("payloads"),
        F.min(F.struct("published_at", "msg_id")).alias("f"),
        F.max(F.struct("published_at", "msg_id")).alias("c")).where(F.col("payloads") >= 2)
    ends = pages.select("req_date", "page_no", F.col("f.msg_id").alias("first_id"),
                        F.col("c.msg_id").alias("current_id"))
    records = feed_ops.message_records(msgs).where(F.col("uid").isNotNull())
    per_uid = records.groupBy("msg_id", "uid").agg(F.min(F.struct(
        "position", "population", "confirmed", "deaths", "confirmed_daily",
        "deaths_daily")).alias("r"))

    def side(id_col: str, tag: str) -> DataFrame:
        return ends.join(per_uid.withColumnRenamed("msg_id", id_col), id_col) \
            .select("req_date", "page_no", "uid", F.col("r").alias(tag))

    both = side("first_id", "fr").join(side("current_id", "cr"), ["req_date", "page_no", "uid"],
                                       "full")
    fields = ["population", "confirmed", "deaths", "confirmed_daily", "deaths_daily"]
    differs = F.col("fr").isNull() | F.col("cr").isNull()
    for name in fields:
        differs = differs | ~F.col(f"fr.{name}").eqNullSafe(F.col(f"cr.{name}"))
    return both.where(differs).select(
        "req_date", "page_no", "uid",
        F.col("fr.confirmed_daily").alias("first_confirmed_daily"),
        F.col("cr.confirmed_daily").alias("current_confirmed_daily"),
        F.col("fr.deaths_daily").alias("first_deaths_daily"),
        F.col("cr.deaths_daily").alias("current_deaths_daily"))


def state_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """State spellings that differ only in case or surrounding spaces, per source."""
    archive = read_county_reports(spark, data_dir).select("state") \
        .withColumn("source", F.lit("archive"))
    stream = feed_ops.message_records(checked(spark, data_dir)).select("state") \
        .withColumn("source", F.lit("stream"))
    geo = read_state_geo(spark, data_dir).select("state").withColumn("source", F.lit("lookup"))
    names = archive.unionByName(stream).unionByName(geo).where(F.col("state").isNotNull())
    counted = names.groupBy(F.col("state").alias("spelling"), "source") \
        .agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("normal_name", F.lower(trim_spaces(F.col("spelling"))))
    variants = counted.groupBy("normal_name").agg(
        F.count_distinct("spelling").alias("spellings")).where(F.col("spellings") >= 2)
    return counted.join(variants, "normal_name", "left_semi").select(
        "normal_name", "spelling", "source", "rows")


def state_coverage_vs_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting states without an area, lookup states without reports, flawed lookup rows."""
    reporting = current_rows(spark, data_dir, ["state"]).where(F.col("state").isNotNull()) \
        .select("state").distinct()
    geo = read_state_geo(spark, data_dir)
    trimmed = geo.select(trim_spaces(F.col("state")).alias("state"), "area")
    keys = trimmed.select("state").distinct()
    no_area = reporting.join(keys, "state", "left_anti").withColumn("issue", F.lit("no_area"))
    no_reports = keys.join(reporting, "state", "left_anti") \
        .withColumn("issue", F.lit("no_reports"))
    padded = geo.where(trim_spaces(F.col("state")) != F.col("state")).select("state") \
        .withColumn("issue", F.lit("padded_key"))
    repeated = geo.groupBy("state", "area").count().where(F.col("count") > 1).select("state") \
        .withColumn("issue", F.lit("repeated_row"))
    conflicting = trimmed.distinct().groupBy("state").count().where(F.col("count") > 1) \
        .select("state").withColumn("issue", F.lit("conflicting_area"))
    return no_area.unionByName(no_reports).unionByName(padded).unionByName(repeated) \
        .unionByName(conflicting).distinct()


def missing_feed_days(spark: SparkSession, data_dir: str, today="2021-04-19", days: int = 18
                      ) -> DataFrame:
    """Expected report dates (today-18 to today-1) for which nothing has landed."""
    spine = day_spine(spark, today, days, "missing_date")
    lo, hi = as_date(today).toordinal() - days, as_date(today).toordinal() - 1
    lo_d, hi_d = dt.date.fromordinal(lo), dt.date.fromordinal(hi)
    archived = read_county_reports(spark, data_dir) \
        .where(report_text_between(F.col("date"), lo_d, hi_d)) \
        .select(report_date_of(F.col("date")).alias("missing_date")) \
        .where(F.col("missing_date").between(lo_d, hi_d))
    messages = read_feed_messages(spark, data_dir).where(F.col("req_date").between(lo_d, hi_d))
    streamed = feed_ops.checked_messages(messages).where(F.col("status") == "ok") \
        .select(F.col("req_date").alias("missing_date"))
    landed = archived.unionByName(streamed).distinct()
    return spine.join(landed, "missing_date", "left_anti").orderBy("missing_date")


FEED_DATE_FORMAT = "yyyy-MM-dd'T'00:00:00.000'Z'"


def publish_pages(rows: DataFrame, page_size: int = 250) -> DataFrame:
    """Cut each day's county rows, ordered by uid, into pages of ``page_size`` records.

    Returns (req_date, page_no, record_count, data) with data the base64 of
    the UTF-8 JSON array of the page's records in uid order.  Ranks come from
    ``positions`` so a day never sits in one task; a page is bounded by
    ``page_size`` rows.
    """
    ranked = positions(rows, ["report_date"], ["uid"], name="pos")
    record = F.struct(
        F.col("uid"), F.col("country_code"), F.col("fips"), F.col("county"), F.col("state"),
        F.col("combined_name"), F.col("population"),
        F.date_format(F.col("report_date"), FEED_DATE_FORMAT).alias("date"),
        F.col("confirmed"), F.col("deaths"), F.col("confirmed_daily"), F.col("deaths_daily"))
    paged = ranked.select(F.col("report_date").alias("req_date"),
                          (F.col("pos") / page_size).cast("int").alias("page_no"),
                          record.alias("r"))
    pages = paged.groupBy("req_date", "page_no").agg(
        F.sort_array(F.collect_list("r")).alias("records"))
    return pages.select("req_date", "page_no", F.size("records").cast("bigint")
                        .alias("record_count"), encode_records(F.col("records")).alias("data"))


def feed_backfill_publish(spark: SparkSession, data_dir: str, today="2021-04-05",
                          days: int = 18, warehouse: str | None = None) -> DataFrame:
    """Publish the archive's ``days`` days before ``today`` as paged feed messages.

    Messages land in the topic folder, one partition per requested date;
    publishing the same days again replaces them, leaving one message per page.
    """
    end = as_date(today)
    lo = end - dt.timedelta(days=days)
    hi = end - dt.timedelta(days=1)
    rows = current_rows(spark, data_dir, first=lo, last=hi)
    pages = publish_pages(rows)
    topic = pages.select(
        F.xxhash64("req_date", "page_no", "data").alias("msg_id"),
        F.current_timestamp().alias("published_at"), "req_date", "page_no", "record_count",
        "data")
    path = table_dir(spark, data_dir, "topic", warehouse)
    overwrite_partitions(topic, path, ["req_date"], cluster_by=["page_no"])
    stored = spark.read.parquet(path).where(F.col("req_date").between(lo, hi))
    return stored.select("req_date", "page_no", "record_count", "data")


def adhoc_day_snapshot(spark: SparkSession, data_dir: str, day="2021-04-05") -> DataFrame:
    """Snapshot for one streamed day against the whole archived history.

    The day's current page versions are summed per state and dated ``day``
    (whatever the records' own dates) and stacked on the history of the
    archive before ``day``.
    """
    d = as_date(day)
    msgs = feed_ops.checked_messages(
        read_feed_messages(spark, data_dir).where(F.col("req_date") == d))
    records = feed_ops.current_records(msgs).withColumn("report_date", F.lit(d))
    batch = rollup_state_daily(records)
    history = window_history(spark, data_dir, d).where(F.col("date") < F.lit(d))
    return snapshot_columns(state_snapshot(history.unionByName(batch), lookup(spark, data_dir), d))


def county_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties that only the archive or only the stream has, per streamed report date.

    The archive is the landed county records plus the manifest that continues them; the stream
    side counts current page versions, each record for its own report date.
    """
    streamed = read_feed_messages(spark, data_dir).select(F.col("req_date").alias("report_date")).distinct()
    keys = ["report_date", "uid"]
    landed = spark.read.parquet(f"{data_dir}/archive_manifest.parquet").select("uid", "date").unionByName(
        read_county_reports(spark, data_dir).select("uid", "date"))
    archive = (landed.select(report_date_of(F.col("date")).alias("report_date"), "uid")
               .join(streamed, "report_date", "left_semi").distinct().withColumn("archived", F.lit(True)))
    live = (live_county_rows(spark, data_dir).select(*keys).join(streamed, "report_date", "left_semi")
            .distinct().withColumn("live", F.lit(True)))
    return (archive.join(live, keys, "full").where("archived is null or live is null")
            .select(*keys, F.when(F.col("archived"), "stream").otherwise("archive").alias("missing_from")))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the records of each requested date carry, and with which JSON types."""
    apply_job_conf(spark)
    messages = feed_ops.distinct_messages(read_feed_messages(spark, data_dir))
    fields = messages.select("req_date", F.explode(field_types("data")).alias("f")).select("req_date", "f.*")
    return fields.groupBy("req_date", "field", "json_type").agg(F.sum("records").alias("records")).withColumn(
        "known", F.col("field").isin(KNOWN_FIELDS))


def archive_change_export(spark: SparkSession, data_dir: str, copied_at: str = "2021-04-12T12:00:00Z") -> DataFrame:
    """Records that the stream's archive gained and lost since ``copied_at``, repeated ones included.

    Records of the old archive count as -1 and those of the new one as 1, so one sum per distinct
    record tells what changed.
    """
    messages = stored_checks(spark, data_dir)
    then = F.lit(copied_at).cast("timestamp")
    columns = ["req_date", "page_no", *feed_ops.RECORD_COLUMNS]
    sides = [feed_ops.current_records(side).select(*columns, F.lit(sign).alias("sign"))
             for side, sign in ((messages, 1), (messages.where(F.col("published_at") <= then), -1))]
    moved = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("sign").alias("n")).where("n <> 0")
    return moved.select(F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"), *columns)
