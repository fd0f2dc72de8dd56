"""Streaming jobs: archive ingest, live tables and the daily snapshot refresh.

Each job reads the message topic as a stream (``trigger(availableNow)``
processes what has arrived and stops), lands every micro-batch, and then
rebuilds the partitions of its output that the batch touched.  Outputs are
overwritten by partition, never appended, and the stream checkpoint records
which files were processed, so a restart neither loses nor repeats messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.dates import hours_after_day_end
from casetrends.operators import feed as feed_ops
from casetrends.operators.county import HISTORY_CARRY
from casetrends.operators.history import rollup_state_daily
from casetrends.operators.snapshot import snapshot_columns, snapshots_for
from casetrends.operators.windows import ranked_dates
from casetrends.plans.common import archive_marks, current_rows, lookup, table_dir
from casetrends.session import apply_job_conf, ensure_checkpoint_dir
from casetrends.sinks.tables import (create_if_absent, overwrite_dates, overwrite_partitions,
                                     overwrite_table, path_exists, read_partitioned, read_present)
from casetrends.sources.tables import stream_table
from casetrends.streaming.landing import FeedLanding, LandedBatch

TOPIC_FILES = "feed_messages.parquet"

INGEST_COLUMNS = ["msg_id", "req_date", "page_no", "uid", "country_code", "fips", "county",
                  "state", "combined_name", "population", "report_date", "confirmed", "deaths",
                  "confirmed_daily", "deaths_daily"]

MERGED_COUNTY = schemas.struct(*[(f.name, f.dataType) for f in schemas.COUNTY_CURRENT.fields],
                               ("msg_id", schemas.L))


def run_feed_stream(spark: SparkSession, root: str, topic_dir: str, file_glob: str,
                    handler: Callable[[FeedLanding, LandedBatch], None],
                    max_files_per_trigger: int | None = None) -> FeedLanding:
    """Process every arrived message file once, landing each batch then calling ``handler``."""
    apply_job_conf(spark)
    landing = FeedLanding(spark, f"{root}/landing")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        landed = landing.land(batch, batch_id)
        handler(landing, landed)

    stream = stream_table(spark, topic_dir, "feed_messages", file_glob, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return landing


def _root(spark, data_dir, name, warehouse):
    return table_dir(spark, data_dir, f"streams/{name}", warehouse)


def feed_stream_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                       topic_dir: str | None = None, file_glob: str = TOPIC_FILES,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive the records of each page's current version by their own report date.

    Bad messages go to the landing quarantine; empty pages change nothing.
    Returns the archive read back.
    """
    root = _root(spark, data_dir, "feed_stream_ingest", warehouse)
    archive = f"{root}/archive"
    schema = schemas.struct(*[(c, _type_of(c)) for c in INGEST_COLUMNS])
    create_if_absent(spark, archive, schema, ["report_date"])

    def handle(landing: FeedLanding, landed: LandedBatch) -> None:
        if not landed.report_dates and not landed.undated:
            return
        records = landing.current_records(landed.report_dates, landed.undated)
        dates = landed.report_dates + ([None] if landed.undated else [])
        overwrite_dates(records.select(*INGEST_COLUMNS), archive, "report_date", dates,
                        cluster_by=["uid"])

    run_feed_stream(spark, root, topic_dir or data_dir, file_glob, handle, max_files_per_trigger)
    return read_present(spark, archive, schema)


def _type_of(name: str):
    for struct in (schemas.TYPED_RECORD, schemas.FEED_MESSAGES):
        for f in struct.fields:
            if f.name == name:
                return f.dataType
    raise KeyError(name)


def _live(landing: FeedLanding, landed: LandedBatch) -> DataFrame:
    """Live rows of the touched report dates."""
    return feed_ops.live_rows(landing.current_records(landed.report_dates))


NATIONAL = schemas.struct(("counties", schemas.L), ("confirmed_daily", schemas.L),
                          ("deaths_daily", schemas.L), ("report_date", schemas.D))


def stream_national_totals(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                           topic_dir: str | None = None, file_glob: str = TOPIC_FILES,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """National live totals per report date; a newer page version replaces its counts."""
    root = _root(spark, data_dir, "stream_national_totals", warehouse)
    table = f"{root}/totals"
    create_if_absent(spark, table, NATIONAL, ["report_date"])

    def handle(landing: FeedLanding, landed: LandedBatch) -> None:
        if not landed.report_dates:
            return
        totals = _live(landing, landed).groupBy("report_date").agg(
            F.count(F.lit(1)).alias("counties"),
            F.coalesce(F.sum("confirmed_daily"), F.lit(0)).cast("bigint").alias("confirmed_daily"),
            F.coalesce(F.sum("deaths_daily"), F.lit(0)).cast("bigint").alias("deaths_daily"))
        overwrite_dates(totals, table, "report_date", landed.report_dates, cluster_by=[])

    run_feed_stream(spark, root, topic_dir or data_dir, file_glob, handle, max_files_per_trigger)
    return read_present(spark, table, NATIONAL).select(
        "report_date", "counties", "confirmed_daily", "deaths_daily")


def stream_state_daily_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                              topic_dir: str | None = None, file_glob: str = TOPIC_FILES,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a (date, state) table of live rows current, one date partition at a time."""
    root = _root(spark, data_dir, "stream_state_daily_upsert", warehouse)
    table = f"{root}/state_daily"
    create_if_absent(spark, table, schemas.STATE_HISTORY, ["date"])

    def handle(landing: FeedLanding, landed: LandedBatch) -> None:
        if not landed.report_dates:
            return
        overwrite_dates(rollup_state_daily(_live(landing, landed)), table, "date",
                        landed.report_dates, cluster_by=["state"])

    run_feed_stream(spark, root, topic_dir or data_dir, file_glob, handle, max_files_per_trigger)
    return read_present(spark, table, schemas.STATE_HISTORY)


QUARANTINE_COUNTS = schemas.struct(("reason", schemas.S), ("n", schemas.L),
                                   ("req_date", schemas.D))


def stream_quarantine_counts(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                             topic_dir: str | None = None, file_glob: str = TOPIC_FILES,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts of quarantined messages and bad record fields per requested date and reason."""
    root = _root(spark, data_dir, "stream_quarantine_counts", warehouse)
    table = f"{root}/counts"
    create_if_absent(spark, table, QUARANTINE_COUNTS, ["req_date"])

    def handle(landing: FeedLanding, landed: LandedBatch) -> None:
        msgs = landing.messages(landed.req_dates)
        counts = msgs.select("req_date", F.explode("reasons").alias("r")) \
            .groupBy("req_date", F.col("r.reason").alias("reason")) \
            .agg(F.sum("r.n").cast("bigint").alias("n")).where(F.col("n") > 0)
        overwrite_partitions(counts, table, ["req_date"], cluster_by=["reason"])

    run_feed_stream(spark, root, topic_dir or data_dir, file_glob, handle, max_files_per_trigger)
    return read_partitioned(spark, table, QUARANTINE_COUNTS).select("req_date", "reason", "n")


PAGE_LAG = schemas.struct(("page_no", schemas.I), ("first_ok_at", schemas.TS),
                          ("lag_hours", schemas.DB), ("req_date", schemas.D))


def stream_late_page_alerts(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                            topic_dir: str | None = None, file_glob: str = TOPIC_FILES,
                            late_hours: float = 48.0,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Pages whose first valid message arrived more than 48 hours after their day ended.

    Every page's first arrival is stored (so a date never loses its
    partition) and the alert threshold is applied on read.
    """
    root = _root(spark, data_dir, "stream_late_page_alerts", warehouse)
    table = f"{root}/page_lag"
    create_if_absent(spark, table, PAGE_LAG, ["req_date"])

    def handle(landing: FeedLanding, landed: LandedBatch) -> None:
        ok = landing.messages(landed.req_dates).where(F.col("status") == "ok")
        first = ok.groupBy("req_date", "page_no").agg(F.min("published_at").alias("first_ok_at"))
        lag = first.withColumn("lag_hours", hours_after_day_end(F.col("first_ok_at"),
                                                                F.col("req_date")))
        overwrite_partitions(lag, table, ["req_date"], cluster_by=["page_no"])

    run_feed_stream(spark, root, topic_dir or data_dir, file_glob, handle, max_files_per_trigger)
    return read_partitioned(spark, table, PAGE_LAG).where(F.col("lag_hours") > late_hours) \
        .select("req_date", "page_no", "first_ok_at", "lag_hours")


def _merge_live(base: DataFrame, live: DataFrame) -> DataFrame:
    """Live rows replace archive rows with the same (uid, report_date)."""
    kept = base.join(live.select("uid", "report_date"), ["uid", "report_date"], "left_anti") \
        .withColumn("msg_id", F.lit(None).cast("bigint"))
    fresh = live.withColumn("ingested_at", F.lit(None).cast("timestamp"))
    cols = [f.name for f in MERGED_COUNTY.fields]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def _archive_rows(spark: SparkSession, data_dir: str, dates: list, carry=None) -> DataFrame:
    """Current archive rows of some report dates; the date range is pushed into the scan."""
    return current_rows(spark, data_dir, carry, first=min(dates), last=max(dates)) \
        .where(F.col("report_date").isin(dates))


def _follow_archive(spark: SparkSession, data_dir: str, root: str, load: Callable[[], None],
                    handle: Callable[[FeedLanding, LandedBatch], None]) -> None:
    """Load the archive on the first run; later rebuild the report dates whose rows changed.

    A load replaces live rows by archive rows, so every report date that the stream has landed is
    rebuilt after it.  The marks of what was loaded are written last: without them, because this is
    the first run or because a run was interrupted at any write, the next run starts over.
    """
    path = f"{root}/archive_marks"
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    now = archive_marks(spark, data_dir).checkpoint()
    landing = FeedLanding(spark, f"{root}/landing")
    landed = landing.report_dates()
    if not (path_exists(spark, f"{path}/_SUCCESS") and landed):
        load()
        if landed:
            handle(landing, LandedBatch(landed, False, []))
        overwrite_table(now, path)
        return
    old = (spark.read.parquet(path).select("report_date", F.struct("landed", "latest").alias("old")))
    changed = now.join(old, "report_date", "full").where(
        ~F.struct("landed", "latest").eqNullSafe(F.col("old")))
    dates = sorted(r["report_date"] for r in changed.select("report_date").collect())
    if dates:
        handle(landing, LandedBatch(dates, False, []))
        overwrite_table(now, path)


def stream_county_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         topic_dir: str | None = None, file_glob: str = TOPIC_FILES,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge live county rows into the current county table by (uid, report_date).

    The first run loads the archive's current rows.  Each batch rewrites the
    report dates it touched: archive rows of those dates (read with the date
    range pushed into the scan) with live rows replacing them by key.
    """
    root = _root(spark, data_dir, "stream_county_upsert", warehouse)
    merged = f"{root}/county"

    def load() -> None:
        overwrite_partitions(current_rows(spark, data_dir, by_date=True)
                             .withColumn("msg_id", F.lit(None).cast("bigint")),
                             merged, ["report_date"])

    def handle(landing: FeedLanding, landed: LandedBatch) -> None:
        dates = landed.report_dates
        if dates:
            archive = _archive_rows(spark, data_dir, dates)
            overwrite_dates(_merge_live(archive, _live(landing, landed)), merged, "report_date",
                            dates, cluster_by=["uid"])

    _follow_archive(spark, data_dir, root, load, handle)
    run_feed_stream(spark, root, topic_dir or data_dir, file_glob, handle, max_files_per_trigger)
    return read_present(spark, merged, MERGED_COUNTY)


def daily_refresh_stream(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         topic_dir: str | None = None, file_glob: str = TOPIC_FILES,
                         window: int = 14, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Extend the state history from the stream and keep every affected snapshot current.

    First run: store the history of the archive and every snapshot.  Per
    batch: for each touched report date, the archive's rows of that date
    (read with the date range pushed into the scan) meet the live rows,
    which replace them by county; the history partition is rewritten, and
    the snapshots of that date and the ``window - 1`` history dates after it
    (the only windows that contain it) are recomputed.
    """
    root = _root(spark, data_dir, "daily_refresh_stream", warehouse)
    history_path, snapshot_path = f"{root}/state_history", f"{root}/state_snapshot"
    carried = ["uid", "report_date", "confirmed_daily", "deaths_daily",
               *HISTORY_CARRY]
    geo = lookup(spark, data_dir)

    def load() -> None:
        overwrite_partitions(rollup_state_daily(current_rows(spark, data_dir, HISTORY_CARRY)),
                             history_path, ["date"], cluster_by=["state"])
        history = read_partitioned(spark, history_path, schemas.STATE_HISTORY)
        overwrite_partitions(
            snapshot_columns(snapshots_for(history, history.select("date").distinct(), geo,
                                           window)), snapshot_path, ["date"],
            cluster_by=["state"])

    def handle(landing: FeedLanding, landed: LandedBatch) -> None:
        dates = landed.report_dates
        if not dates:
            return
        live = _live(landing, landed).select(*carried)
        kept = _archive_rows(spark, data_dir, dates, HISTORY_CARRY).select(*carried) \
            .join(live.select("uid", "report_date"), ["uid", "report_date"], "left_anti")
        overwrite_dates(rollup_state_daily(kept.unionByName(live)), history_path, "date", dates,
                        cluster_by=["state"])
        history = read_present(spark, history_path, schemas.STATE_HISTORY)
        ranked = ranked_dates(history.select("date"))
        touched = ranked.where(F.col("date").isin(dates)).select(
            F.explode(F.sequence("rank", F.col("rank") + (window - 1))).alias("rank"))
        affected = ranked.join(touched.distinct(), "rank").select("date")
        # Touched dates that lost every row have no rank; their snapshots go too.
        rewritten = sorted({r["date"] for r in affected.collect()} | set(dates))
        overwrite_dates(snapshot_columns(snapshots_for(history, affected, geo, window)),
                        snapshot_path, "date", rewritten, cluster_by=["state"])

    _follow_archive(spark, data_dir, root, load, handle)
    run_feed_stream(spark, root, topic_dir or data_dir, file_glob, handle, max_files_per_trigger)
    return read_present(spark, snapshot_path, schemas.STATE_SNAPSHOT)
