"""Snapshot jobs: one date, a backfill of every date, and the JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.dates import as_date
from casetrends.functions.indices import finite_or_null, round_half_away
from casetrends.operators import snapshot as snap
from casetrends.operators.county import HISTORY_CARRY, county_current
from casetrends.operators.feed import checked_messages, current_records, live_rows
from casetrends.operators.history import rollup_state_daily
from casetrends.plans.common import (DEFAULT_AS_OF, archive_dates, history_rows, lookup,
                                     table_dir, window_history)
from casetrends.sinks.tables import (create_if_absent, overwrite_dates, overwrite_partitions,
                                     read_partitioned, read_present)
from casetrends.session import apply_job_conf, ensure_checkpoint_dir
from casetrends.sources.tables import read_county_reports, read_feed_messages

# The totals of a snapshot that late or corrected rows can change.
RESTATED = ["confirmed_daily", "deaths_daily", "population"]


def _snapshot_table(spark: SparkSession, data_dir: str, warehouse: str | None) -> str:
    path = table_dir(spark, data_dir, "state_snapshot", warehouse)
    create_if_absent(spark, path, schemas.STATE_SNAPSHOT, ["date"])
    return path


def _history(spark: SparkSession, data_dir: str, history_table: str | None) -> DataFrame:
    if history_table:
        return read_present(spark, history_table, schemas.STATE_HISTORY)
    return history_rows(spark, data_dir)


def state_snapshot_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       warehouse: str | None = None, history_table: str | None = None
                       ) -> DataFrame:
    """Per state: 14-report totals and indices as of ``as_of``.

    Reads the stored history table when ``history_table`` names one (the
    daily pipeline: ``state_history_load`` first), else rolls the history up
    from the archive in the same plan.  Replaces the ``as_of`` partition of
    the snapshot table and returns that partition.
    """
    day = as_date(as_of)
    geo = lookup(spark, data_dir)
    history = (_history(spark, data_dir, history_table) if history_table
               else window_history(spark, data_dir, day))
    result = snap.state_snapshot(history, geo, day)
    path = _snapshot_table(spark, data_dir, warehouse)
    overwrite_dates(result, path, "date", [day], cluster_by=["state"])
    return read_present(spark, path, schemas.STATE_SNAPSHOT).where(F.col("date") == day)


def state_snapshot_query(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                         ) -> DataFrame:
    """The snapshot as one lazy plan from the landed archive, writing nothing."""
    return snap.snapshot_columns(
        snap.state_snapshot(window_history(spark, data_dir, as_of), lookup(spark, data_dir), as_of))


def backfill_rows(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Snapshots of every history date in the range, as one lazy plan."""
    return snap.snapshot_columns(snap.snapshot_backfill(
        history_rows(spark, data_dir), lookup(spark, data_dir), first, last))


def snapshot_backfill_job(spark: SparkSession, data_dir: str, first=None, last=None,
                          warehouse: str | None = None, history_table: str | None = None
                          ) -> DataFrame:
    """Recompute the snapshot of every history date in [first, last] and store them.

    History comes from ``history_table`` when given, else from the archive
    in the same plan.  Each date's partition is replaced, so a rerun changes
    nothing.
    """
    history = _history(spark, data_dir, history_table)
    result = snap.snapshot_columns(
        snap.snapshot_backfill(history, lookup(spark, data_dir), first, last))
    path = _snapshot_table(spark, data_dir, warehouse)
    # Every report date in the range is rewritten, so a date that lost its
    # history rows loses its old snapshot too.
    dates = archive_dates(spark, data_dir)
    if first is not None:
        dates = dates.where(F.col("date") >= as_date(first))
    if last is not None:
        dates = dates.where(F.col("date") <= as_date(last))
    overwrite_dates(result, path, "date", [r["date"] for r in dates.collect()],
                    cluster_by=["state"])
    stored = read_present(spark, path, schemas.STATE_SNAPSHOT)
    if first is not None:
        stored = stored.where(F.col("date") >= as_date(first))
    if last is not None:
        stored = stored.where(F.col("date") <= as_date(last))
    return stored


def live_history(reports: DataFrame, checked: DataFrame) -> DataFrame:
    """State history of archive rows with the stream's rows in their place."""
    live = live_rows(current_records(checked))
    archive = county_current(reports, HISTORY_CARRY)
    kept = archive.join(live.select("uid", "report_date"), ["uid", "report_date"], "left_anti")
    columns = ["report_date", "confirmed_daily", "deaths_daily", *HISTORY_CARRY]
    return rollup_state_daily(kept.select(*columns).unionByName(live.select(*columns)))


def _live_totals(reports: DataFrame, checked: DataFrame, geo: DataFrame) -> DataFrame:
    """Snapshot totals of every date, from archive and stream."""
    history = live_history(reports, checked).checkpoint()
    return snap.snapshot_backfill(history, geo).select("date", "state", *RESTATED)


def snapshot_restatements(spark: SparkSession, data_dir: str,
                          loaded_at: str = "2021-04-12T12:00:00Z") -> DataFrame:
    """Snapshot rows whose totals changed after ``loaded_at``, with old and new values.

    The old snapshots see only what had landed or been published by then.  Dates that had no
    snapshot yet are new, not restated.
    """
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    then, geo = F.lit(loaded_at).cast("timestamp"), lookup(spark, data_dir)
    reports = read_county_reports(spark, data_dir)
    checked = checked_messages(read_feed_messages(spark, data_dir)).drop("data").checkpoint()
    old = _live_totals(reports.where(F.col("ingested_at") <= then),
                       checked.where(F.col("published_at") <= then), geo)
    new = _live_totals(reports, checked, geo).join(old.select("date").distinct(), "date", "left_semi")
    sides = [side.select("date", "state", F.struct(*RESTATED).alias(name))
             for name, side in (("old", old), ("new", new))]
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in RESTATED for side in ("old", "new")]
    return (sides[0].join(sides[1], ["date", "state"], "full")
            .where(~F.col("old").eqNullSafe(F.col("new"))).select("date", "state", *values))


def export_snapshot_json(snapshots: DataFrame, path: str, digits: int = 10) -> None:
    """JSON lines partitioned by date; indices rounded, non-finite values as null."""
    out = snapshots
    for name in ("active_idx", "density_idx"):
        out = out.withColumn(name, round_half_away(finite_or_null(F.col(name)), digits))
    overwrite_partitions(out, path, ["date"], fmt="json",
                         options={"ignoreNullFields": "false", "encoding": "UTF-8"},
                         cluster_by=["state"])


def snapshot_json_export(spark: SparkSession, data_dir: str, warehouse: str | None = None
                         ) -> DataFrame:
    """Export the backfilled snapshots as JSON lines and return them read back."""
    path = table_dir(spark, data_dir, "snapshot_json", warehouse)
    export_snapshot_json(backfill_rows(spark, data_dir), path)
    return read_partitioned(spark, path, schemas.STATE_SNAPSHOT, fmt="json")
