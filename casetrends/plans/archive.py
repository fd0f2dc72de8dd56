"""Archive jobs: current county rows, the state history and the lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.dates import as_date
from casetrends.functions.state_files import state_file
from casetrends.operators.geo import LookupConflict, clean_lookup, conflicting_states
from casetrends.plans.common import archive_dates, current_rows, history_rows, table_dir
from casetrends.session import ensure_checkpoint_dir
from casetrends.sinks.tables import (create_if_absent, overwrite_dates, overwrite_partitions,
                                     overwrite_table, read_partitioned, read_present)
from casetrends.sources.files import read_county_csv
from casetrends.sources.tables import read_state_drops, read_state_geo


def county_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per county and report date: repeats and superseded corrections dropped."""
    return current_rows(spark, data_dir)


def load_state_history(spark: SparkSession, data_dir: str, warehouse: str | None = None
                       ) -> str:
    """Write the state history table, replacing each report date's partition; returns its folder.

    Every report date of the archive is rewritten, including dates left
    without any state row, so a rerun after new rows land never keeps a
    stale date.
    """
    path = table_dir(spark, data_dir, "state_history", warehouse)
    create_if_absent(spark, path, schemas.STATE_HISTORY, ["date"])
    dates = [r["date"] for r in archive_dates(spark, data_dir).collect()]
    overwrite_dates(history_rows(spark, data_dir), path, "date", dates, cluster_by=["state"])
    return path


def state_history_load(spark: SparkSession, data_dir: str, warehouse: str | None = None
                       ) -> DataFrame:
    """Roll current county rows up to (date, state) and store them by date.

    Returns the stored table read back.  Rerunning replaces the same date
    partitions, so the table never holds a date twice.
    """
    path = load_state_history(spark, data_dir, warehouse)
    return read_present(spark, path, schemas.STATE_HISTORY)


def load_state_files(files: DataFrame, history_path: str, rejected_path: str) -> None:
    """Replace in a history table every date that a good file holds.

    ``files`` has (file_id, dropped_at, content).  Of several files with one date, the one dropped
    last counts, then the greatest file_id.  Rejected files change nothing in the history; the
    table at ``rejected_path`` lists them with the reason.
    """
    ensure_checkpoint_dir(files.sparkSession)
    read = files.select("file_id", "dropped_at", state_file("content").alias("file")).checkpoint()
    overwrite_table(read.where("file.reason is not null")
                    .select("file_id", "dropped_at", "file.reason").distinct(), rejected_path)
    rows = read.select(F.struct("dropped_at", "file_id").alias("file"), F.explode("file.rows").alias("row"))
    latest = rows.groupBy(F.col("row.date").alias("date")).agg(F.max("file").alias("latest")).checkpoint()
    kept = (rows.join(latest, (F.col("row.date") == F.col("date")) & (F.col("file") == F.col("latest")))
            .select("row.*").distinct())
    overwrite_dates(kept, history_path, "date", [r["date"] for r in latest.select("date").collect()],
                    cluster_by=["state"])


def state_daily_csv_load(spark: SparkSession, data_dir: str, warehouse: str | None = None
                         ) -> DataFrame:
    """Load the dropped daily state files into the history, replacing the dates they hold.

    The history and the table of rejected files lie in a folder of their own, so the history that
    comes from county records alone stays as it is.
    """
    own = table_dir(spark, data_dir, "state_files", warehouse)
    path = load_state_history(spark, data_dir, own)
    load_state_files(read_state_drops(spark, data_dir), path, f"{own}/rejected_files")
    return read_present(spark, path, schemas.STATE_HISTORY)


def store_lookup(geo: DataFrame, path: str) -> DataFrame:
    """Replace the lookup table at ``path`` and return it; two areas for one state write nothing."""
    clean = clean_lookup(geo)
    bad = [r["state"] for r in conflicting_states(clean).collect()]
    if bad:
        raise LookupConflict(f"states with two areas in the lookup: {bad}")
    overwrite_table(clean.coalesce(1), path)
    return read_partitioned(geo.sparkSession, path, schemas.STATE_GEO)


def geo_lookup_load(spark: SparkSession, data_dir: str, warehouse: str | None = None
                    ) -> DataFrame:
    """Load the area lookup: one row per trimmed state, failing on conflicting areas.

    The table is replaced as a whole on every load, so loading twice gives
    the same table; nothing is written when the check fails.
    """
    return store_lookup(read_state_geo(spark, data_dir), table_dir(spark, data_dir, "state_geo", warehouse))


def county_extract(spark: SparkSession, data_dir: str, min_date=None, max_date=None,
                   state: str | None = None) -> DataFrame:
    """Current county rows with min_date <= report_date <= max_date, optionally one state."""
    lo = as_date(min_date or "2021-04-04")
    hi = as_date(max_date or "2021-04-04")
    rows = current_rows(spark, data_dir, first=lo, last=hi)
    if state is not None:
        rows = rows.where(F.col("state") == F.lit(state))
    return rows.drop("ingested_at")


CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "quoteAll": "false",
    "escapeQuotes": "true",
}


def write_county_csv(rows: DataFrame, path: str, gathered: bool = False) -> None:
    """CSV files with a header, one folder per report date, no row-number column.

    NULL is written as an empty field and the empty string as ``""``, so the
    two stay apart on read; surrounding spaces are kept.  ``gathered`` rows already lie together by date.
    """
    overwrite_partitions(rows, path, ["report_date"], fmt="csv", options=CSV_OPTIONS,
                         cluster_by=None if gathered else ["uid"])


def county_csv_archive(spark: SparkSession, data_dir: str, warehouse: str | None = None
                       ) -> DataFrame:
    """Archive current county rows as dated CSV folders and read them back by header."""
    path = table_dir(spark, data_dir, "county_csv", warehouse)
    write_county_csv(current_rows(spark, data_dir, by_date=True), path, gathered=True)
    return read_county_csv(spark, path)
