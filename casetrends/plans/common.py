"""Inputs shared by the jobs, built lazily from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.functions.dates import as_date, report_date_of, report_text_between

from casetrends.operators.county import HISTORY_CARRY, county_current, report_dates
from casetrends.operators.geo import checked_lookup
from casetrends.operators.history import rollup_state_daily
from casetrends.operators.windows import trailing_dates
from casetrends.session import apply_job_conf, ensure_checkpoint_dir, warehouse_dir
from casetrends.sources.tables import read_county_reports, read_state_geo

DEFAULT_AS_OF = "2021-04-04"


def current_rows(spark: SparkSession, data_dir: str, carry: list[str] | None = None,
                 first=None, last=None, by_date: bool = False) -> DataFrame:
    """Current county rows of the landed archive (``carry``, ``by_date``: see ``county_current``).

    ``first``/``last`` restrict report dates before the deduplication (all
    versions of a county-day share its date), as a filter the scan can push.
    """
    apply_job_conf(spark)
    reports = read_county_reports(spark, data_dir)
    if first is not None or last is not None:
        reports = reports.where(report_text_between(F.col("date"), first, last))
    rows = county_current(reports, carry, by_date)
    if first is not None:
        rows = rows.where(F.col("report_date") >= F.lit(as_date(first)))
    if last is not None:
        rows = rows.where(F.col("report_date") <= F.lit(as_date(last)))
    return rows


def window_rows(spark: SparkSession, data_dir: str, as_of, window: int = 14) -> DataFrame:
    """Current county rows of the ``window`` latest report dates up to ``as_of``.

    The dates come from a scan of the date column alone; their range is then pushed into the
    scan of the rows.
    """
    first = trailing_dates(archive_dates(spark, data_dir), as_of, window).agg(F.min("date")).first()[0]
    return current_rows(spark, data_dir, first=first, last=as_of)


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """State history rolled up from the current county rows, checkpointed.

    The history has one row per (date, state), bounded by the calendar and
    the states, and most jobs read it twice (its dates, then its rows).  A
    reliable checkpoint in the shared folder computes it once and cuts the
    lineage back to the archive.
    """
    ensure_checkpoint_dir(spark)
    return rollup_state_daily(current_rows(spark, data_dir, HISTORY_CARRY)).checkpoint(eager=True)


def window_history(spark: SparkSession, data_dir: str, as_of, window: int = 14) -> DataFrame:
    """State history of the ``window`` latest history dates up to ``as_of``, checkpointed.

    Reads those dates of the archive alone.  Should one of them have no row with a state, the window
    reaches further back, and the whole history is read.
    """
    ensure_checkpoint_dir(spark)
    history = rollup_state_daily(window_rows(spark, data_dir, as_of, window)).checkpoint()
    earlier = history.where(F.col("date") < F.lit(as_date(as_of))).select("date").distinct().count()
    return history if earlier >= window - 1 else history_rows(spark, data_dir)


def archive_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct report dates of the current county rows (column ``date``)."""
    return report_dates(read_county_reports(spark, data_dir))


def archive_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and latest landing time per report date: they change when rows land."""
    return (read_county_reports(spark, data_dir)
            .groupBy(report_date_of(F.col("date")).alias("report_date"))
            .agg(F.count("*").alias("landed"), F.max("ingested_at").alias("latest"))
            .where("report_date is not null"))


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, conflict-checked area lookup, broadcast when small."""
    return checked_lookup(read_state_geo(spark, data_dir))


def table_dir(spark: SparkSession, data_dir: str, name: str,
              warehouse: str | None = None) -> str:
    return f"{warehouse_dir(spark, data_dir, warehouse)}/{name}"
