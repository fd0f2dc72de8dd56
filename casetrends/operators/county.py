"""County-level operators: current rows, trailing windows and per-county views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.dates import report_date_of
from casetrends.functions.indices import per_thousand
from casetrends.operators.windows import trailing_dates

# Columns carried by the current-row pick, in tie-break order after the
# landing time and the two new counts.  Jobs may carry a prefix of this list:
# two rows equal on the carried prefix give identical output either way, so
# the pick never depends on how many columns are carried.
CARRY_ORDER = ["state", "population", "confirmed", "deaths", "country_code", "fips", "county",
               "combined_name"]
HISTORY_CARRY = ["state", "population", "confirmed", "deaths"]


def with_report_date(reports: DataFrame) -> DataFrame:
    """Add ``report_date`` (first ten characters of ``date``) and keep usable keys."""
    return (reports.withColumn("report_date", report_date_of(F.col("date")))
            .where(F.col("uid").isNotNull() & F.col("report_date").isNotNull()))


# Landed county records that one task picks from and writes, about 200 MB in memory.
ROWS_PER_TASK = 500_000


def gathered_by_date(reports: DataFrame) -> DataFrame:
    """``with_report_date`` in tasks of neighbouring report dates, for tables stored by date.

    All records of a county and date lie in one task, so they can be picked and written without another
    shuffle.  Small dates share a task, a large one is spread over several; their number follows the rows.
    """
    tasks = max(reports.sparkSession.sparkContext.defaultParallelism, reports.count() // ROWS_PER_TASK + 1)
    return with_report_date(reports).repartitionByRange(tasks, "report_date", "uid")


def county_current(reports: DataFrame, carry: list[str] | None = None, by_date: bool = False) -> DataFrame:
    """One current row per (uid, report_date) from landed county records.

    The row that landed last wins; among rows landed at the same instant the
    one with the greatest ``confirmed_daily``, then ``deaths_daily`` (NULL
    lowest).  Exact repeats collapse on their own.  Implemented as a
    ``max`` over a struct ordered by those keys, so each map task reduces its
    copies of a key before the shuffle: a replayed day or a hot county costs
    one row per task, not one row per copy.

    ``carry`` keeps only a prefix of ``CARRY_ORDER`` (default: all columns),
    so jobs that need few columns scan and shuffle only those.

    With ``by_date``, rows come out gathered by report date, ready to be stored that way.
    """
    carried = CARRY_ORDER if carry is None else carry
    if carried != CARRY_ORDER[:len(carried)]:
        raise ValueError(f"carry must be a prefix of {CARRY_ORDER}")
    keyed = gathered_by_date(reports) if by_date else with_report_date(reports)
    best = F.max(F.struct(
        F.col("ingested_at"), F.col("confirmed_daily"), F.col("deaths_daily"),
        *[F.col(c) for c in carried])).alias("best")
    picked = keyed.groupBy("report_date", "uid").agg(best)
    kept = set(carried) | {"ingested_at", "confirmed_daily", "deaths_daily"}
    return picked.select(*[F.col(f.name) if f.name in ("uid", "report_date")
                           else F.col(f"best.{f.name}").alias(f.name)
                           for f in schemas.COUNTY_CURRENT.fields
                           if f.name in ("uid", "report_date") or f.name in kept])


def report_dates(reports: DataFrame) -> DataFrame:
    """Distinct report dates of the current rows, as column ``date``.

    Every usable landed row has a current row on its date, so the dates come
    from a two-column scan and a partial distinct, without deduplicating.
    """
    return with_report_date(reports.select("uid", "date")).select(
        F.col("report_date").alias("date")).distinct()


def county_window_totals(current: DataFrame, as_of, window: int = 14,
                         scale: int = 1000, dates: DataFrame | None = None) -> DataFrame:
    """Per county: new cases and deaths over the trailing ``window`` report dates.

    The window is ``as_of`` plus the ``window - 1`` latest report dates
    before it that any county reported, so gaps reach further back.  State
    and population come from the county's row on its latest window date.
    """
    if dates is None:
        dates = current.select(F.col("report_date").alias("date"))
    members = trailing_dates(dates, as_of, window)
    rows = current.join(members.withColumnRenamed("date", "report_date"), "report_date",
                        "left_semi")
    latest = F.max_by(F.struct("state", "population", "county"), "report_date")
    totals = rows.groupBy("uid").agg(
        latest.alias("latest"),
        F.coalesce(F.sum("confirmed_daily"), F.lit(0)).alias("confirmed_daily"),
        F.coalesce(F.sum("deaths_daily"), F.lit(0)).alias("deaths_daily"))
    return totals.select(
        "uid", F.col("latest.state").alias("state"),
        F.col("latest.population").alias("population"),
        F.col("confirmed_daily").cast("bigint").alias("confirmed_daily"),
        F.col("deaths_daily").cast("bigint").alias("deaths_daily"),
        per_thousand(F.col("confirmed_daily"), F.col("latest.population"), scale)
        .alias("active_idx"),
        F.col("latest.county").alias("county"))
