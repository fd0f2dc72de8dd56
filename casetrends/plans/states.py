"""State views over the history: totals, rolling averages, weeks, peaks and ranks.

The history has one row per (date, state); its size depends on the date range
and the number of states, not on the number of counties, so per-state
windows here hold at most one row per report date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.dates import as_date, week_start
from casetrends.functions.indices import safe_ratio
from casetrends.operators.history import national_totals
from casetrends.operators.snapshot import state_snapshot
from casetrends.operators.windows import trailing_rows_map
from casetrends.plans.common import DEFAULT_AS_OF, history_rows, lookup, window_history
from casetrends.plans.snapshots import backfill_rows


def national_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National totals per history date."""
    return national_totals(history_rows(spark, data_dir)).select(
        "date", "states", *schemas.HISTORY_SUMS)


def rolling_average(history: DataFrame, rows: int = 7) -> DataFrame:
    """Trailing average over a date and the ``rows - 1`` latest history dates before it."""
    members = trailing_rows_map(history.select("date"), rows)
    days = members.groupBy("snap_date").agg(F.count(F.lit(1)).alias("days"))
    sums = history.join(members, "date").groupBy("snap_date", "state").agg(
        F.sum("confirmed_daily").alias("c"), F.sum("deaths_daily").alias("d"))
    own = history.select(F.col("date").alias("snap_date"), "state")
    return (own.join(sums, ["snap_date", "state"]).join(days, "snap_date")
            .select(F.col("snap_date").alias("date"), "state", F.col("days").cast("int"),
                    (F.col("c") / F.col("days")).alias("avg7_confirmed"),
                    (F.col("d") / F.col("days")).alias("avg7_deaths")))


def state_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-report averages of new cases and deaths per state and date."""
    return rolling_average(history_rows(spark, data_dir), 7)


def weekly_totals(history: DataFrame) -> DataFrame:
    return history.groupBy("state", week_start(F.col("date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("dates_reported"),
        F.sum("confirmed_daily").cast("bigint").alias("confirmed_daily"),
        F.sum("deaths_daily").cast("bigint").alias("deaths_daily"))


def state_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases and deaths per state and Monday-to-Sunday week."""
    return weekly_totals(history_rows(spark, data_dir))


def state_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and week: change in new cases against the previous calendar week."""
    weeks = weekly_totals(history_rows(spark, data_dir))
    prev = weeks.select("state", F.date_add("week_start", 7).alias("week_start"),
                        F.col("confirmed_daily").alias("prev_confirmed"))
    joined = weeks.join(prev, ["state", "week_start"], "left")
    return joined.select(
        "state", "week_start", "confirmed_daily", "prev_confirmed",
        safe_ratio((F.col("confirmed_daily") - F.col("prev_confirmed")) * 100,
                   F.col("prev_confirmed")).alias("change_pct"))


def state_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the date of its highest seven-report average (earliest on ties)."""
    avg = rolling_average(history_rows(spark, data_dir), 7)
    best = avg.groupBy("state").agg(F.max(F.struct(
        F.col("avg7_confirmed"), F.negative(F.unix_date("date")).alias("neg"),
        F.col("date"))).alias("b"))
    return best.select("state", F.col("b.date").alias("peak_date"),
                       F.col("b.avg7_confirmed").alias("peak_avg7"))


def case_fatality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest cumulative cases and deaths per state, and deaths per case."""
    history = history_rows(spark, data_dir)
    last = history.groupBy("state").agg(
        F.max_by(F.struct("date", "confirmed", "deaths"), "date").alias("r"))
    return last.select(
        "state", F.col("r.date").alias("last_date"), F.col("r.confirmed").alias("confirmed"),
        F.col("r.deaths").alias("deaths"),
        F.when(F.col("r.confirmed") > 0, F.col("r.deaths").cast("double")
               / F.col("r.confirmed")).alias("fatality_ratio"))


def state_first_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: first history date, first date with new cases, first with new deaths."""
    history = history_rows(spark, data_dir)
    return history.groupBy("state").agg(
        F.min("date").alias("first_report_date"),
        F.min(F.when(F.col("confirmed_daily") > 0, F.col("date"))).alias("first_case_date"),
        F.min(F.when(F.col("deaths_daily") > 0, F.col("date"))).alias("first_death_date"))


def state_population_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates where a state's rolled-up population differs from its previous history date."""
    history = history_rows(spark, data_dir)
    w = Window.partitionBy("state").orderBy("date")
    prev = history.select("state", "date", "population",
                          F.lag("date").over(w).alias("prev_date"),
                          F.lag("population").over(w).alias("prev_population"))
    return prev.where(F.col("prev_date").isNotNull()
                      & (F.col("population") != F.col("prev_population"))) \
        .select("state", "date", "prev_date", "prev_population", "population")


def state_doubling_time(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per state: report dates its cumulative cases took to double up to ``as_of``."""
    history = history_rows(spark, data_dir).where(F.col("date") <= F.lit(as_date(as_of)))
    latest = history.groupBy("state").agg(
        F.max_by(F.struct("date", "confirmed"), "date").alias("r")) \
        .select("state", F.col("r.date").alias("latest_date"),
                F.col("r.confirmed").alias("confirmed")).where(F.col("confirmed") > 0)
    halves = history.select("state", F.col("date").alias("d"), F.col("confirmed").alias("c")) \
        .join(latest, "state").where(F.col("c") * 2 <= F.col("confirmed")) \
        .groupBy("state").agg(F.max("d").alias("half_date"))
    out = latest.join(halves, "state", "left")
    return out.select("state", "latest_date", "confirmed", "half_date",
                      F.datediff("latest_date", "half_date").cast("int").alias("doubling_days"))


def state_daily_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide export of new cases: one row per history date, one column per state.

    The columns are the distinct states of the history.
    """
    history = history_rows(spark, data_dir)
    states = [r["state"] for r in history.select("state").distinct().orderBy("state").collect()]
    return history.groupBy("date").pivot("state", states).agg(F.first("confirmed_daily")) \
        .orderBy("date")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each state's snapshot indices."""
    snaps = backfill_rows(spark, data_dir)
    w = Window.partitionBy("state").orderBy("date")
    prev = snaps.select("date", "state", "confirmed_daily", "active_idx", "density_idx",
                        F.lag("date").over(w).alias("prev_date"),
                        F.lag("confirmed_daily").over(w).alias("pc"),
                        F.lag("active_idx").over(w).alias("pa"),
                        F.lag("density_idx").over(w).alias("pd"))
    return prev.where(F.col("prev_date").isNotNull()).select(
        "date", "state", "prev_date",
        (F.col("confirmed_daily") - F.col("pc")).cast("bigint").alias("cases_change"),
        (F.col("active_idx") - F.col("pa")).alias("active_change"),
        (F.col("density_idx") - F.col("pd")).alias("density_change"))


def snapshot_threshold_crossings(spark: SparkSession, data_dir: str, level: float = 5.0
                                 ) -> DataFrame:
    """Dates where a state's active index crossed ``level`` up or down."""
    snaps = backfill_rows(spark, data_dir).where(F.col("active_idx").isNotNull())
    w = Window.partitionBy("state").orderBy("date")
    prev = snaps.select("state", "date", "active_idx",
                        F.lag("active_idx").over(w).alias("prev"))
    up = (F.col("active_idx") >= level) & (F.col("prev") < level)
    down = (F.col("active_idx") < level) & (F.col("prev") >= level)
    return prev.where(F.col("prev").isNotNull() & (up | down)).select(
        "state", "date", F.when(up, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        "active_idx")


def state_rank_by_active_idx(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked on every date by active index; ties share a rank."""
    snaps = backfill_rows(spark, data_dir).where(F.col("active_idx").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("active_idx").desc())
    return snaps.select("date", "state", "active_idx",
                        F.rank().over(w).cast("int").alias("rank"),
                        F.count(F.lit(1)).over(Window.partitionBy("date")).cast("int")
                        .alias("states_ranked"))


def state_top_density(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10
                      ) -> DataFrame:
    """The k states with the highest window cases per 1,000 square miles."""
    snap = state_snapshot(window_history(spark, data_dir, as_of), lookup(spark, data_dir), as_of)
    order = [F.col("density_idx").desc(), F.col("state").asc()]
    top = snap.where(F.col("density_idx").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "state", "density_idx", "confirmed_daily", "area")


def state_curve_similarity(spark: SparkSession, data_dir: str, min_points: int = 30
                           ) -> DataFrame:
    """Pearson correlation of the seven-report averages of every pair of states.

    States are bounded by the lookup (tens), so the pairs per date are bounded
    too; the self-join is on the date key, and each pair's statistic is a
    mergeable aggregate.
    """
    avg = rolling_average(history_rows(spark, data_dir), 7).select("date", "state",
                                                                   "avg7_confirmed")
    a = avg.select("date", F.col("state").alias("state_a"), F.col("avg7_confirmed").alias("x"))
    b = avg.select("date", F.col("state").alias("state_b"), F.col("avg7_confirmed").alias("y"))
    pairs = a.join(b, "date").where(F.col("state_a") < F.col("state_b"))
    stats = pairs.groupBy("state_a", "state_b").agg(
        F.count(F.lit(1)).alias("points"), F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"), F.corr("x", "y").alias("correlation"))
    return stats.where((F.col("points") >= min_points) & (F.col("vx") > 0) & (F.col("vy") > 0)) \
        .select("state_a", "state_b", "points", "correlation")


def state_deaths_lag(spark: SparkSession, data_dir: str, max_lag: int = 28,
                     min_pairs: int = 30) -> DataFrame:
    """Per state, the lag (in reports) at which deaths best follow cases."""
    avg = rolling_average(history_rows(spark, data_dir), 7)
    idx = avg.withColumn("i", F.row_number().over(Window.partitionBy("state").orderBy("date")))
    cases = idx.select("state", "i", F.col("avg7_confirmed").alias("x"))
    deaths = idx.select("state", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"),
                        "i", F.col("avg7_deaths").alias("y")) \
        .withColumn("i", F.col("i") - F.col("lag"))
    pairs = cases.join(deaths, ["state", "i"])
    stats = pairs.groupBy("state", "lag").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.corr("x", "y").alias("c"))
    ok = stats.where((F.col("n") >= min_pairs) & (F.col("vx") > 0) & (F.col("vy") > 0))
    best = ok.groupBy("state").agg(F.max(F.struct(F.col("c"), F.negative("lag").alias("neg"),
                                                  F.col("lag"))).alias("b"))
    return best.select("state", F.col("b.lag").cast("int").alias("best_lag"),
                       F.col("b.c").alias("best_corr"))
