"""Reports over the whole archive: totals with subtotals, allocated cases, active counties, load checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.phases import GrowthPhases
from casetrends.operators.feed import checked_messages
from casetrends.operators.outages import feed_outages as find_outages
from casetrends.plans.common import archive_marks, current_rows, history_rows, table_dir
from casetrends.plans.snapshots import live_history
from casetrends.plans.states import weekly_totals
from casetrends.session import apply_job_conf, ensure_checkpoint_dir
from casetrends.sinks.tables import create_if_absent, overwrite_partitions
from casetrends.sources.tables import read_county_reports, read_feed_messages, read_fetch_attempts

LEVELS = ["state_month", "state", "month", "all"]


def monthly_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases, deaths and reporting counties by state and month, with all subtotals.

    Counties are summed by month first, so the four levels share one small table.
    """
    rows = current_rows(spark, data_dir, ["state"]).where("state is not null")
    months = rows.groupBy("state", F.trunc("report_date", "month").alias("month"), "uid").agg(
        F.sum("confirmed_daily").alias("confirmed_daily"), F.sum("deaths_daily").alias("deaths_daily"))
    levels = months.groupingSets([["state", "month"], ["state"], ["month"], []], "state", "month").agg(
        F.grouping_id().alias("level"), F.count_distinct("uid").alias("counties"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("confirmed_daily", "deaths_daily")])
    # The grouping id has one bit for each column that a level leaves out, the month last.
    return levels.withColumn("level", F.array(*map(F.lit, LEVELS))[F.col("level").cast("int")]).select(
        "level", "state", "month", "counties", "confirmed_daily", "deaths_daily")


def county_case_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """County counts with their share, by population, of the state's counts without a county."""
    rows = current_rows(spark, data_dir, ["state", "population"]).where("state is not null")
    placed = F.coalesce(F.col("population") > 0, F.lit(False))
    counts = ["confirmed_daily", "deaths_daily"]
    loose = rows.groupBy("report_date", "state").agg(
        F.sum(F.when(placed, F.col("population"))).alias("residents"),
        *[F.coalesce(F.sum(F.when(~placed, F.col(c))), F.lit(0)).alias(f"loose_{c}") for c in counts])

    def allocated(count: str) -> Column:
        share = F.col(f"loose_{count}").cast("double") * F.col("population") / F.col("residents")
        return (F.coalesce(count, F.lit(0)) + share).alias(count.replace("daily", "allocated"))
    return rows.where(placed).join(loose, ["report_date", "state"]).select(
        "uid", "report_date", "state", "population", *map(allocated, counts))


ACTIVITY = schemas.struct(("landed", schemas.L), ("latest", schemas.TS), ("summary", schemas.T.BinaryType()), ("report_date", schemas.D))
SUMMARY_BITS = 14  # an error of about 0.8 %


def _store_activity(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """One summary of the active counties per report date; only dates whose rows changed are made anew."""
    create_if_absent(spark, path, ACTIVITY, ["report_date"])
    marks = archive_marks(spark, data_dir).checkpoint()
    stored = spark.read.schema(ACTIVITY).parquet(path).select("report_date", "landed", "latest")
    dates = sorted(r["report_date"] for r in marks.exceptAll(stored.select(marks.columns)).select("report_date").collect())
    if dates:
        active = F.when(F.col("confirmed_daily") > 0, F.col("uid"))
        made = (current_rows(spark, data_dir, [], first=dates[0], last=dates[-1]).where(F.col("report_date").isin(dates))
                .groupBy("report_date").agg(F.hll_sketch_agg(active, SUMMARY_BITS).alias("summary")))
        overwrite_partitions(made.join(marks, "report_date").select(*ACTIVITY.names), path, ["report_date"], cluster_by=[])
    return spark.read.schema(ACTIVITY).parquet(path)


def active_counties_by_span(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Approximate number of counties with new cases in the 7, 28 and 90 days up to each report date.

    A county counts once however often spans overlap, so longer spans are put together from a few
    shorter ones instead of all their days.
    """
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    stored = _store_activity(spark, data_dir, table_dir(spark, data_dir, "county_activity", warehouse))

    def united(spans: DataFrame, offsets: list[int]) -> DataFrame:
        later = F.explode(F.array(*[F.date_add("day", k) for k in offsets])).alias("day")
        return spans.select(later, "summary").groupBy("day").agg(F.hll_union_agg("summary").alias("summary")).checkpoint()
    week = united(stored.select(F.col("report_date").alias("day"), "summary"), list(range(7)))
    month = united(week, [0, 7, 14, 21])
    quarter = united(month, [0, 28, 56, 62])
    dates = stored.select(F.col("report_date").alias("day"))
    parts = [spans.join(dates, "day", "left_semi").select(F.col("day").alias("report_date"), F.lit(days).alias("days"),
                                                          F.hll_sketch_estimate("summary").alias("counties"))
             for days, spans in ((7, week), (28, month), (90, quarter))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CHECK_LIMITS = {"states": 1.1, "population": 1.1, "confirmed_daily": 3.0}


def history_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date of the history against the date a week earlier, to catch partly landed or doubled days."""
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    checked = checked_messages(read_feed_messages(spark, data_dir)).drop("data").checkpoint()
    totals = live_history(read_county_reports(spark, data_dir), checked).groupBy("date").agg(
        F.count("*").alias("states"), F.sum("population").alias("population"), F.sum("confirmed_daily").alias("confirmed_daily"))
    metrics = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.lit(limit).alias("limit"))
                                  for m, limit in CHECK_LIMITS.items()]))
    rows = totals.select("date", metrics.alias("m")).select("date", "m.*").checkpoint()
    before = rows.select(F.date_add("date", 7).alias("date"), "metric", F.col("value").alias("week_before"))
    low, high = F.least("value", "week_before"), F.greatest("value", "week_before")
    ratio = F.when(F.col("week_before").isNotNull() & (low > 0), high / low)
    status = F.when(F.col("ratio").isNull(), "unchecked").when(F.col("ratio") > F.col("limit"), "failed").otherwise("passed")
    return rows.join(before, ["date", "metric"], "left").withColumn("ratio", ratio).select(
        "date", "metric", "value", "week_before", "ratio", status.alias("status"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which no request for any page got data."""
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    return find_outages(read_fetch_attempts(spark, data_dir))


def state_growth_phases(spark: SparkSession, data_dir: str, penalty: float = 1.0, min_weeks: int = 3) -> DataFrame:
    """Each state's weekly curve, cut into phases of steady growth or decline."""
    weeks = weekly_totals(history_rows(spark, data_dir)).select(
        "state", "week_start", (F.col("confirmed_daily") / F.col("dates_reported")).alias("daily"),
        F.lit(penalty).alias("penalty"), F.lit(min_weeks).alias("min_weeks"))
    return GrowthPhases(weeks.asTable().partitionBy("state").orderBy("week_start"))
