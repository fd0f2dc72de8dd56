"""County views: windows, rankings, spans, gaps and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.dates import hours_after_day_end, report_date_of
from casetrends.functions.indices import per_thousand, safe_ratio
from casetrends.operators import county as county_ops
from casetrends.operators.county import HISTORY_CARRY
from casetrends.operators.geo import trim_spaces
from casetrends.operators.ranking import positions
from casetrends.operators.series import (county_spans, expanded_spans, previous_row,
                                         report_calendar)
from casetrends.operators.snapshot import state_snapshot
from casetrends.plans.common import (DEFAULT_AS_OF, archive_dates, current_rows,
                                     lookup, table_dir, window_history, window_rows)
from casetrends.sinks.tables import overwrite_table
from casetrends.sources.tables import read_county_reports

WINDOW_COLUMNS = ["uid", "state", "population", "confirmed_daily", "deaths_daily",
                  "active_idx"]


def window_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """County window totals with the county name, for the jobs built on them."""
    return county_ops.county_window_totals(window_rows(spark, data_dir, as_of), as_of,
                                           dates=archive_dates(spark, data_dir))


def county_window_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                         ) -> DataFrame:
    """Per county: cases and deaths over the 14 latest report dates, and cases per 1,000."""
    return window_totals(spark, data_dir, as_of).select(*WINDOW_COLUMNS)


def residents_at_high_rates(spark: SparkSession, data_dir: str, level: float = 5.0,
                            window: int = 14) -> DataFrame:
    """Per report date: counties and residents with a recent case rate of ``level`` or more.

    Rates are those of ``county_window_totals`` as of each date.  A county's last row is carried
    over the dates that it missed while the row is in the window, so one pass over each county's
    dates gives all its windows.
    """
    calendar = report_calendar(archive_dates(spark, data_dir))
    rows = (current_rows(spark, data_dir, HISTORY_CARRY[:2])
            .join(calendar.withColumnRenamed("date", "report_date"), "report_date")
            .select("uid", "population", "confirmed_daily", F.col("rank").alias("own")))
    by_county = Window.partitionBy("uid")
    until = F.least(F.col("own") + window - 1, F.lead("own").over(by_county.orderBy("own")) - 1)
    carried = (rows.withColumn("until", until)
               .select("*", F.explode(F.sequence("own", "until")).alias("rank")))
    recent = by_county.orderBy("rank").rangeBetween(1 - window, Window.currentRow)
    cases = F.sum(F.when(F.col("rank") == F.col("own"), F.col("confirmed_daily"))).over(recent)
    rate = per_thousand(F.coalesce(cases, F.lit(0)), F.col("population"), 1000)
    rated = carried.select("rank", "population", rate.alias("rate")).where("rate is not null")
    high = F.col("rate") >= level
    totals = rated.groupBy("rank").agg(
        F.count("*").alias("counties"), F.sum("population").alias("residents"),
        F.count_if(high).alias("high_counties"), F.sum(F.when(high, F.col("population"))).alias("high_residents"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("counties", "residents", "high_counties", "high_residents")]
    return (calendar.join(totals, "rank", "left").select(F.col("date").alias("report_date"), *counts)
            .withColumn("high_share", safe_ratio(F.col("high_residents"), F.col("residents"))))


def top_counties_by_rate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         k: int = 20) -> DataFrame:
    """The k counties with the highest recent cases per 1,000 residents.

    ``orderBy().limit()`` runs as a top-k in each task; only k rows per task
    reach the final merge.
    """
    order = [F.col("active_idx").desc(), F.col("uid").asc()]
    top = (window_totals(spark, data_dir, as_of).where(F.col("active_idx").isNotNull())
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "uid", "county", "state", "population", "confirmed_daily", "active_idx")


def county_share_of_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                          ) -> DataFrame:
    """Each county's share of its state's window cases."""
    totals = county_window_totals(spark, data_dir, as_of).where(F.col("state").isNotNull())
    states = totals.groupBy("state").agg(F.sum("confirmed_daily").cast("bigint")
                                         .alias("state_cases"))
    return totals.join(states, "state").select(
        "uid", "state", "confirmed_daily", "state_cases",
        safe_ratio(F.col("confirmed_daily"), F.col("state_cases")).alias("share"))


def hotspot_counties(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     factor: float = 2.0, min_cases: int = 50) -> DataFrame:
    """Counties whose window rate is at least ``factor`` times their state's."""
    counties = county_window_totals(spark, data_dir, as_of)
    states = state_snapshot(window_history(spark, data_dir, as_of), lookup(spark, data_dir), as_of) \
        .select("state", F.col("active_idx").alias("state_active_idx"))
    joined = counties.join(states, "state")
    hot = joined.where(F.col("active_idx").isNotNull()
                       & (F.col("confirmed_daily") >= min_cases)
                       & F.col("state_active_idx").isNotNull()
                       & (F.col("state_active_idx") > 0)
                       & (F.col("active_idx") >= F.lit(factor) * F.col("state_active_idx")))
    return hot.select("uid", "state", "active_idx", "state_active_idx",
                      (F.col("active_idx") / F.col("state_active_idx")).alias("ratio"))


def county_reporting_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last report per county and the report dates it missed between them."""
    current = current_rows(spark, data_dir, [])
    spans = county_spans(current, report_calendar(archive_dates(spark, data_dir)))
    return spans.select(
        "uid", "first_date", "last_date", F.col("dates_reported").cast("bigint"),
        (F.col("last_rank") - F.col("first_rank") + 1 - F.col("dates_reported"))
        .cast("bigint").alias("missing_dates"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (county, report date) missed between the county's first and last report."""
    current = current_rows(spark, data_dir, [])
    expected = expanded_spans(current, archive_dates(spark, data_dir))
    return expected.join(current.select("uid", "report_date"), ["uid", "report_date"],
                         "left_anti").select("uid", F.col("report_date").alias("missing_date"))


def county_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular county-by-report-date series; missing dates carry cumulative counts."""
    current = current_rows(spark, data_dir, ["state", "population", "confirmed", "deaths"])
    expected = expanded_spans(current, archive_dates(spark, data_dir))
    present = current.select("uid", "report_date",
                             F.struct("confirmed", "deaths").alias("cum"),
                             "confirmed_daily", "deaths_daily")
    series = expected.join(present, ["uid", "report_date"], "left")
    w = Window.partitionBy("uid").orderBy("report_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = series.withColumn("carried", F.last("cum", ignorenulls=True).over(w))
    imputed = F.col("cum").isNull()
    return carried.select(
        "uid", "report_date",
        F.col("carried.confirmed").alias("confirmed"), F.col("carried.deaths").alias("deaths"),
        F.when(imputed, F.lit(0).cast("bigint")).otherwise(F.col("confirmed_daily"))
        .alias("confirmed_daily"),
        F.when(imputed, F.lit(0).cast("bigint")).otherwise(F.col("deaths_daily"))
        .alias("deaths_daily"),
        imputed.alias("imputed"))


def county_zero_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's longest run of consecutive reports with zero new cases."""
    current = current_rows(spark, data_dir, []).select("uid", "report_date", "confirmed_daily")
    zero = F.coalesce(F.col("confirmed_daily") == 0, F.lit(False))
    w = Window.partitionBy("uid").orderBy("report_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = current.withColumn("zero", zero) \
        .withColumn("run", F.sum(F.when(zero, 0).otherwise(1)).over(w))
    runs = tagged.where("zero").groupBy("uid", "run").agg(
        F.count(F.lit(1)).alias("streak"), F.min("report_date").alias("start_date"),
        F.max("report_date").alias("end_date"))
    best = runs.groupBy("uid").agg(
        F.max(F.struct(F.col("streak"), F.negative(F.unix_date("start_date")).alias("neg"),
                       F.col("start_date"), F.col("end_date"))).alias("b"))
    uids = current.select("uid").distinct()
    return uids.join(best, "uid", "left").select(
        "uid", F.coalesce(F.col("b.streak"), F.lit(0)).cast("int").alias("streak"),
        F.col("b.start_date").alias("start_date"), F.col("b.end_date").alias("end_date"))


def county_trend_slopes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        window: int = 14, min_points: int = 7) -> DataFrame:
    """Least-squares slope of new cases per day over the trailing window, per county."""
    from casetrends.operators.windows import trailing_dates
    from casetrends.functions.dates import as_date

    current = window_rows(spark, data_dir, as_of, window)
    members = trailing_dates(archive_dates(spark, data_dir), as_of, window)
    points = (current.join(members.withColumnRenamed("date", "report_date"), "report_date",
                           "left_semi")
              .where(F.col("confirmed_daily").isNotNull())
              .select("uid",
                      F.datediff("report_date", F.lit(as_date(as_of))).cast("double").alias("x"),
                      F.col("confirmed_daily").cast("double").alias("y")))
    fit = points.groupBy("uid").agg(F.count(F.lit(1)).alias("points"),
                                    F.count_distinct("x").alias("xs"),
                                    F.regr_slope("y", "x").alias("slope"))
    return fit.where((F.col("points") >= min_points) & (F.col("xs") >= 2)).select(
        "uid", F.col("points").cast("int"), "slope")


def cumulative_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose cumulative counts differ from the previous report plus new counts."""
    rows = previous_row(current_rows(spark, data_dir, HISTORY_CARRY), ["confirmed", "deaths"])
    exp_c = F.col("prev_confirmed") + F.col("confirmed_daily")
    exp_d = F.col("prev_deaths") + F.col("deaths_daily")
    out = rows.where(F.col("prev_date").isNotNull()).select(
        "uid", "report_date", "prev_date", "confirmed", exp_c.alias("expected_confirmed"),
        "deaths", exp_d.alias("expected_deaths"))
    bad_c = F.col("expected_confirmed").isNotNull() & \
        ~F.col("confirmed").eqNullSafe(F.col("expected_confirmed"))
    bad_d = F.col("expected_deaths").isNotNull() & \
        ~F.col("deaths").eqNullSafe(F.col("expected_deaths"))
    return out.where(bad_c | bad_d)


def negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: how many new counts were negative and their total."""
    rows = current_rows(spark, data_dir, ["state"]).where(F.col("state").isNotNull())
    cneg = F.col("confirmed_daily") < 0
    dneg = F.col("deaths_daily") < 0
    return rows.groupBy("state").agg(
        F.count(F.when(cneg, 1)).alias("negative_case_rows"),
        F.coalesce(F.sum(F.when(cneg, F.col("confirmed_daily"))), F.lit(0)).cast("bigint")
        .alias("negative_cases"),
        F.count(F.when(dneg, 1)).alias("negative_death_rows"),
        F.coalesce(F.sum(F.when(dneg, F.col("deaths_daily"))), F.lit(0)).cast("bigint")
        .alias("negative_deaths"))


def county_population_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties reporting at least two different populations."""
    rows = current_rows(spark, data_dir, ["state", "population"])
    stats = rows.groupBy("uid").agg(
        F.min("population").alias("min_population"), F.max("population").alias("max_population"),
        F.count_distinct("population").alias("values"),
        F.count(F.when(F.col("population").isNull(), 1)).alias("null_rows"))
    return stats.where(F.col("values") >= 2)


def late_arrivals(spark: SparkSession, data_dir: str, late_hours: float = 48.0) -> DataFrame:
    """Per state: current rows that landed more than 48 hours after their day ended."""
    rows = current_rows(spark, data_dir, ["state"]).where(F.col("state").isNotNull()) \
        .withColumn("delay", hours_after_day_end(F.col("ingested_at"), F.col("report_date")))
    stats = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > late_hours, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_hours"))
    return stats.select("state", "rows", "late_rows",
                        safe_ratio(F.col("late_rows"), F.col("rows")).alias("late_share"),
                        "max_delay_hours")


def data_dump_days(spark: SparkSession, data_dir: str, factor: float = 10.0,
                   min_cases: int = 50, history: int = 14, min_values: int = 7) -> DataFrame:
    """Reports whose new cases jump far above the county's recent mean (backlog dumps)."""
    rows = current_rows(spark, data_dir, ["state"])
    w = Window.partitionBy("uid").orderBy("report_date").rowsBetween(-history, -1)
    scored = rows.withColumn("baseline_n", F.count("confirmed_daily").over(w)) \
        .withColumn("baseline", F.avg(F.col("confirmed_daily").cast("double")).over(w))
    flagged = scored.where((F.col("baseline_n") >= min_values)
                           & (F.col("confirmed_daily") >= min_cases)
                           & (F.col("confirmed_daily")
                              > F.lit(factor) * F.greatest(F.col("baseline"), F.lit(1.0))))
    return flagged.select("uid", "report_date", "state", "confirmed_daily", "baseline")


def _rate_rows(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return county_window_totals(spark, data_dir, as_of) \
        .where(F.col("state").isNotNull() & F.col("active_idx").isNotNull())


PERCENTS = (50, 90, 99)


def county_rate_percentiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                            ) -> DataFrame:
    """Exact lower percentiles of county rates per state.

    The p-th lower percentile of n values is the value at 1-based rank
    ceil(p * n / 100).  Ranks come from ``positions``, which slices each
    state across tasks instead of sorting a whole state in one task.
    """
    rates = _rate_rows(spark, data_dir, as_of).select("state", "uid", "active_idx")
    counts = rates.groupBy("state").agg(F.count(F.lit(1)).alias("counties"))
    ranked = positions(rates, ["state"], ["active_idx", "uid"], name="pos")
    wanted = counts.select("state", "counties", F.explode(F.array(*[
        F.struct(F.lit(p).alias("p"), ((F.col("counties") * p + 99) / 100).cast("bigint")
                 .alias("k")) for p in PERCENTS])).alias("w")) \
        .select("state", "counties", "w.p", "w.k")
    picked = wanted.join(ranked.withColumn("k", F.col("pos") + 1), ["state", "k"])
    wide = picked.groupBy("state", "counties").pivot("p", list(PERCENTS)).agg(
        F.first("active_idx"))
    return wide.select("state", F.col("counties").cast("bigint"),
                       *[F.col(str(p)).alias(f"p{p}") for p in PERCENTS])


def approx_county_rate_quantiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                 accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles per state from a mergeable quantile sketch (rank error 1/accuracy)."""
    rates = _rate_rows(spark, data_dir, as_of)
    q = F.percentile_approx("active_idx", [p / 100 for p in PERCENTS], accuracy)
    agg = rates.groupBy("state").agg(F.count(F.lit(1)).alias("counties"), q.alias("q"))
    return agg.select("state", "counties",
                      *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate(PERCENTS)])


def approx_distinct_counties(spark: SparkSession, data_dir: str, rsd: float = 0.01
                             ) -> DataFrame:
    """Approximate distinct reporting counties per state and month (HyperLogLog++)."""
    rows = read_county_reports(spark, data_dir).withColumn(
        "report_date", report_date_of(F.col("date")))
    rows = rows.where(F.col("uid").isNotNull() & F.col("state").isNotNull()
                      & F.col("report_date").isNotNull())
    return rows.groupBy("state", F.trunc("report_date", "month").alias("month")).agg(
        F.approx_count_distinct("uid", rsd).alias("counties"))


def approx_heavy_counties(spark: SparkSession, data_dir: str, share: float = 0.01
                          ) -> DataFrame:
    """Counties contributing more than ``share`` of all positive new cases.

    One aggregation pass: per-county sums are combined in each task before
    the shuffle, and the grand total is a one-row aggregate joined back.
    """
    rows = current_rows(spark, data_dir, []).select(
        "uid", F.greatest(F.coalesce("confirmed_daily", F.lit(0)), F.lit(0)).alias("c"))
    per = rows.groupBy("uid").agg(F.sum("c").cast("bigint").alias("cases"))
    total = per.agg(F.sum("cases").alias("total")).withColumn("one", F.lit(1))
    return per.withColumn("one", F.lit(1)).join(F.broadcast(total), "one") \
        .where(F.col("cases") > F.lit(share) * F.col("total")).select("uid", "cases")


def county_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05,
                  seed: int = 7) -> DataFrame:
    """A reproducible ~5% sample of counties with their full current series.

    A county is chosen when a hash of (seed, uid) falls below ``fraction``,
    so the choice never changes as data is added.
    """
    rows = current_rows(spark, data_dir, ["state", "population"]).where(F.col("state").isNotNull())
    u = F.xxhash64(F.lit(seed), F.col("uid")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") \
        / F.lit(float(2 ** 63))
    return rows.where(u < fraction).select("uid", "report_date", "state", "population",
                                            "confirmed_daily", "deaths_daily")


def county_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """County reports revised after landing, with first and current new-case counts."""
    landed = county_ops.with_report_date(read_county_reports(spark, data_dir))
    versions = landed.groupBy("uid", "report_date").agg(
        F.count_distinct(F.struct(*schemas.MEASURES)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min(F.struct("ingested_at", "confirmed_daily")).alias("first"))
    revised = versions.where(F.col("versions") >= 2)
    current = current_rows(spark, data_dir, []).select(
        "uid", "report_date", F.col("confirmed_daily").alias("current_confirmed_daily"))
    return revised.join(current, ["uid", "report_date"]).select(
        "uid", "report_date", "versions", "first_ingested_at", "last_ingested_at",
        F.col("first.confirmed_daily").alias("first_confirmed_daily"),
        "current_confirmed_daily")


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date: landed rows, distinct rows, current rows, repeats and superseded."""
    landed = county_ops.with_report_date(read_county_reports(spark, data_dir))
    cols = [f.name for f in schemas.COUNTY_REPORTS.fields]
    distinct = landed.groupBy(*cols, "report_date").agg(F.count(F.lit(1)).alias("copies"))
    per_day = distinct.groupBy("report_date").agg(
        F.sum("copies").alias("landed_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    current = current_rows(spark, data_dir, []).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("current_rows"))
    return per_day.join(current, "report_date").select(
        "report_date", F.col("landed_rows").cast("bigint"), "distinct_rows", "current_rows",
        (F.col("landed_rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("current_rows")).alias("superseded"))


QUARANTINE_REASONS = ["no_uid", "bad_date", "no_state", "no_daily", "negative_cumulative"]


def quarantine_reasons(reports: DataFrame) -> DataFrame:
    """Landed rows with the reasons they cannot be used as they are."""
    checks = [
        F.col("uid").isNull(),
        report_date_of(F.col("date")).isNull(),
        F.col("state").isNull() | (trim_spaces(F.col("state")) == ""),
        F.col("confirmed_daily").isNull() | F.col("deaths_daily").isNull(),
        F.coalesce(F.col("confirmed") < 0, F.lit(False))
        | F.coalesce(F.col("deaths") < 0, F.lit(False)),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name))
                                        for c, name in zip(checks, QUARANTINE_REASONS)]))
    return reports.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def county_record_quarantine(spark: SparkSession, data_dir: str,
                             warehouse: str | None = None) -> DataFrame:
    """Write unusable landed rows, with every reason, to the quarantine table."""
    bad = quarantine_reasons(read_county_reports(spark, data_dir))
    path = table_dir(spark, data_dir, "county_quarantine", warehouse)
    overwrite_table(bad, path)
    return spark.read.parquet(path)
