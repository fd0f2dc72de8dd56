"""Models over the case series: forecasts, trajectory clusters, R(t), anomalies, nowcasts."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrends.functions.dates import MICROS_PER_DAY, as_date, week_start
from casetrends.operators.county import with_report_date
from casetrends.plans.common import current_rows, history_rows
from casetrends.sources.tables import read_county_reports


# --------------------------------------------------------------------------
# State case forecast
# --------------------------------------------------------------------------

HORIZON = 14
DAMPINGS = (0.0, 0.25, 0.5, 1.0)
# A trend is used only if it beat the plain mean by this share in each of the latest periods.
TRIALS, LEAST_GAIN = 6, 0.05


def _levels(history: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """Per cut and state: mean of its last 7 rows up to the cut, and of the 7 rows before."""
    order = Window.partitionBy("state").orderBy("date")
    means = history.select(
        "state", "date", F.lead("date").over(order).alias("next_date"),
        F.avg("confirmed_daily").over(order.rowsBetween(-6, 0)).alias("level"),
        F.avg("confirmed_daily").over(order.rowsBetween(-13, -7)).alias("previous"))
    held = F.filter(F.array(*map(F.lit, cuts)), lambda c: (c >= F.col("date")) & (F.col("next_date").isNull() | (c < F.col("next_date"))))
    return means.select("state", "level", "previous", F.explode(held).alias("cut"))


def forecasts(history: DataFrame, cuts: list[dt.date], horizon: int = HORIZON) -> DataFrame:
    """Forecasts (cut, h, state, date, forecast, naive) for the ``horizon`` history dates after each cut.

    A forecast is the mean of the state's last 7 rows plus a damped trend.  How strong the trend is,
    none included, is decided for each cut by how the candidates did on the ``TRIALS`` periods
    before it; nothing after a cut influences its forecasts.  ``naive`` is the mean alone.  Cuts and
    dates are bounded by the calendar.
    """
    spark = history.sparkSession
    dates = sorted(r["date"] for r in history.select("date").distinct().collect())
    rank = {cut: bisect_right(dates, cut) for cut in cuts}
    trials = {cut: [dates[k - 1] for k in range(rank[cut] - horizon, horizon, -horizon)][:TRIALS] for cut in cuts}
    every = sorted({*cuts, *(t for tried in trials.values() for t in tried)})
    if not every:
        every = [dt.date.min]
    targets = [(cut, h, date) for cut in every
               for h, date in enumerate(dates[bisect_right(dates, cut):][:horizon], 1)]
    slope = (F.col("level") - F.coalesce("previous", "level")) / 7.0
    tried = _levels(history, every).join(spark.createDataFrame(targets, "cut date, h int, date date"), "cut").select(
        "cut", "h", "state", "date", F.col("level").alias("naive"), F.explode(F.array(*[
            F.struct(F.lit(d).alias("damping"), F.greatest(F.col("level") + d * slope * (F.col("h") + 3), F.lit(0.0)).alias("forecast"))
            for d in DAMPINGS])).alias("f")).select("cut", "h", "state", "date", "naive", "f.*")
    errors = {(r["cut"], r["damping"]): r["error"] for r in tried.join(history, ["state", "date"]).groupBy("cut", "damping").agg(
        F.avg(F.abs(F.col("forecast") - F.col("confirmed_daily"))).alias("error")).collect()}

    def best(cut: dt.date) -> float:
        sure = [d for d in DAMPINGS[1:] if len(trials[cut]) == TRIALS and all(
            errors[t, d] <= (1 - LEAST_GAIN) * errors[t, 0.0] for t in trials[cut])]
        return min(sure, key=lambda d: sum(errors[t, d] for t in trials[cut]), default=0.0)
    chosen = spark.createDataFrame([(cut, best(cut)) for cut in cuts], "cut date, damping double")
    return tried.join(chosen, ["cut", "damping"]).select("cut", "h", "state", "date", "forecast", "naive")


def state_case_forecast(spark: SparkSession, data_dir: str, cutoff="2021-03-21", horizon: int = HORIZON) -> DataFrame:
    """Each state's new cases on the ``horizon`` history dates after ``cutoff``, from earlier rows only."""
    return forecasts(history_rows(spark, data_dir), [as_date(cutoff)], horizon).select(
        "state", "date", F.col("forecast").alias("forecast_confirmed"))


def forecast_backtest(spark: SparkSession, data_dir: str, least_before: int = 28) -> DataFrame:
    """Mean error per day ahead of the forecasts from each month's first day, and of the plain mean."""
    history = history_rows(spark, data_dir)
    dates = sorted(r["date"] for r in history.select("date").distinct().collect())
    firsts = sorted({d.replace(day=1) for d in dates})
    cuts = [c for c in firsts if bisect_right(dates, c) >= least_before and len(dates) - bisect_right(dates, c) >= HORIZON]
    actual = history.select("state", "date", "confirmed_daily")

    def error(column: str) -> Column:
        return F.avg(F.abs(F.col(column) - F.col("confirmed_daily")))
    return forecasts(history, cuts).join(actual, ["state", "date"], "left").groupBy(F.col("cut").alias("cutoff"), F.col("h").alias("horizon")).agg(
        F.count("confirmed_daily").alias("states"), error("forecast").alias("mae_forecast"), error("naive").alias("mae_naive"))


# --------------------------------------------------------------------------
# County trajectory clusters
# --------------------------------------------------------------------------

def weekly_rate_features(current: DataFrame) -> tuple[DataFrame, list]:
    """Per county (latest population above 0): weekly cases per 1,000 residents as columns.

    Weeks are the Monday-to-Sunday weeks holding any report date; missing
    weeks are 0.  The week list is bounded by the calendar.
    """
    weekly = current.groupBy("uid", week_start(F.col("report_date")).alias("w")).agg(
        F.sum(F.coalesce(F.col("confirmed_daily"), F.lit(0))).alias("cases"),
        F.max(F.struct("report_date", "population")).alias("last")).persist()
    latest = weekly.groupBy("uid").agg(F.max("last")["population"].alias("pop")).where(F.col("pop") > 0)
    weeks = [r["w"] for r in weekly.select("w").distinct().orderBy("w").collect()]
    per_week = weekly.join(latest, "uid").groupBy("uid", "pop").pivot("w", weeks).agg(F.sum("cases"))
    cols = [str(w) for w in weeks]
    features = per_week.select("uid", *[
        (F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("double") * 1000.0 / F.col("pop"))
        .alias(f"w{i}") for i, c in enumerate(cols)])
    return features, [f"w{i}" for i in range(len(cols))]


# Executors add up a cluster's members in any order, which moves its mean by rounding alone and would
# never end a run at zero tolerance.  A county that changes its cluster moves the mean by far more.
SETTLED = 1e-9


def county_trajectory_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 11,
                               max_iter: int = 300, attempts: int = 5) -> DataFrame:
    """Group counties into k clusters of similar weekly case-rate trajectories.

    Distributed k-means (Spark ML) run until no county changes its cluster, so
    each centroid is the mean of its members and each county sits with its
    nearest centroid.  A run that leaves a cluster empty or has not converged
    after ``max_iter`` iterations is repeated with the next seed; if every
    attempt ends so, a RuntimeError is raised.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features, names = weekly_rate_features(current_rows(spark, data_dir, ["state", "population"]))
    # Every iteration reads all vectors, so they lie in one part per core rather than in many small ones.
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(features) \
        .select("uid", "features").repartition(spark.sparkContext.defaultParallelism, "uid").cache()
    for attempt in range(attempts):
        model = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=SETTLED,
                       featuresCol="features", predictionCol="cluster").fit(vectors)
        assigned = model.transform(vectors)
        sizes = assigned.groupBy("cluster").count().count()
        if sizes == k and model.summary.numIter < max_iter:
            break
    else:
        raise RuntimeError(f"no converged result with {k} filled clusters in {attempts} attempts "
                           f"of up to {max_iter} iterations")
    centers = model.clusterCenters()
    centroid = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col("features"))
    mine = F.element_at(centroid, F.col("cluster") + 1)
    sq = F.aggregate(F.zip_with(arr, mine, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, x: acc + x)
    return assigned.select("uid", F.col("cluster").cast("int"), F.sqrt(sq).alias("distance"))


# --------------------------------------------------------------------------
# Effective reproduction number
# --------------------------------------------------------------------------

def serial_interval_weights(mean: float = 4.7, sd: float = 2.9, days: int = 20) -> list[float]:
    """Discretized gamma serial interval over 1..days, normalized to sum to 1.

    Mean 4.7 and standard deviation 2.9 days are the published estimates for
    this disease; the weights are the gamma density at whole days.
    """
    shape = (mean / sd) ** 2
    scale = sd * sd / mean
    dens = [math.exp((shape - 1) * math.log(d) - d / scale - math.lgamma(shape)
                     - shape * math.log(scale)) for d in range(1, days + 1)]
    total = sum(dens)
    return [x / total for x in dens]


def reproduction_number(spark: SparkSession, data_dir: str, window: int = 7,
                        prior_shape: float = 1.0, prior_scale: float = 5.0) -> DataFrame:
    """Per state and date: R(t) from new cases and the serial interval (Cori's method).

    Infectiousness on day t is sum_k I(t-k) w(k); over a trailing ``window``
    of days, R has a gamma posterior with shape prior_shape + sum I and
    scale 1 / (1/prior_scale + sum infectiousness).  Negative corrections
    count as 0 cases.  The interval uses the Wilson-Hilferty approximation
    of gamma quantiles.
    """
    weights = serial_interval_weights()
    history = history_rows(spark, data_dir).select(
        "state", F.unix_date("date").alias("day"), "date",
        F.greatest(F.col("confirmed_daily"), F.lit(0)).cast("double").alias("cases"))
    lags = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("k"), F.lit(w).alias("w"))
                               for i, w in enumerate(weights)]))
    spread = history.select("state", "day", "cases", lags.alias("l")).select(
        "state", (F.col("day") + F.col("l.k")).alias("day"),
        (F.col("cases") * F.col("l.w")).alias("infl"))
    infectious = spread.groupBy("state", "day").agg(F.sum("infl").alias("lam"))
    series = history.join(infectious, ["state", "day"], "left").fillna(0.0, ["lam"])
    w = Window.partitionBy("state").orderBy("day").rangeBetween(-(window - 1), 0)
    summed = series.withColumn("cases_w", F.sum("cases").over(w)) \
        .withColumn("lam_w", F.sum("lam").over(w))
    shape = F.lit(prior_shape) + F.col("cases_w")
    scale = F.lit(1.0) / (F.lit(1.0 / prior_scale) + F.col("lam_w"))

    def quantile(z: float) -> Column:
        c = F.lit(1.0) / (F.lit(9.0) * shape)
        return shape * scale * F.pow(F.greatest(F.lit(1.0) - c + F.lit(z) * F.sqrt(c),
                                                F.lit(0.0)), 3)

    valid = F.col("lam_w") > 0
    return summed.select(
        "state", "date", F.col("cases").alias("new_cases"), F.col("lam").alias("infectiousness"),
        F.when(valid, shape * scale).alias("r_mean"),
        F.when(valid, quantile(-1.959964)).alias("r_lower"),
        F.when(valid, quantile(1.959964)).alias("r_upper"))


# --------------------------------------------------------------------------
# County anomaly scores
# --------------------------------------------------------------------------

def _middle(ordered: str) -> Column:
    """Median of a small sorted array (the trailing reports of one county); NULL when empty."""
    n = F.size(ordered)
    lo = F.element_at(ordered, F.floor((n - 1) / 2).cast("int") + 1)
    hi = F.element_at(ordered, F.floor(n / 2).cast("int") + 1)
    return F.when(n > 0, (lo + hi) / 2.0)


def county_anomaly_scores(spark: SparkSession, data_dir: str, history: int = 14,
                          threshold: float = 6.0) -> DataFrame:
    """Score every current county report by how far its counts sit from the county's norm.

    Expected new cases are the median of the county's previous ``history``
    reports; the residual is scaled by the county's median absolute residual
    over the whole archive (a robust spread learned without labels).  The
    same is done for deaths; the score is the larger of the two.
    """
    rows = current_rows(spark, data_dir, ["state"]).select("uid", "report_date", "state",
                                                "confirmed_daily", "deaths_daily")
    w = Window.partitionBy("uid").orderBy("report_date").rowsBetween(-history, -1)
    scored = rows.withColumn("last_c", F.sort_array(F.collect_list("confirmed_daily").over(w))) \
        .withColumn("last_d", F.sort_array(F.collect_list("deaths_daily").over(w))) \
        .withColumn("exp_c", _middle("last_c")).withColumn("exp_d", _middle("last_d")) \
        .withColumn("res_c", F.col("confirmed_daily") - F.col("exp_c")) \
        .withColumn("res_d", F.col("deaths_daily") - F.col("exp_d"))
    # One row per report date and county, so a county's spread comes from the same pass over its rows.
    county = Window.partitionBy("uid")
    judged = scored.withColumn("mad_c", F.percentile_approx(F.abs("res_c"), 0.5, 1000).over(county)) \
        .withColumn("mad_d", F.percentile_approx(F.abs("res_d"), 0.5, 1000).over(county))
    z_c = F.abs(F.col("res_c")) / (F.lit(1.4826) * F.coalesce("mad_c", F.lit(0.0)) + 1.0)
    z_d = F.abs(F.col("res_d")) / (F.lit(1.4826) * F.coalesce("mad_d", F.lit(0.0)) + 1.0)
    score = F.greatest(F.coalesce(z_c, F.lit(0.0)), F.coalesce(z_d, F.lit(0.0)))
    return judged.select("uid", "report_date", "state", "confirmed_daily",
                         F.col("exp_c").alias("expected_confirmed"), "deaths_daily",
                         F.col("exp_d").alias("expected_deaths"), score.alias("score"),
                         (score > threshold).alias("anomaly"))


# --------------------------------------------------------------------------
# Nowcast of recent report dates
# --------------------------------------------------------------------------

def county_reporting_delays(spark: SparkSession, data_dir: str, max_lag: int = 30, until=None
                            ) -> DataFrame:
    """Per report date and lag L (days after the day ended): new cases known by then.

    Lag ``max_lag`` stands for the final count (every version, however
    late).  Each landed version of a county report counts from the day it landed
    until the next version of the same report lands; contributions are kept
    as +/- deltas per (date, lag) and summed cumulatively, so no row is
    repeated per lag.  With ``until``, only rows that landed before that day (UTC) count.
    """
    reports = read_county_reports(spark, data_dir)
    if until is not None:
        days = as_date(until).toordinal() - dt.date(1970, 1, 1).toordinal()
        reports = reports.where(F.unix_micros("ingested_at") < days * MICROS_PER_DAY)
    landed = with_report_date(reports) \
        .dropDuplicates(["uid", "report_date", "ingested_at", "confirmed_daily"])
    lag_days = F.greatest(F.lit(0), F.ceil(
        (F.unix_micros("ingested_at") - (F.unix_date("report_date").cast("bigint") + 1)
         * F.lit(MICROS_PER_DAY)) / F.lit(float(MICROS_PER_DAY)))).cast("int")
    w = Window.partitionBy("uid", "report_date").orderBy("ingested_at", "c")
    versions = landed.select("uid", "report_date", "ingested_at",
                             F.coalesce("confirmed_daily", F.lit(0)).alias("c"),
                             lag_days.alias("lag")) \
        .withColumn("next_lag", F.lead("lag").over(w))
    plus = versions.select("report_date", F.least("lag", F.lit(max_lag)).alias("lag"), "c")
    minus = versions.where(F.col("next_lag").isNotNull()).select(
        "report_date", F.least("next_lag", F.lit(max_lag)).alias("lag"),
        (-F.col("c")).alias("c"))
    deltas = plus.unionByName(minus).groupBy("report_date", "lag").agg(F.sum("c").alias("d"))
    grid = deltas.select("report_date").distinct().select(
        "report_date", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    cum = Window.partitionBy("report_date").orderBy("lag") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(deltas, ["report_date", "lag"], "left").fillna(0, ["d"]) \
        .withColumn("known", F.sum("d").over(cum)).select("report_date", "lag", "known")


def nowcast_revisions(spark: SparkSession, data_dir: str, today="2021-04-05",
                      max_lag: int = 30) -> DataFrame:
    """Estimate final new cases of the report dates before ``today`` from reporting delays.

    The nowcast is made at the start of ``today`` (UTC): a date d of age
    A = today - d - 1 days has the count known A days after it ended.
    Completeness at lag L is the share of mature dates' final counts (known
    ``max_lag`` days after they ended, and by ``today``) that was known L
    days after they ended.  The nowcast is the known count divided by the
    completeness at its age.
    """
    day = as_date(today)
    delays = county_reporting_delays(spark, data_dir, max_lag, until=day)
    age = (F.datediff(F.lit(day), F.col("report_date")) - 1).cast("int")
    final = delays.where(F.col("lag") == max_lag).select("report_date",
                                                         F.col("known").alias("final"))
    mature = final.where(age > max_lag)
    completeness = delays.join(mature, "report_date").groupBy("lag").agg(
        (F.sum("known") / F.sum("final")).alias("completeness"))
    recent = delays.withColumn("age", age).where((F.col("age") >= 0)
                                                 & (F.col("age") < max_lag)
                                                 & (F.col("lag") == F.col("age")))
    out = recent.join(completeness, "lag", "left")
    return out.select(
        "report_date", F.col("age").alias("age_days"),
        F.col("known").cast("bigint").alias("reported_confirmed"), "completeness",
        F.when(F.col("completeness") > 0, F.col("known") / F.col("completeness"))
        .alias("nowcast_confirmed"))


def reporting_delay_profile(spark: SparkSession, data_dir: str, today="2021-04-05",
                            max_lag: int = 30) -> DataFrame:
    """Share of a report date's final new cases known L days after the date ended.

    Over mature dates (ended more than ``max_lag`` days before ``today``):
    for each lag L, the summed counts known by then divided by the summed
    final counts, and how many dates contributed.
    """
    day = as_date(today)
    delays = county_reporting_delays(spark, data_dir, max_lag, until=day)
    age = (F.datediff(F.lit(day), F.col("report_date")) - 1).cast("int")
    final = delays.where((F.col("lag") == max_lag) & (age > max_lag)) \
        .select("report_date", F.col("known").alias("final"))
    return delays.join(final, "report_date").groupBy("lag").agg(
        F.count(F.lit(1)).alias("dates"),
        F.sum("known").cast("bigint").alias("known_confirmed"),
        F.sum("final").cast("bigint").alias("final_confirmed"),
        (F.sum("known") / F.sum("final")).alias("completeness")).orderBy("lag")
