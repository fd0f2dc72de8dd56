"""Versions of county reports: what was known at which moment.

A report changes when a correction lands.  Each version is valid from its landing until the next one,
so the counts known at a moment are those whose time span holds it.  Daily runs look at a fixed hour,
so versions are first reduced to what each run saw anew; their number then no longer depends on
the counties.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.dates import MICROS_PER_DAY
from casetrends.operators.county import HISTORY_CARRY, gathered_by_date, with_report_date
from casetrends.operators.snapshot import WINDOW, finish_snapshot

TRACKED = [*HISTORY_CARRY, "confirmed_daily", "deaths_daily"]


def county_versions(reports: DataFrame, by_date: bool = False) -> DataFrame:
    """One row per (uid, report_date) and time span in which its known values stay the same.

    Of the rows that land at one instant, the one that ``county_current`` would pick counts.
    ``valid_from`` belongs to the span, ``valid_to`` does not; it is null while the version is current.
    With ``by_date``, rows come out gathered by report date, ready to be stored that way.
    """
    ranked = ["confirmed_daily", "deaths_daily", *HISTORY_CARRY]
    keyed = gathered_by_date(reports) if by_date else with_report_date(reports)
    landed = (keyed.groupBy("report_date", "uid", "ingested_at")
              .agg(F.max(F.struct(*ranked)).alias("v")))
    key = Window.partitionBy("report_date", "uid").orderBy("ingested_at")
    news = landed.withColumn("before", F.lag("v").over(key)).where(~F.col("v").eqNullSafe(F.col("before")))
    return news.select("uid", "report_date", F.col("ingested_at").alias("valid_from"),
                       F.lead("ingested_at").over(key).alias("valid_to"), *[F.col(f"v.{c}").alias(c) for c in TRACKED])


def known_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The county rows known at one moment."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def _first_run(moment: Column, hour: int) -> Column:
    """The first report date whose run, at ``hour`` UTC on the day after it, comes at or after ``moment``."""
    micros = F.unix_micros(moment) - F.lit(hour * MICROS_PER_DAY // 24)
    return F.date_from_unix_date((F.ceil(micros / F.lit(MICROS_PER_DAY)) - 1).cast("int"))


def history_seen_by_runs(versions: DataFrame, hour: int = 12) -> DataFrame:
    """State history as the daily runs saw it: rows (date, state, first_run, next_run, sums).

    A row holds for the runs from ``first_run`` up to, not including, ``next_run`` (null: all later).
    Versions enter and leave the sums of their state at the first run that sees or misses them.
    """
    seen = F.greatest(_first_run(F.col("valid_from"), hour), "report_date")
    gone = F.when(F.col("valid_to").isNotNull(), F.greatest(_first_run(F.col("valid_to"), hour), "report_date"))
    sums = ["population", "confirmed_daily", "deaths_daily"]
    spans = versions.where("state is not null").select(
        F.col("report_date").alias("date"), "state", seen.alias("seen"), gone.alias("gone"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in sums]).where("gone is null or seen < gone")
    moves = spans.select("date", "state", F.explode(F.array(*[
        F.struct(F.col(run).alias("first_run"), F.lit(sign).alias("rows"), *[(sign * F.col(c)).alias(c) for c in sums])
        for run, sign in (("seen", 1), ("gone", -1))])).alias("m")).select("date", "state", "m.*").where("first_run is not null")
    daily = moves.groupBy("date", "state", "first_run").agg(*[F.sum(c).alias(c) for c in ("rows", *sums)])
    order = Window.partitionBy("date", "state").orderBy("first_run")
    return daily.select("date", "state", "first_run", F.lead("first_run").over(order).alias("next_run"),
                        *[F.sum(c).over(order).alias(c) for c in ("rows", *sums)]).where("rows > 0").drop("rows")


def snapshots_as_published(seen: DataFrame, geo: DataFrame, window: int = WINDOW) -> DataFrame:
    """The snapshot of every report date from the history that its own run saw.

    ``seen`` comes from ``history_seen_by_runs`` and is read several times, so it should be stored.
    """
    last = F.coalesce(F.date_sub("next_run", 1), F.lit(seen.agg(F.max("date")).first()[0]))
    known = seen.where(F.col("first_run") <= last).select("date", F.explode(F.sequence("first_run", last)).alias("run")).distinct()
    # Only dates are ranked here: the pairs are bounded by the calendar.
    latest = known.withColumn("rank", F.row_number().over(Window.partitionBy("run").orderBy(F.desc("date"))))
    published = known.where("date = run").select("run")
    members = latest.where(F.col("rank") <= window).join(published, "run", "left_semi").select("run", "date")
    rows = seen.join(members, "date").where("run >= first_run and (next_run is null or run < next_run)")
    totals = rows.groupBy(F.col("run"), "state").agg(
        F.sum("confirmed_daily").alias("confirmed_daily"), F.sum("deaths_daily").alias("deaths_daily"),
        F.max_by("population", "date").alias("population"))
    return finish_snapshot(totals.withColumnRenamed("run", "date"), geo)
