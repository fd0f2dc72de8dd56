"""Trailing windows over distinct report dates.

A window counts distinct report dates that have data, not calendar days, and
the dates are chosen across all states.  Only the distinct dates are ranked:
that table is bounded by the calendar, never by the number of counties, so
ranking it without a partition key is cheap at any data size.  The facts
then meet the (snapshot date, member date) map through an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.dates import as_date


def ranked_dates(dates: DataFrame) -> DataFrame:
    """Distinct non-NULL dates with their 1-based ascending rank."""
    distinct = dates.select("date").where(F.col("date").isNotNull()).distinct()
    return distinct.withColumn("rank", F.row_number().over(Window.orderBy("date")))


def window_map(data_dates: DataFrame, snapshot_dates: DataFrame, window: int = 14) -> DataFrame:
    """(snap_date, date) pairs: each snapshot date and its trailing member dates.

    Members of snapshot date d are d itself and the ``window - 1`` latest
    data dates before d.  ``snapshot_dates`` should be data dates, or a single
    date that is then added to the ranking.
    """
    ranked = ranked_dates(data_dates.select("date").unionByName(snapshot_dates.select("date")))
    spans = (snapshot_dates.select(F.col("date").alias("snap_date")).distinct()
             .join(ranked.withColumnRenamed("date", "snap_date"), "snap_date")
             .select("snap_date", F.explode(F.sequence(F.greatest(F.col("rank") - (window - 1),
                                                                  F.lit(1)),
                                                       F.col("rank"))).alias("rank")))
    return spans.join(ranked, "rank").select("snap_date", "date")


def trailing_dates(data_dates: DataFrame, as_of, window: int = 14) -> DataFrame:
    """Member dates of the window ending at one date ``as_of``.

    ``as_of`` itself plus the ``window - 1`` latest data dates before it: a
    top-k over the distinct dates, no join.
    """
    day = as_date(as_of)
    spark = data_dates.sparkSession
    before = (data_dates.select("date").where(F.col("date") < F.lit(day)).distinct()
              .orderBy(F.col("date").desc()).limit(window - 1))
    return before.unionByName(spark.range(1).select(F.lit(day).alias("date")))


def trailing_rows_map(data_dates: DataFrame, rows: int) -> DataFrame:
    """(snap_date, date) pairs for every data date and its ``rows - 1`` predecessors."""
    return window_map(data_dates, data_dates.select("date").distinct(), rows)
