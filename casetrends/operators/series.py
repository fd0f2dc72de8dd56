"""Per-county series over the global report-date calendar.

Report dates are the dates with at least one current row, over all
counties.  The calendar is ranked once (its size is bounded by the date
range), and a county's span of report dates is expanded by exploding a rank
range and equi-joining the calendar, never by a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.operators.windows import ranked_dates


def report_calendar(dates: DataFrame) -> DataFrame:
    """(date, rank) of every report date; ``dates`` has a ``date`` column."""
    return ranked_dates(dates.select("date"))


def county_spans(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per uid: first and last report date, rows, and their calendar ranks."""
    spans = current.groupBy("uid").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("dates_reported"))
    first = calendar.select(F.col("date").alias("first_date"), F.col("rank").alias("first_rank"))
    last = calendar.select(F.col("date").alias("last_date"), F.col("rank").alias("last_rank"))
    return spans.join(first, "first_date").join(last, "last_date")


def expanded_spans(current: DataFrame, dates: DataFrame) -> DataFrame:
    """(uid, report_date) for every report date between a county's first and last."""
    calendar = report_calendar(dates)
    spans = county_spans(current, calendar)
    ranks = spans.select("uid", F.explode(F.sequence("first_rank", "last_rank")).alias("rank"))
    return ranks.join(calendar, "rank").select("uid", F.col("date").alias("report_date"))


def previous_row(current: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``prev_<col>`` for each col and ``prev_date`` from the uid's previous row."""
    w = Window.partitionBy("uid").orderBy("report_date")
    out = current.withColumn("prev_date", F.lag("report_date").over(w))
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    return out
