"""State history: county rows rolled up to one row per report date and state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends import schemas


def rollup_state_daily(counties: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Sum county rows into one row per (date, state).

    Rows without a state are dropped and states are compared exactly as
    stored.  Sums ignore NULLs and a group with no value sums to 0; negative
    corrections are summed as they are.  The aggregate is computed partially
    in each map task, so a state holding a large share of the rows still
    shuffles one row per task and date.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in schemas.HISTORY_SUMS]
    return (counties.where(F.col("state").isNotNull())
            .groupBy(F.col(date_col).alias("date"), F.col("state")).agg(*sums)
            .select(*[f.name for f in schemas.STATE_HISTORY.fields]))


def national_totals(history: DataFrame) -> DataFrame:
    """Per history date: number of state rows and the summed measures."""
    return history.groupBy("date").agg(
        F.count(F.lit(1)).alias("states"),
        *[F.sum(c).cast("bigint").alias(c) for c in schemas.HISTORY_SUMS])
