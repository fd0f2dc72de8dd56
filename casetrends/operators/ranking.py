"""Positions of rows within large groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.session import ensure_checkpoint_dir


def positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
              name: str = "position", slices: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group, in ``order_cols`` order.

    A window partitioned by the group alone would put a whole group (say, a
    whole report date) into one task.  Instead the rows are range-partitioned
    on (group, order) into slices; each slice numbers its own rows, and the
    counts of the earlier slices of the same group (a table of slices x
    groups) give each slice its offset.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *group_cols, *order_cols) \
        .withColumn("_slice", F.spark_partition_id())
    # Range boundaries are sampled anew on each run of the plan.  Stored once, the rows and the
    # counts of the slices agree.
    ensure_checkpoint_dir(spark)
    sliced = sliced.checkpoint()
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *group_cols)
                                      .orderBy(*order_cols)) - 1)
    counts = sliced.groupBy("_slice", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .drop("_n")
    return (local.join(offsets, ["_slice", *group_cols])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_slice", "_local", "_offset"))
