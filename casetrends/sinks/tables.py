"""Partitioned tables stored as files in a shared folder.

A table is a folder of Parquet (or CSV / JSON) files partitioned by a date
column.  Writes use dynamic partition overwrite: each write replaces exactly
the partitions present in its input, so rerunning a day, replaying a stream
batch or loading a corrected day never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

# Column that tells real rows from the marker row of a rewritten date.
PRESENT = "_present"


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether a path exists, with ``folder`` only as a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and (not folder or fs.getFileStatus(hpath).isDirectory())


def create_if_absent(spark: SparkSession, path: str, schema: StructType,
                     partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Create an empty table at ``path`` unless one is there already."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         fmt: str = "parquet", options: dict[str, str] | None = None,
                         cluster_by: list[str] | None = None,
                         buckets: int | None = None) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; keep the rest.

    With ``cluster_by``, rows are first hash-partitioned on the partition
    columns plus a bucket of the cluster keys, so each task writes whole
    (date, bucket) groups: a small table gets one file per date, and a
    large date is spread over ``buckets`` tasks (default: one per 16 cores
    of the cluster).  Hashing needs no sampling pass over the input.
    """
    if cluster_by is not None:
        slices = df.sparkSession.sparkContext.defaultParallelism
        count = buckets or max(1, slices // 16)
        keys = [F.col(c) for c in partition_by]
        if cluster_by and count > 1:
            keys.append(F.pmod(F.xxhash64(*cluster_by), F.lit(count)))
        df = df.repartition(slices, *keys)
    writer = (df.write.mode("overwrite").format(fmt)
              .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read a table written by these helpers back with its declared schema."""
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*[f.name for f in schema.fields])


def read_folders(spark: SparkSession, path: str, column: str, values: list) -> DataFrame | None:
    """The partitions of some values, None if there are none; the rest of the table is not even listed."""
    folders = [f"{path}/{column}={value}" for value in values]
    found = [folder for folder in folders if path_exists(spark, folder)]
    return spark.read.option("basePath", path).parquet(*found) if found else None


def overwrite_dates(df: DataFrame, path: str, date_col: str, dates: list,
                    cluster_by: list[str] | None = None) -> None:
    """Rewrite the partitions of ``dates`` with the rows of ``df``.

    Each rewritten date also gets one marker row (all other columns NULL,
    ``_present`` false), so a date that has no rows left still has its
    partition replaced instead of keeping its old rows.  ``dates`` is a small
    list (one entry per touched date).  Read with ``read_present``.
    """
    spark = df.sparkSession
    rows = df.withColumn(PRESENT, F.lit(True))
    date_type = df.schema[date_col].dataType
    markers = spark.createDataFrame([(d,) for d in dates],
                                    StructType([StructField(date_col, date_type, True)]))
    for field in df.schema.fields:
        if field.name != date_col:
            markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
    markers = markers.withColumn(PRESENT, F.lit(False)).select(*rows.columns)
    overwrite_partitions(rows.unionByName(markers), path, [date_col], cluster_by=cluster_by)


def read_present(spark: SparkSession, path: str, schema: StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Read a table written with ``overwrite_dates``, without the marker rows."""
    full = StructType(list(schema.fields) + [StructField(PRESENT, BooleanType(), True)])
    df = spark.read.schema(full).format(fmt).load(path)
    return df.where(F.coalesce(F.col(PRESENT), F.lit(True))).select(*schema.names)
