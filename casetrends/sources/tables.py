"""Parquet tables of the landing zone, read with declared schemas.

Reading with a schema skips inference and keeps column pruning and filter
pushdown into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casetrends import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "county_reports": schemas.COUNTY_REPORTS,
    "feed_messages": schemas.FEED_MESSAGES,
    "fetch_attempts": schemas.FETCH_ATTEMPTS,
    "state_csv_drops": schemas.STATE_CSV_DROPS,
    "state_geo": schemas.STATE_GEO,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; known tables get their declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_county_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_reports")


def read_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def read_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_attempts")


def read_state_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_csv_drops")


def read_state_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_geo")


def stream_table(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream: Parquet files arriving in ``folder``.

    Only files whose names match ``file_glob`` (default: the table's own file) are read, so the
    topic can share a folder with other tables.  Where that name is a folder, its files are read.
    """
    from casetrends.sinks.tables import path_exists

    file_glob = file_glob or f"{name}.parquet"
    if path_exists(spark, f"{folder}/{file_glob}", folder=True):
        folder, file_glob = f"{folder}/{file_glob}", "*.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
