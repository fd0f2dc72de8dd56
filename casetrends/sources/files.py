"""Text-file sources: feed responses as JSON, daily CSV archives, the lookup CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetrends import schemas
from casetrends.functions.messages import decode_page
from casetrends.session import apply_job_conf


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Feed responses saved as files, each one JSON array of county records.

    Records are typed like those of messages: a value that cannot be typed is NULL and named in
    ``bad_fields``.  ``position`` counts a file's records from 0, and columns in folder names are
    kept.  A file that holds no JSON array fails the read.
    """
    apply_job_conf(spark)
    files = spark.read.text(path, wholetext=True)
    page = files.withColumn("page", decode_page("value")).drop("value")
    records = F.when(F.col("page.status").isin("ok", "empty"), F.col("page.records")).otherwise(
        F.raise_error(F.concat(F.lit("feed response is no JSON array: "), "page.status")))
    kept = [c for c in files.columns if c != "value"]
    return page.select(*kept, F.posexplode(records).alias("position", "r")).select(*kept, "position", "r.*")


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV archive with header lines, as the columns of ``schema``.

    Columns are bound by header name, not position, so an extra row-number
    column in old files is ignored; text keeps its surrounding spaces, and
    quoted fields may hold line breaks (files are read whole, which suits
    the bounded per-date files the archive writer produces).
    """
    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false").option("nullValue", None)
           .option("emptyValue", "").option("enforceSchema", "false")
           .option("mode", "FAILFAST").csv(path))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_county_csv(spark: SparkSession, path: str) -> DataFrame:
    """A county CSV archive written by ``write_county_csv``."""
    return read_typed_csv(spark, path, schemas.COUNTY_CURRENT)


def read_state_csv(spark: SparkSession, path: str) -> DataFrame:
    """The state lookup file: a header line, then ``state,area`` rows."""
    raw = spark.read.option("header", "true").option("ignoreTrailingWhiteSpace", "false") \
        .csv(path)
    return raw.select(F.col("state").cast("string"), F.col("area").cast("bigint"))
