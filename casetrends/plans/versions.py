"""Jobs over all versions of the landed county reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrends.operators.snapshot import snapshot_columns
from casetrends.operators.versions import county_versions, history_seen_by_runs, snapshots_as_published
from casetrends.plans.common import lookup, table_dir
from casetrends.session import apply_job_conf, ensure_checkpoint_dir
from casetrends.sinks.tables import overwrite_partitions
from casetrends.sources.tables import read_county_reports


def county_version_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every version of each county report with its time span, stored by report date and read back."""
    apply_job_conf(spark)
    versions = county_versions(read_county_reports(spark, data_dir), by_date=True)
    path = table_dir(spark, data_dir, "county_versions", warehouse)
    overwrite_partitions(versions, path, ["report_date"])
    return spark.read.schema(versions.schema).parquet(path).select(*versions.columns)


def snapshot_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot of every report date as its own run saw it, at noon UTC on the day after."""
    apply_job_conf(spark)
    ensure_checkpoint_dir(spark)
    seen = history_seen_by_runs(county_versions(read_county_reports(spark, data_dir))).checkpoint()
    return snapshot_columns(snapshots_as_published(seen, lookup(spark, data_dir)))
