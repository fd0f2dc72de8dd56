"""Loads that start outside the landed tables: from saved feed responses and from the feed itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.dates import as_date
from casetrends.operators.feed import RECORD_COLUMNS, live_rows
from casetrends.operators.history import rollup_state_daily
from casetrends.operators.snapshot import snapshot_backfill, snapshot_columns
from casetrends.plans.archive import CSV_OPTIONS, store_lookup
from casetrends.sinks.tables import overwrite_dates, overwrite_partitions, read_present
from casetrends.sources.feed_source import read_feed_days
from casetrends.sources.files import read_feed_json, read_state_csv, read_typed_csv


def build_state_files(spark: SparkSession, responses: str, path: str) -> DataFrame:
    """Roll saved feed responses up to one CSV file of state rows per report date.

    ``responses`` holds one file per response, in folders that name its ``published_at`` and
    ``msg_id``; they decide which record counts where a county has several for one date.  Writing
    a date again replaces its file.  Returns the files read back.
    """
    rows = rollup_state_daily(live_rows(read_feed_json(spark, responses)))
    overwrite_partitions(rows.withColumn("day", F.col("date")), path, ["day"], fmt="csv",
                         options=CSV_OPTIONS, cluster_by=[], buckets=1)
    return read_typed_csv(spark, path, schemas.STATE_HISTORY)


def load_first_days(spark: SparkSession, url: str, lookup_file: str, folder: str, today,
                    days: int = 18) -> DataFrame:
    """Fill an empty warehouse with the ``days`` days before ``today`` and return its snapshots.

    Every day is requested from the feed at ``url`` (see ``sources.feed_source``) and archived by
    report date; the lookup comes from a CSV file.  History and snapshots are built from the
    archived rows.  All tables lie in ``folder``, and a second run leaves them as they are.
    """
    end = as_date(today)
    records = read_feed_days(spark, url, end - dt.timedelta(days=days), end - dt.timedelta(days=1))
    archive = f"{folder}/county_rows"
    overwrite_partitions(records.where("uid is not null and report_date is not null")
                         .select(*RECORD_COLUMNS).distinct(), archive, ["report_date"], cluster_by=["uid"])
    geo = store_lookup(read_state_csv(spark, lookup_file), f"{folder}/state_geo")
    rows = spark.read.parquet(archive)
    dates = [r[0] for r in rows.select("report_date").distinct().collect()]
    overwrite_dates(rollup_state_daily(rows), f"{folder}/state_history", "date", dates, cluster_by=["state"])
    history = read_present(spark, f"{folder}/state_history", schemas.STATE_HISTORY)
    overwrite_dates(snapshot_columns(snapshot_backfill(history, geo)), f"{folder}/state_snapshot",
                    "date", dates, cluster_by=["state"])
    return read_present(spark, f"{folder}/state_snapshot", schemas.STATE_SNAPSHOT)
