"""The nowcast is made from what had landed by its day; forecasts keep up with the plain mean."""

import os

import pytest
from pyspark.sql import functions as F

from casetrends.plans import models
from casetrends.plans.models import nowcast_revisions


def test_rows_that_land_later_change_nothing(spark, sf001, scratch):
    reports = spark.read.parquet(f"{sf001}/county_reports.parquet")
    reports.where(F.col("ingested_at") < F.lit("2021-02-01").cast("timestamp")).write.parquet(f"{scratch}/county_reports.parquet")
    then, now = (sorted(map(tuple, nowcast_revisions(spark, folder, "2021-02-01").collect())) for folder in (scratch, sf001))
    assert then == now and len(now) > 20
    assert all(row[3] is not None for row in now)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecasts_are_no_worse_than_the_plain_mean(spark, size):
    """From the first day of every month."""
    rows = models.forecast_backtest(spark, os.path.join(os.environ["TEST_DATA_DIR"], size)).collect()
    errors = {}
    for r in rows:
        found = errors.setdefault(r["cutoff"], [0, 0])
        found[0] += r["mae_forecast"] * r["states"]
        found[1] += r["mae_naive"] * r["states"]
    assert len(errors) >= 11 and len(rows) == 14 * len(errors)
    assert all(ours <= plain * (1 + 1e-12) for ours, plain in errors.values())


def test_the_delay_profile_is_the_curve_that_the_nowcast_uses(spark, sf001):
    profile = {r["lag"]: r["completeness"] for r in models.reporting_delay_profile(spark, sf001, "2021-01-10").collect()}
    nowcast = models.nowcast_revisions(spark, sf001, "2021-01-10").collect()
    assert nowcast and all(r["completeness"] == profile[r["age_days"]] for r in nowcast)
