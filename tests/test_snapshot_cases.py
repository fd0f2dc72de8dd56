"""Hand-computed snapshot cases over small made-up county rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casetrends import schemas

# Made-up counties: (uid, state, population, new cases on day d, new deaths).
COUNTIES = [
    (1, "Alpha", 600, lambda d: d, lambda d: 1),
    (2, "Alpha", 400, lambda d: 1, lambda d: 0),
    (3, "Beta", 3000, lambda d: -6 if d == 10 else 2, lambda d: None),
    (4, "Isles", 500, lambda d: 1, lambda d: 0),
    (5, "Nowhere", 100, lambda d: 1, lambda d: 0),
    (6, "Ship A", None, lambda d: 0, lambda d: 0),
    (7, "Ship B", None, lambda d: 0, lambda d: 0),
    (8, "Ship C", None, lambda d: 1, lambda d: 0),
    (9, None, 10, lambda d: 99, lambda d: 0),
]
LOOKUP = [("Alpha", 50), ("Beta", 7), ("Isles  ", 10), ("Ship A", 0), ("Ship B", 0),
          ("Ship C", 0), ("Unused", 5)]
DAY = dt.date(2021, 10, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n - 1)


def reports(spark, days=range(1, 16), skip=lambda uid, d: False, population=None):
    rows = []
    for uid, state, pop, cases, deaths in COUNTIES:
        for d in days:
            if skip(uid, d):
                continue
            p = population(uid, d, pop) if population else pop
            rows.append((uid, 840, 1000 + uid, f"County {uid}", state, f"County {uid}, {state}",
                         p, f"{day(d).isoformat()}T00:00:00.000Z", None, None, cases(d),
                         deaths(d), dt.datetime(2021, 11, 1, 0, 0, d)))
    return spark.createDataFrame(rows, schemas.COUNTY_REPORTS)


def test_rerun_after_new_rows_drops_a_date_left_without_states(spark, scratch):
    """A correction lands that blanks the state of every county on day 3."""
    from casetrends.plans import archive, snapshots

    base = reports(spark, days=range(1, 6))
    folder = scratch + "/landing"
    base.write.parquet(folder + "/county_reports.parquet")
    spark.createDataFrame(LOOKUP, schemas.STATE_GEO).write.parquet(folder + "/state_geo.parquet")
    warehouse = scratch + "/warehouse"
    first = archive.state_history_load(spark, folder, warehouse=warehouse)
    assert day(3) in {r["date"] for r in first.collect()}
    snapshots.snapshot_backfill_job(spark, folder, warehouse=warehouse)

    blank = [(r["uid"], 840, None, "c", None, None, r["population"], r["date"], None, None,
              r["confirmed_daily"], r["deaths_daily"], dt.datetime(2021, 12, 1))
             for r in base.where(F.col("date").startswith(day(3).isoformat())).collect()]
    folder2 = scratch + "/landing2"
    base.unionByName(spark.createDataFrame(blank, schemas.COUNTY_REPORTS)) \
        .write.parquet(folder2 + "/county_reports.parquet")
    spark.createDataFrame(LOOKUP, schemas.STATE_GEO).write.parquet(folder2 + "/state_geo.parquet")
    again = archive.state_history_load(spark, folder2, warehouse=warehouse)
    assert day(3) not in {r["date"] for r in again.collect()}
    snaps = snapshots.snapshot_backfill_job(spark, folder2, warehouse=warehouse)
    assert day(3) not in {r["date"] for r in snaps.collect()}
