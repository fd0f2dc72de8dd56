"""Core jobs against DuckDB statements of what they return."""

import pytest

from casetrends.operators.geo import LookupConflict
from casetrends.plans import archive, reference_sql, snapshots
from casetrends.testing import assert_same


def test_county_current(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(archive.county_current_job(spark, folder), folder,
                    reference_sql.COUNTY_CURRENT_SQL)


def test_state_history_load_is_idempotent(spark, sf001, scratch):
    first = archive.state_history_load(spark, sf001, warehouse=scratch)
    assert_same(first, sf001, reference_sql.STATE_HISTORY_SQL)
    again = archive.state_history_load(spark, sf001, warehouse=scratch)
    assert_same(again, sf001, reference_sql.STATE_HISTORY_SQL)


def test_history_on_odd_rows(spark, odd, scratch):
    assert_same(archive.state_history_load(spark, odd, warehouse=scratch), odd,
                reference_sql.STATE_HISTORY_SQL)


def test_geo_lookup(spark, sf001, odd, scratch):
    assert_same(archive.geo_lookup_load(spark, sf001, warehouse=scratch), sf001,
                reference_sql.GEO_LOOKUP_SQL)
    with pytest.raises(LookupConflict):
        archive.geo_lookup_load(spark, odd, warehouse=scratch)


def test_state_snapshot_and_backfill(spark, sf001, scratch):
    assert_same(snapshots.state_snapshot_job(spark, sf001, warehouse=scratch), sf001,
                reference_sql.STATE_SNAPSHOT_SQL)
    assert_same(snapshots.snapshot_backfill_job(spark, sf001, warehouse=scratch), sf001,
                reference_sql.SNAPSHOT_BACKFILL_SQL)


def test_snapshot_for_a_date_without_rows(spark, sf001):
    sql = reference_sql.state_snapshot_sql("2021-06-28")
    assert_same(snapshots.state_snapshot_query(spark, sf001, "2021-06-28"), sf001, sql)


def test_backfill_equals_single_snapshots(spark, sf001):
    full = snapshots.backfill_rows(spark, sf001)
    for day in ("2020-03-01", "2020-03-05", "2020-12-27", "2021-04-04"):
        one = snapshots.state_snapshot_query(spark, sf001, day).collect()
        many = full.where(f"date = DATE'{day}'").collect()
        assert sorted(map(tuple, one)) == sorted(map(tuple, many))
