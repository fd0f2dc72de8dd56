"""County, state and log views against DuckDB statements of what they return."""

import pytest

from casetrends.plans import archive, counties, fetch, feed, reference_sql as R, states

CASES = {
    "county_window_totals": (counties.county_window_totals, R.COUNTY_WINDOW_TOTALS_SQL),
    "top_counties_by_rate": (counties.top_counties_by_rate, R.TOP_COUNTIES_BY_RATE_SQL),
    "county_share_of_state": (counties.county_share_of_state, R.COUNTY_SHARE_OF_STATE_SQL),
    "county_reporting_span": (counties.county_reporting_span, R.COUNTY_REPORTING_SPAN_SQL),
    "reporting_gaps": (counties.reporting_gaps, R.REPORTING_GAPS_SQL),
    "county_gap_fill": (counties.county_gap_fill, R.COUNTY_GAP_FILL_SQL),
    "county_zero_streaks": (counties.county_zero_streaks, R.COUNTY_ZERO_STREAKS_SQL),
    "county_trend_slopes": (counties.county_trend_slopes, R.COUNTY_TREND_SLOPES_SQL),
    "state_population_changes": (states.state_population_changes,
                                 R.STATE_POPULATION_CHANGES_SQL),
    "cumulative_consistency": (counties.cumulative_consistency, R.CUMULATIVE_CONSISTENCY_SQL),
    "negative_corrections": (counties.negative_corrections, R.NEGATIVE_CORRECTIONS_SQL),
    "duplicate_report_audit": (counties.duplicate_report_audit, R.DUPLICATE_REPORT_AUDIT_SQL),
    "county_revisions": (counties.county_revisions, R.COUNTY_REVISIONS_SQL),
    "late_arrivals": (counties.late_arrivals, R.LATE_ARRIVALS_SQL),
    "data_dump_days": (counties.data_dump_days, R.DATA_DUMP_DAYS_SQL),
    "county_population_consistency": (counties.county_population_consistency,
                                      R.COUNTY_POPULATION_CONSISTENCY_SQL),
    "county_extract": (archive.county_extract, R.COUNTY_EXTRACT_SQL),
    "county_rate_percentiles": (counties.county_rate_percentiles,
                                R.COUNTY_RATE_PERCENTILES_SQL),
    "national_daily_totals": (states.national_daily_totals, R.NATIONAL_DAILY_TOTALS_SQL),
    "state_rolling_7day": (states.state_rolling_7day, R.STATE_ROLLING_7DAY_SQL),
    "state_peak_day": (states.state_peak_day, R.STATE_PEAK_DAY_SQL),
    "state_weekly_totals": (states.state_weekly_totals, R.STATE_WEEKLY_TOTALS_SQL),
    "state_week_over_week": (states.state_week_over_week, R.STATE_WEEK_OVER_WEEK_SQL),
    "case_fatality_by_state": (states.case_fatality_by_state, R.CASE_FATALITY_BY_STATE_SQL),
    "state_first_case": (states.state_first_case, R.STATE_FIRST_CASE_SQL),
    "state_doubling_time": (states.state_doubling_time, R.STATE_DOUBLING_TIME_SQL),
    "fetch_retry_summary": (fetch.fetch_retry_summary, R.FETCH_RETRY_SUMMARY_SQL),
    "unpublished_pages": (fetch.unpublished_pages, R.UNPUBLISHED_PAGES_SQL),
    "fetch_hourly_error_rate": (fetch.fetch_hourly_error_rate, R.FETCH_HOURLY_ERROR_RATE_SQL),
    "state_coverage_vs_lookup": (feed.state_coverage_vs_lookup,
                                 R.STATE_COVERAGE_VS_LOOKUP_SQL),
    "county_record_quarantine": (counties.county_record_quarantine,
                                 R.COUNTY_RECORD_QUARANTINE_SQL),
}

LOOKUP_CASES = {
    "hotspot_counties": (counties.hotspot_counties, R.HOTSPOT_COUNTIES_SQL),
    "snapshot_changes": (states.snapshot_changes, R.SNAPSHOT_CHANGES_SQL),
    "snapshot_threshold_crossings": (states.snapshot_threshold_crossings,
                                     R.SNAPSHOT_THRESHOLD_CROSSINGS_SQL),
    "state_rank_by_active_idx": (states.state_rank_by_active_idx,
                                 R.STATE_RANK_BY_ACTIVE_IDX_SQL),
    "state_top_density": (states.state_top_density, R.STATE_TOP_DENSITY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_view_matches_statement(spark, sf001, odd, name):
    from casetrends.testing import assert_same

    job, sql = CASES[name]
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("name", sorted(LOOKUP_CASES))
def test_snapshot_view_matches_statement(spark, sf001, name):
    from casetrends.testing import assert_same

    job, sql = LOOKUP_CASES[name]
    assert_same(job(spark, sf001), sf001, sql)
