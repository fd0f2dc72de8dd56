"""Versions against a recomputation from the rows landed by each moment."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casetrends.operators.county import county_current
from casetrends.operators.versions import TRACKED, county_versions, known_at
from casetrends.plans import versions
from casetrends.sources.tables import read_county_reports

UTC = dt.timezone.utc


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("moment", [dt.datetime(2020, 6, 1, 3, tzinfo=UTC), dt.datetime(2021, 1, 9, tzinfo=UTC),
                                    dt.datetime(2030, 1, 1, tzinfo=UTC)])
def test_known_rows_are_the_current_rows_of_that_moment(spark, odd, moment):
    reports = read_county_reports(spark, odd)
    wanted = county_current(reports.where(F.col("ingested_at") <= F.lit(moment)))
    keys = ["uid", "report_date", *TRACKED]
    assert rows(known_at(county_versions(reports), moment).select(keys)) == rows(wanted.select(keys))


def test_spans_follow_each_other_and_reruns_change_nothing(spark, odd, scratch):
    first = rows(versions.county_version_history(spark, odd, scratch))
    assert first == rows(versions.county_version_history(spark, odd, scratch))
    spans = {}
    for uid, date, start, end, *values in sorted(first, key=lambda r: (r[0], r[1], r[2])):
        before = spans.get((uid, date))
        assert before is None or (before[0] == start and before[1] != values)
        assert end is None or start < end
        spans[uid, date] = (end, values)
    assert all(end is None for end, _ in spans.values())


def test_values_that_return_open_a_new_span(spark):
    at = [dt.datetime(2021, 1, d) for d in range(2, 7)]
    cases = [5, 5, 7, 5, 5]
    reports = spark.createDataFrame([(1, "2021-01-01", "A", 9, 1, 1, c, 0, t) for c, t in zip(cases, at)],
                                    "uid long, date string, state string, population long, confirmed long, deaths long, "
                                    "confirmed_daily long, deaths_daily long, ingested_at timestamp")
    got = county_versions(reports).orderBy("valid_from").select("confirmed_daily", "valid_from", "valid_to").collect()
    assert [tuple(r) for r in got] == [(5, at[0], at[2]), (7, at[2], at[3]), (5, at[3], None)]
