"""The parallel feed source: one partition per day, pushed-down day filters."""

import urllib.error
import urllib.request
import pytest
from casetrends.sources import feed_source
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from casetrends.plans.common import current_rows
from casetrends.sources.feed_source import read_feed_days


def land_days(spark, sf001, folder, days, page_size=5):
    """Write feed-style JSON pages built from current rows (test input, not real responses)."""
    rows = current_rows(spark, sf001).where(F.col("report_date").isin(days)).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["report_date"], []).append(r)
    for day, recs in by_day.items():
        recs.sort(key=lambda r: r["uid"])
        os.makedirs(os.path.join(folder, day.isoformat()), exist_ok=True)
        for i in range(0, len(recs), page_size):
            page = [{"uid": r["uid"], "county": r["county"], "state": r["state"],
                     "population": r["population"], "date": f"{day}T00:00:00.000Z",
                     "confirmed_daily": r["confirmed_daily"], "deaths_daily": r["deaths_daily"],
                     "confirmed": r["confirmed"], "deaths": r["deaths"],
                     "fips": r["fips"], "country_code": r["country_code"],
                     "combined_name": r["combined_name"]} for r in recs[i:i + page_size]]
            with open(os.path.join(folder, day.isoformat(), f"page-{i // page_size}.json"),
                      "w") as fh:
                json.dump(page, fh)
    return by_day


def test_reads_every_day_and_page(spark, sf001, scratch):
    days = [dt.date(2021, 4, 1), dt.date(2021, 4, 2), dt.date(2021, 4, 3)]
    by_day = land_days(spark, sf001, scratch, days)
    url = "file://" + scratch + "/{date}/page-{page}.json"
    df = read_feed_days(spark, url, "2021-04-01", "2021-04-03")
    assert df.rdd.getNumPartitions() == 3
    got = {(r["uid"], r["report_date"]): r for r in df.collect()}
    assert len(got) == sum(len(v) for v in by_day.values())
    for day, recs in by_day.items():
        for r in recs:
            g = got[(r["uid"], day)]
            assert (g["confirmed_daily"], g["state"], g["county"]) == \
                (r["confirmed_daily"], r["state"], r["county"])


def write_page(folder, name, records):
    with open(os.path.join(folder, name), "w") as fh:
        json.dump(records, fh)


def record(uid, day):
    """A made-up feed record."""
    return {"uid": uid, "state": "Calderra", "date": f"{day}T00:00:00.000Z", "confirmed": 1}


def test_filter_keeps_records_of_other_requested_days(spark, scratch):
    write_page(scratch, "2021-04-01.json", [record(1, "2021-04-01")])
    write_page(scratch, "2021-04-02.json", [record(2, "2021-04-02"), record(3, "2021-04-01")])
    df = read_feed_days(spark, "file://" + scratch + "/{date}.json", "2021-04-01", "2021-04-02") \
        .where(F.col("report_date") == dt.date(2021, 4, 1))
    assert sorted(r["uid"] for r in df.collect()) == [1, 3]


def test_an_empty_page_ends_the_day(spark, scratch):
    for page, records in enumerate([[record(1, "2021-04-01")], [], [record(2, "2021-04-01")]]):
        write_page(scratch, f"{page}.json", records)
    df = read_feed_days(spark, "file://" + scratch + "/{page}.json", "2021-04-01", "2021-04-01")
    assert [r["uid"] for r in df.collect()] == [1]


def test_server_errors_are_raised(monkeypatch):
    def fail(url, timeout):
        raise urllib.error.HTTPError(url, 503, "unavailable", None, None)
    monkeypatch.setattr(urllib.request, "urlopen", fail)
    with pytest.raises(urllib.error.HTTPError):
        feed_source._fetch("http://feed.invalid/0")
