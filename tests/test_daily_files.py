"""Daily state files, restated snapshots and residents at high rates."""

import datetime as dt

from pyspark.sql import functions as F
from casetrends.functions.state_files import read_state_file
from casetrends.plans import archive, counties, snapshots
from casetrends.sinks.tables import read_present
from casetrends import schemas

HEADER = "date,state,population,confirmed,deaths,confirmed_daily,deaths_daily\n"


def test_state_files_are_read_or_rejected_whole():
    line = "2021-04-05T00:00:00Z,Alba ,10.0,5,1,,0\n"  # made up, like all files here
    reason, rows = read_state_file(HEADER + line + line + "bad,,1,1,1,1,1\n")
    assert reason is None and len(rows) == 1
    assert rows[0]["state"] == "Alba " and rows[0]["population"] == 10 and rows[0]["confirmed_daily"] == 0
    for text, why in [(None, "missing column"), ("date,state\n", "missing column"),
                      (HEADER + line + "2021-04-05,B", "another length"), (HEADER + "2021,B,1,1,1,1,1", "date"),
                      (HEADER + "2021-04-05,B,1,1,1.5,1,1", "number: deaths"), (HEADER + '"2021-04-05,B', "unreadable"),
                      (HEADER + line + line.replace("5,1,", "6,1,"), "different rows")]:
        reason, rows = read_state_file(text)
        assert why in reason and rows == []


def test_last_good_file_replaces_its_dates(spark, scratch):
    def file(number, *lines):
        return number, dt.datetime(2021, 4, 9 + number), HEADER + "\n".join(lines)
    files = [file(1, "2021-04-05,A,1,1,1,1,1", "2021-04-05,B,1,1,1,1,1", "2021-04-06,A,1,1,1,1,1"),
             file(2, "2021-04-05,A,2,2,2,2,2"), file(3, "2021-04-05,A,x,3,3,3,3")]
    rows = spark.createDataFrame(files + files[:1], schemas.STATE_CSV_DROPS)
    for _ in range(2):
        archive.load_state_files(rows, f"{scratch}/history", f"{scratch}/rejected")
        found = read_present(spark, f"{scratch}/history", schemas.STATE_HISTORY)
        assert sorted((r.date.day, r.state, r.population) for r in found.collect()) == [(5, "A", 2), (6, "A", 1)]
        assert [r.file_id for r in spark.read.parquet(f"{scratch}/rejected").collect()] == [3]


def test_high_rates_agree_with_the_window_totals(spark, sf001, odd):
    for folder in (sf001, odd):
        found = {r.report_date: r for r in counties.residents_at_high_rates(spark, folder).collect()}
        days = sorted(found)
        for day in (days[0], days[len(days) // 2], days[-1]):
            rated = [r for r in counties.county_window_totals(spark, folder, day).collect() if r.active_idx is not None]
            high = [r for r in rated if r.active_idx >= 5]
            assert found[day][1:5] == (len(rated), sum(r.population for r in rated),
                                       len(high), sum(r.population for r in high))
