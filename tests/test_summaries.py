"""Reports and checks against SQL or a plain recomputation."""

import base64
import datetime as dt
import json
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetrends import schemas
from casetrends.functions.phases import cut_into_phases
from casetrends.operators.feed import RECORD_COLUMNS, checked_messages, current_records
from casetrends.operators.outages import feed_outages
from casetrends.plans import feed, reference_sql, summaries
from casetrends.sinks.tables import read_present
from casetrends.sources.tables import read_feed_messages
from casetrends.testing import assert_same, duckdb_rows


@pytest.mark.parametrize("job, sql", [(summaries.monthly_totals_report, reference_sql.MONTHLY_TOTALS_SQL),
                                      (summaries.county_case_allocation, reference_sql.CASE_ALLOCATION_SQL),
                                      (summaries.feed_outages, reference_sql.FEED_OUTAGES_SQL)])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)


def test_outages_of_made_up_requests(spark, tmp_path):
    """Made-up requests: equal times, long pauses, hours without requests and no data at either end."""
    rng = random.Random(2)
    start, rows = dt.datetime(2021, 1, 1), []
    for i in range(600):
        start += dt.timedelta(minutes=rng.choice([0, 1, 20, 61, 120, 121, 400]))
        status, n = (200, 9) if rng.random() < 0.15 and 5 < i < 590 else rng.choice([(200, 0), (500, None), (None, None), (200, None)])
        rows.append((i, dt.date(2021, 1, 1), rng.randint(0, 3), start, status, n, None))
    table = spark.createDataFrame(rows, schemas.FETCH_ATTEMPTS)
    table.toPandas().to_parquet(tmp_path / "fetch_attempts.parquet")
    assert_same(feed_outages(table), str(tmp_path), reference_sql.FEED_OUTAGES_SQL)


def test_active_counties_are_close_and_only_changed_dates_are_stored_anew(spark, sf001, scratch):
    exact = {r[:2]: r[2] for r in duckdb_rows(sf001, reference_sql.ACTIVE_COUNTIES_SQL)[1]}
    got = {tuple(r)[:2]: r["counties"] for r in summaries.active_counties_by_span(spark, sf001, scratch).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    path, day = f"{scratch}/county_activity", dt.date(2021, 1, 5)
    stored = spark.read.schema(summaries.ACTIVITY).parquet(path).where(F.col("report_date") == F.lit(day))
    summaries.overwrite_partitions(stored.withColumn("landed", F.lit(0).cast("long")).checkpoint(), path, ["report_date"])
    made = []
    real = summaries.overwrite_partitions
    try:
        summaries.overwrite_partitions = lambda df, *a, **k: (made.extend(r["report_date"] for r in df.collect()), real(df, *a, **k))
        again = summaries.active_counties_by_span(spark, sf001, scratch).collect()
    finally:
        summaries.overwrite_partitions = real
    assert made == [day] and {tuple(r)[:2]: r["counties"] for r in again} == got


def test_phases_match_all_possible_cuts():
    rng = np.random.default_rng(4)
    for n in (3, 5, 9, 12):
        x, y = np.cumsum(rng.integers(1, 3, n)).astype(float), rng.normal(size=n).cumsum()

        def cost(a, b):
            return float(((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2).sum()) + 0.3
        cuts = [(0, *c, n) for k in range(n) for c in combinations(range(1, n), k)]
        best = min(sum(cost(a, b) for a, b in zip(c, c[1:])) for c in cuts if all(b - a >= 3 for a, b in zip(c, c[1:])))
        found = cut_into_phases(x, y, 0.3, 3)
        assert [p[0] for p in found] == [0, *(p[1] for p in found[:-1])] and found[-1][1] == n
        assert abs(sum(cost(a, b) for a, b, _ in found) - best) < 1e-9
        assert all(abs(np.polyfit(x[a:b], y[a:b], 1)[0] - slope) < 1e-9 for a, b, slope in found)


def test_every_week_is_in_one_phase(spark, odd):
    from casetrends.plans.states import state_weekly_totals

    weeks = {r["state"]: r["n"] for r in state_weekly_totals(spark, odd).groupBy("state").agg(F.count("*").alias("n")).collect()}
    found = summaries.state_growth_phases(spark, odd).collect()
    assert all(r["weeks"] >= 3 for r in found)
    held = Counter()
    for r in found:
        held[r["state"]] += r["weeks"]
    assert held == {s: n for s, n in weeks.items() if n >= 3}


def test_changes_bring_an_old_copy_up_to_date(spark, odd):
    columns = ["req_date", "page_no", *RECORD_COLUMNS]
    messages = checked_messages(read_feed_messages(spark, odd))
    then = F.lit("2021-04-12T12:00:00Z").cast("timestamp")
    old, new = (Counter(map(tuple, current_records(m).select(columns).collect())) for m in (messages.where(F.col("published_at") <= then), messages))
    changes = feed.archive_change_export(spark, odd).collect()
    assert len({tuple(r)[2:] for r in changes}) == len(changes) > 0
    for r in changes:
        old[tuple(r)[2:]] += r["copies"] if r["change"] == "added" else -r["copies"]
    assert +old == new and not -old


def test_load_checks_follow_the_streamed_history(spark, sf001, scratch):
    from casetrends.streaming.jobs import daily_refresh_stream

    daily_refresh_stream(spark, sf001, warehouse=scratch)
    history = read_present(spark, f"{scratch}/streams/daily_refresh_stream/state_history", schemas.STATE_HISTORY)
    wanted = {r["date"]: tuple(r)[1:] for r in history.groupBy("date").agg(
        F.count("*"), F.sum("population"), F.sum("confirmed_daily")).collect()}
    for r in summaries.history_load_checks(spark, sf001).collect():
        at = list(summaries.CHECK_LIMITS).index(r["metric"])
        before = wanted.get(r["date"] - dt.timedelta(days=7), (None,) * 3)[at]
        assert (r["value"], r["week_before"]) == (wanted[r["date"]][at], before)
        low, high = min(r["value"], before or 0), max(r["value"], before or 0)
        assert r["ratio"] == (high / low if low > 0 else None)
        limit = summaries.CHECK_LIMITS[r["metric"]]
        assert r["status"] == ("unchecked" if low <= 0 else "failed" if high / low > limit else "passed")
