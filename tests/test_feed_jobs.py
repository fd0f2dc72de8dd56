"""Message jobs against a brute-force pandas recomputation over the odd tables."""

import base64
import datetime as dt
import json
import os

import pandas as pd
import pytest
from casetrends.plans import feed


def collect(df):
    return [r.asDict() for r in df.collect()]


def current_ids(one):
    ok = one[one.status == "ok"].sort_values(["published_at", "msg_id"])
    return ok.groupby(["req_date", "page_no"]).tail(1)


def test_publish_round_trip(spark, sf001):
    from pyspark.sql import functions as F

    from casetrends.plans.common import current_rows

    rows = current_rows(spark, sf001).where(F.col("report_date") >= dt.date(2021, 3, 20))
    pages = feed.publish_pages(rows, page_size=7).collect()
    want = {}
    for r in rows.collect():
        want.setdefault(r["report_date"], []).append(r)
    for day, day_rows in want.items():
        day_rows.sort(key=lambda r: r["uid"])
        mine = sorted((p for p in pages if p["req_date"] == day), key=lambda p: p["page_no"])
        assert [p["record_count"] for p in mine] == \
            [len(day_rows[i:i + 7]) for i in range(0, len(day_rows), 7)]
        decoded = [rec for p in mine for rec in json.loads(base64.b64decode(p["data"]))]
        assert [rec["uid"] for rec in decoded] == [r["uid"] for r in day_rows]
        for rec, r in zip(decoded, day_rows):
            assert rec["date"] == f"{day.isoformat()}T00:00:00.000Z"
            for col in ("county", "state", "population", "confirmed", "confirmed_daily"):
                assert rec[col] == r[col]


def test_backfill_publish_is_idempotent(spark, sf001, scratch):
    first = sorted(map(tuple, feed.feed_backfill_publish(spark, sf001, warehouse=scratch).collect()))
    again = sorted(map(tuple, feed.feed_backfill_publish(spark, sf001, warehouse=scratch).collect()))
    assert first == again
    days = {r[0] for r in first}
    assert min(days) >= dt.date(2021, 3, 18) and max(days) <= dt.date(2021, 4, 4)
