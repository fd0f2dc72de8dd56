"""Loads from saved feed responses and from the feed, on made-up records."""

import json
import os

from casetrends.plans.loading import build_state_files, load_first_days
from casetrends.sources.files import read_feed_json


def save(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def record(uid, day, cases, state="Calderra "):
    return {"uid": uid, "state": state, "date": f"{day}T00:00:00.000Z", "population": 1000, "confirmed": cases,
            "deaths": 0, "confirmed_daily": cases, "deaths_daily": 0}


def test_saved_responses_become_one_file_per_date(spark, scratch):
    first = [record(1, "2021-04-01", 5), record(2, "2021-04-01", "12"), record(3, "2021-04-02", 12.5),
             record(4, "2021-04-02", float("nan"))]
    save(scratch, "in/published_at=100/msg_id=7/a.txt", json.dumps(first))
    save(scratch, "in/published_at=200/msg_id=3/a.txt", json.dumps([record(1, "2021-04-01", 6.0)], indent=1))
    save(scratch, "in/published_at=300/msg_id=4/a.txt", "[]")
    typed = {r["uid"]: r for r in read_feed_json(spark, f"{scratch}/in").where("msg_id = 7").collect()}
    assert [typed[u]["confirmed"] for u in (1, 2, 3, 4)] == [5, 12, None, None]
    assert typed[4]["bad_fields"] == ["confirmed", "confirmed_daily"]
    for _ in range(2):
        rows = build_state_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
        assert sorted((str(r["date"]), r["state"], r["confirmed"], r["population"]) for r in rows) == [
            ("2021-04-01", "Calderra ", 18, 2000), ("2021-04-02", "Calderra ", 0, 2000)]
        files = [f for _, _, names in os.walk(f"{scratch}/out") for f in names if f.endswith(".csv")]
        assert len(files) == 2


def test_first_load_archives_the_feed_and_builds_snapshots(spark, scratch):
    save(scratch, "2021-04-01.json", json.dumps([record(1, "2021-04-01", 5, "Calderra"), record(2, "2021-04-01", 1, "Ostmark")]))
    save(scratch, "2021-04-02.json", "[]")
    save(scratch, "2021-04-03.json", json.dumps([record(1, "2021-04-03", 7, "Calderra")]))
    save(scratch, "lookup.csv", "state,area\nCalderra  ,100\nCalderra  ,100\n")
    for _ in range(2):
        got = load_first_days(spark, f"file://{scratch}/{{date}}.json", f"{scratch}/lookup.csv", f"{scratch}/tables", "2021-04-04", 3)
        assert sorted((str(r["date"]), r["state"], r["confirmed_daily"], r["area"], r["active_idx"]) for r in got.collect()) == [
            ("2021-04-01", "Calderra", 5, 100, 5.0), ("2021-04-01", "Ostmark", 1, None, 1.0),
            ("2021-04-03", "Calderra", 12, 100, 12.0), ("2021-04-03", "Ostmark", 1, None, 1.0)]
