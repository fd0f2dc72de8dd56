"""The repair search against an exhaustive one, and whole conversations read from a table."""

import heapq
import random
import re
import time

from casetrends.llm.conversation_repair import cheapest_edits, repair, repair_conversations


def exhaustive(rows):
    """Cheapest edits by listing all of them, in order of cost and then text."""
    paths = [(0, "", 0, "")]
    while True:
        cost, audit, i, roles = heapq.heappop(paths)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(paths, (cost + 3, audit + "I", i, roles + role))
        if i < len(rows):
            heapq.heappush(paths, (cost + 4, audit + "D", i + 1, roles))
            extra = 3 if rows[i].isupper() else 0
            if rows[i] != "x":
                heapq.heappush(paths, (cost + extra, audit + "K", i + 1, roles + rows[i].lower()))
                for role in "ua":
                    heapq.heappush(paths, (cost + extra + 3, audit + "R", i + 1, roles + role))


def test_edits_match_an_exhaustive_search(monkeypatch):
    rng = random.Random(5)
    cases = ["", "s", "x", "a", "ss", "S"] + ["".join(rng.choices("uuaasoxUASO", k=rng.randint(1, 6))) for _ in range(250)]
    whole = [cheapest_edits(rows) for rows in cases]
    assert whole == [exhaustive(rows) for rows in cases]
    monkeypatch.setattr("casetrends.llm.conversation_repair.STRETCH", 2)
    assert whole == [cheapest_edits(rows) for rows in cases]


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(6)
    rows = ["".join(rng.choices("uaxUo", weights=[8, 8, 1, 1, 1], k=n)) for n in (2_000, 16_000)]
    took = []
    for r in rows:
        start = time.process_time()
        cheapest_edits(r)
        took.append(time.process_time() - start)
    assert took[1] < 25 * took[0]


def test_faults_are_counted_once_each():
    """Made-up turns."""
    turns = [("system", "Be kind."), ("user", "Hi!"), ("user", "Hi!"), ("user", " \n"), ("assistant", "so it")]
    got = repair([None, 1, 1, 4, 5], turns)
    assert {k: got[k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {
        "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2}
    assert (got["cost"], got["audit"]) == (11, "KKDDK")
    assert [t["role"] for t in got["turns"]] == ["system", "user", "assistant"]


def test_odd_rows(spark):
    """Made-up rows: nulls everywhere, repeated rows, a long conversation and a clashing column."""
    big = 2 ** 60 + 1
    rows = [(big, 1, "assistant", "Yes."), (big, 0, "user", "So?"), (big, 0, "user", "So?"), (None, None, None, None),
            (None, 1, "user", "Who?"), (3, None, "user", "a." * 200_000)]
    rows += [(4, t, "user" if t % 2 == 0 else "assistant", f"{t}.") for t in range(3_000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    got = {r["conv_id"]: r for r in repair_conversations(table.repartition(5)).collect()}
    assert got[big]["audit"] == "DKK" or got[big]["audit"] == "KDK"
    assert got[None]["audit"] == "DKI" and got[3]["audit"] == "KI" and len(got[3]["turns"][0]["text"]) == 400_000
    assert got[4]["audit"] == "K" * 3_000 and got[4]["cost"] == 0
    assert repair_conversations(table.where("false")).count() == 0
