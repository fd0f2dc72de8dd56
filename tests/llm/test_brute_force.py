"""Contamination, URL rules and source targets against plain Python on made-up rows."""

import random
import re
from collections import defaultdict

import pytest

from casetrends.llm import decontamination, mixing, url_filter


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("most", [decontamination.BROADCAST_BYTES, 0])
def test_contamination_matches_a_search_at_every_word(spark, monkeypatch, most):
    """Few different words make windows repeat and overlap; both ways to join give the same."""
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", most)
    rng = random.Random(12)
    def said(n):
        return "".join(rng.choice(["a", "B", "é", "7"]) + rng.choice([" ", "-", "\n", ", "]) for _ in range(n))
    items = [(i, said(rng.choice([1, 3, 5, 12, 13, 14, 20]))) for i in range(25)] + [(90, None), (91, "-")]
    texts = [said(rng.choice([0, 2, 12, 13, 60])) for _ in range(40)]
    texts += [f"{said(30)} {items[k][1]} {said(9)}" for k in range(20)] + [None, "?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as start", "'x' as window", "0 as items")
    got = {r["doc_id"]: r for r in decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            n = min(13, len(wanted))
            windows = {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            for at in range(len(own) - n + 1):
                if tuple(own[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    found.add(item)
        assert (got[i]["n_words"], got[i]["n_hit"], set(got[i]["items"] or [])) == (len(own), len(hit), found)
        assert got[i]["contaminated"] == (0 < len(hit) and 20 * len(hit) >= len(own))


def test_url_rules_match_a_plain_search(spark):
    rng = random.Random(13)
    rules = url_filter.RULES
    parts = ["http://", "https://", "://", "", "a.", "org", "example.org", "EXAMPLE.org", "com", "/", "/es/", "/en/1", "/de/", "/fr/", "?", "#", ".", "x"]
    urls = ["".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(400)] + [
        f"http://{h}{p}{e}" for h in ("example.org", "b.example.org", "notexample.org", "com", "a.com", "org.com")
        for p in ("", "/", "/es/", "/en/12", "/de/x", "/fr/") for e in ("", "?/de/", "#/es/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as rule")
    for row in url_filter.filter_urls(pages).collect():
        url = urls[row["page_id"]]
        rest = url.partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(r), r, v) for r, v in rules for h, _, p in [r.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        assert (row["host"], row["path"], row["rule"]) == (host, path, max(fits)[1] if fits else None), url
        assert row["verdict"] in ([max(fits)[2]] if fits else ["allow", "block"])


def test_targets_match_sharing_the_excess_step_by_step(spark):
    rng = random.Random(14)
    for _ in range(4):
        sizes = {name: rng.choice([0, 1, 10, 500, 9000]) + rng.randint(0, 9) for name in ["a", "b", "C", "é", "z", "10", None][:rng.randint(2, 7)]}
        order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
        weights = {s: (1, 2, 3)[k % 3] for k, s in enumerate(order)}
        left, capped, open_ = float(sum(sizes.values())), {}, set(order)
        while over := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 3 * sizes[s]}:
            capped |= {s: 3.0 * sizes[s] for s in over}
            open_ -= over
            left -= sum(capped[s] for s in over)
        wanted = capped | {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        table = spark.createDataFrame(list(sizes.items()), "source string, size long")
        assert {r["source"]: r["target"] for r in mixing.source_targets(table).collect()} == pytest.approx(wanted)


def test_taken_words_follow_the_mix(spark):
    """What the blocks hold of each document is what is counted for it."""
    rng = random.Random(15)
    rows = [(i, " ".join(f"d{i}" for _ in range(rng.randint(0, 50))), rng.choice(["a", "a", "b", None]), 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    held = defaultdict(int)
    for block in mixing.mixed_blocks(docs, 8).collect():
        for word in block["text"].split():
            held[int(word[1:])] += 1
    assert {r["doc_id"]: r["taken"] for r in mixing.taken_words(docs, 8).collect()} == {i: held[i] for i in range(60)}
