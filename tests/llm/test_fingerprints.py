"""Merkle trees of small made-up texts."""

import random

from pyspark.sql import functions as F

from casetrends.llm.fingerprints import changed_paragraphs, fingerprint, likeness, merkle_tree


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pairs)], "id int, a string, b string, root string")
    trees = rows.select("*", merkle_tree(F.col("a")).alias("old"), merkle_tree(F.col("b")).alias("new"))
    old, new = F.col("old"), F.col("new")
    found = trees.select("id", fingerprint(old).alias("f"), fingerprint(new).alias("g"), likeness(old, new).alias("near"),
                         changed_paragraphs(old, new).alias("changed"))
    return sorted(found.collect(), key=lambda r: r["id"])


def test_equal_texts_only_have_equal_fingerprints(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b.", " ", "\n", "\n\n", "é ", "\r\n", " "], k=rng.randint(0, 6))) for _ in range(300)]
    pairs = list(zip(texts, texts[1:])) + [(t, t) for t in texts]
    got = compared(spark, pairs)
    seen = {}
    for (a, b), r in zip(pairs, got):
        assert (a == b) == (r["f"] == r["g"]) == (r["near"] == 1)
        assert 0 <= r["near"] <= 1
        assert seen.setdefault(r["f"], a) == a


def test_differing_branches_lead_to_the_edits(spark):
    text = "Title here.\nFirst line. More of it.\n\nSecond part.\nIts end.\n\nLast words."
    pairs = [(text, text.replace("Its end", "Its very end")), (text, "New.\n" + text), (text, "\n\n".join(text.split("\n\n")[::-1])),
             (text, None), (None, ""), (text, text + "\n")]
    got = compared(spark, pairs)
    assert [[tuple(c) for c in r["changed"]] for r in got[:2]] == [[(1, 1)], [(0, 0)]]
    assert 0.5 < got[0]["near"] < 1 and 0.5 < got[1]["near"] < 1
    assert got[3]["near"] == 0 and got[4]["near"] == 1 and got[3]["changed"] == []


def test_likeness_follows_the_share_that_stays(spark):
    """Made-up long texts, one of them a single line of one repeated word."""
    words = [f"w{i}" for i in range(40_000)]
    long = " ".join(words)
    pairs = [(long, " ".join(words[:30_000] + ["x" + w for w in words[30_000:]])), ("same " * 20_000, "same " * 15_000), (long, long.upper())]
    got = compared(spark, pairs)
    assert abs(got[0]["near"] - 0.75) < 0.01
    assert abs(got[1]["near"] - 6 / 7) < 0.01 and got[2]["near"] < 0.01
