"""The search for repeated runs against a comparison of all of them."""

import random
import re

import numpy as np

from casetrends.llm.substring_dedup import LEAST_WORDS, RUN, _places_of_least, _spans, repeated_passages


def test_every_repeated_run_is_cut_and_nothing_else(spark):
    """Made-up texts, put together from pieces of a few long ones with single words changed."""
    rng = random.Random(12)
    sources = [[f"w{rng.randrange(60)}" for _ in range(400)] for _ in range(4)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 4)):
            source, at = rng.choice(sources), rng.randrange(330)
            words += source[at:at + rng.choice([20, 49, 50, 51, 70, 120])]
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
        texts.append(words)
    big = 2 ** 60 + 1
    rows = [(big + i, " ".join(w)) for i, w in enumerate(texts)]
    table = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string").repartition(5)
    cut = {r["doc_id"]: r["cut"] for r in repeated_passages(table).collect()}
    seen, repeated = {}, {}
    for i, words in enumerate(texts):
        for k in range(len(words) - RUN + 1):
            first = seen.setdefault(tuple(words[k:k + RUN]), (i, k))
            if first != (i, k):
                # One that overlaps its first occurrence counts from where that ends.
                repeated.setdefault(i, set()).update(range(max(k, first[1] + RUN) if first[0] == i else k, k + RUN))
    whole = {}
    for i, words in enumerate(texts):
        if len(words) >= LEAST_WORDS and whole.setdefault(tuple(words), i) != i:
            repeated.setdefault(i, set()).update(range(len(words)))
    for i, words in enumerate(texts):
        starts, at = [], 0
        for word in words:
            starts.append(at)
            at += len(word) + 1
        held = {k for k, s in enumerate(starts) for c in cut.get(big + i, []) if c["start"] <= s < c["end"]}
        assert held == repeated.get(i, set())
    assert repeated


def test_words_and_least_values_match_plain_searches():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices(["a", "é", "𝒳", " ", "\n", " ", "\r", "\x85", "　", "。"], k=rng.randint(0, 30)))
        assert _spans(text).tolist() == [list(m.span()) for m in re.finditer(r"\S+[^\S\n]*", text)]
    values = np.array(rng.choices(range(9), k=400), np.uint64)
    for width in (1, 2, 7, 39, 64, 400):
        plain = [int(values[i:i + width].argmin()) for i in range(len(values) - width + 1)]
        assert _places_of_least(values, width).tolist() == plain
