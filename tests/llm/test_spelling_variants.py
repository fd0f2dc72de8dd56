"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

from casetrends.llm import spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(texts):
    counts = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        counts.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(v, w)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= 5 * n else None
        out[w] = (form, n, len(near), counts[form] if form else None)
    roots = {}
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        roots[w] = root
    return {w: (f, roots[w], n, k, m) for w, (f, n, k, m) in out.items()}


def test_variants_match_brute_force(spark):
    """Made-up words: bases, one-letter variants of variants, accents, capitals and a very long word."""
    rng = random.Random(8)
    words = ["abcdef" + c for c in "xyzéÉ×"] + ["z" * 40_000, "z" * 39_999, "aaaaaa", "aaaaaaa", "aaaaaaaa"]
    for _ in range(60):
        word = "".join(rng.choices("abcdeàé", k=rng.randint(6, 9)))
        for _ in range(4):
            words.append(word)
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", rng.choice("abcdeàé"), rng.choice("abcdeàé") + word[i]]) + word[i + 1:]
    counts = [rng.choice([4, 5, 6, 30, 151, 800]) if len(w) < 100 else rng.choice([5, 6]) for w in words]
    texts = [f" {w if k % 3 else w.title()}," * n for k, (w, n) in enumerate(zip(words, counts))]
    texts += [None, "", "12 ab", words[0]]
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(4)
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"])
           for r in spelling_variants.spelling_variants(table).collect()}
    wanted = brute_force(texts)
    assert got == wanted
    assert any(root != form for form, root, *_ in wanted.values() if form)
    assert spelling_variants.spelling_variants(table.where("false")).count() == 0
