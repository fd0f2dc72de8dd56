"""Document operators on small made-up texts, compared with brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetrends.llm import decontamination, mixing, personal_data, quality, similarity_join, substring_dedup

WORDS = [f"w{i}" for i in range(400)]


def text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near copies, exact copies, a shared passage, null, empty and short texts.

    The extra columns carry names that the operators use themselves.
    """
    base = text(1, 200).split()
    texts = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 200, 20)]
    shared = text(2, 30)
    texts += [f"{text(s, 60)}\n{shared}\n{text(s + 1, 40)}" for s in range(10, 30, 2)]
    texts += [texts[0], None, "", "  \n ", "one two", "One  two", text(3, 5000)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "spans int, block string").repartition(3)


def jaccard_groups(rows):
    sets = {r["doc_id"]: set(similarity_join.shingle_set(r["text"]).tolist()) for r in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in similarity_join.near_duplicate_groups(docs).collect()}
    assert got == jaccard_groups(docs.collect())


def test_large_groups_split_into_blocks_give_the_same_links(docs, monkeypatch):
    whole = sorted(map(tuple, similarity_join.near_duplicate_groups(docs).collect()))
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 400)
    assert sorted(map(tuple, similarity_join.near_duplicate_groups(docs).collect())) == whole


def test_chains_through_a_large_group_keep_every_link(spark, monkeypatch):
    """Made-up texts that change step by step, so the ends are linked only through those between."""
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", 1500)
    said, other = text(5, 120).split(), text(6, 120).split()
    steps = [" ".join(other[:k] + said[k:]) for k in range(0, 121, 5) if k not in (60, 65, 70)]
    rows = [(i, t) for i, t in enumerate(random.Random(3).sample(steps, len(steps)) + [steps[0] + f" x{k}" for k in range(9)])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    searched = []
    left_over = similarity_join._left_over
    monkeypatch.setattr(similarity_join, "_left_over", lambda *a: searched.append(left_over(*a)) or searched[-1])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.near_duplicate_groups(table).collect()}
    assert got == jaccard_groups(table.collect())
    assert len({c for _, c in got.values()}) > 1 and searched[0].where("rest").count() > 0


def test_divide_skip_finds_every_link():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 60, 100).astype(np.uint64)
    sets = [np.unique(np.r_[base[:100 - k], rng.integers(0, 1 << 60, k).astype(np.uint64)]) for k in range(0, 40, 2)]
    linked = {(a, b) for a in range(20) for b in range(a) for both in [len(np.intersect1d(sets[a], sets[b]))]
              if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both)}
    found = similarity_join.linked_pairs(sets)
    assert {(max(p), min(p)) for p in found} <= linked
    assert len(found) == len({x for p in linked for x in p}) - 1


def test_benchmark_passages_are_found_and_removed(spark, docs):
    passage, short = text(2, 30), "one TWO"
    items = spark.createDataFrame([(1, passage), (2, short), (3, None), (4, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(docs, items).collect()}
    assert len(found) == docs.count()
    assert all(found[i]["contaminated"] and found[i]["n_hit"] == 30 and found[i]["items"] == [1] for i in range(10, 20))
    assert {i for i, r in found.items() if r["items"] == [2]} == {24, 25}
    assert not found[21]["contaminated"] and found[21]["n_words"] == 0
    left = decontamination.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == set(found) - set(range(10, 20)) - {24, 25}
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_hits(docs, items).collect()}
    assert passage not in cut[10] and cut[10].startswith(text(10, 60)) and cut[21] is None
    none = items.where("false")
    assert decontamination.contamination(docs, none).where("contaminated").count() == 0


def test_mix_meets_targets_and_is_repeatable(docs):
    rows = mixing.taken_words(docs, 16).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.taken_words(docs, 16).collect()))
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {(r["source_size"], r["target"]): 0 for r in rows}
    for r in rows:
        targets[r["source_size"], r["target"]] += r["taken"]
    assert abs(sum(t for _, t in targets) - total) < 1e-6 * total
    assert all(abs(taken - target) <= 32 for (_, target), taken in targets.items())
    blocks = mixing.mixed_blocks(docs, 16).collect()
    assert sum(b["n_words"] for b in blocks) == sum(targets.values())
    assert all(len(b["text"].split()) == b["n_words"] <= 16 for b in blocks)


def test_repeated_lines_keep_their_first_occurrence(docs):
    got = {r["doc_id"]: r for r in substring_dedup.cut_repeats(docs).collect()}
    shared, texts = text(2, 30), {r["doc_id"]: r["text"] for r in docs.collect()}
    assert shared in got[10]["text"] and not got[10]["removed"]
    for i in range(11, 20):
        (span,) = got[i]["removed"]
        assert texts[i][span["start"]:span["end"]] == shared and span["first_doc_id"] == 10
        assert shared not in got[i]["text"]
    assert got[20]["text"] == "" and got[21]["text"] is None and got[22]["text"] == ""


def test_repeated_runs_are_cut_wherever_they_stand(spark):
    """Made-up texts: a passage inside longer lines, across lines, with one changed word, and within one text."""
    passage = text(40, 120).split()
    changed = [*passage[:60], "changed", *passage[61:]]
    broken = "\n".join(" ".join(passage[i:i + 5]) for i in range(0, 120, 5))
    rows = [(1, f"{text(41, 30)} {' '.join(passage)} {text(42, 30)}"), (2, f"{text(43, 20)} {' '.join(passage)} {text(44, 9)}"),
            (3, f"{text(45, 20)} {' '.join(changed)} {text(46, 9)}"), (4, f"{text(47, 5)}\n{broken}\n{text(48, 5)}"),
            (5, f"{text(49, 70)} and {text(49, 70)}"), (6, f"{text(50, 20)} {' '.join(passage[:49])} {text(51, 20)}")]
    got = {r["doc_id"]: r for r in substring_dedup.cut_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["text"] for i, r in got.items()} == {
        1: rows[0][1], 2: f"{text(43, 20)} {text(44, 9)}", 3: f"{text(45, 20)} changed {text(46, 9)}",
        4: f"{text(47, 5)}\n{text(48, 5)}", 5: f"{text(49, 70)} and ", 6: rows[5][1]}
    assert {s["first_doc_id"] for i in (2, 3, 4) for s in got[i]["removed"]} == {1}


def test_repeated_short_lines_and_sentences_are_cut_together(spark):
    """Made-up texts: a poem of short lines among other short lines, and a sentence inside a line."""
    poem, said = "one two three four five\nsix\nseven eight nine\nten eleven", "This sentence has exactly eight words in it."
    rows = [(1, f"first line\n{poem}\nlast line"), (2, f"other\n{poem}\nwords here"), (3, f"{poem}"),
            (4, f"Here it is. {said} Then more."), (5, f"Again. {said} And less."), (6, "first line\nsix\nlast line")]
    got = {r["doc_id"]: r["text"] for r in substring_dedup.cut_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "other\nwords here", 3: "", 4: rows[3][1], 5: "Again. And less.", 6: rows[5][1]}


def test_quality_is_learned_for_unseen_documents(spark):
    """Made-up labels: texts full of symbols are bad."""
    rows = [(i, text(i, 80) if i % 3 else "|| ".join(text(i, 80).split()), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(table, table.where("doc_id < 300"))
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(table, model).collect()}
    assert all((scores[i] >= 0.3) == bool(label) for i, _, label in rows[300:])
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    a, b = (r["score"] for r in quality.quality_scores(odd, model).collect())
    assert a == b and 0 <= a <= 1
    unlabelled = quality.train(table, table.where("false"))
    assert {r["score"] for r in quality.quality_scores(table, unlabelled).collect()} == {0.5}


def test_factorisation_machine_sums_every_pair():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.3, rng.normal(size=quality.SLOTS), rng.normal(size=(quality.SLOTS, 4)))
    slots, values = np.array([3, 70, 900]), np.array([0.5, 1.0, 2.0])
    pairs = sum(model.factors[slots[i]] @ model.factors[slots[j]] * values[i] * values[j] for i in range(3) for j in range(i))
    raw, _ = model.raw(slots, values, np.array([0]))
    assert raw[0] == pytest.approx(0.3 + model.weights[slots] @ values + pairs)


def test_personal_data_is_found_and_redacted(spark):
    """Made-up addresses and numbers."""
    said = "phone (212) 555-0187 or ann (at) mail (dot) org, 10.0.0.256; 4111 1111 1111 1111"
    rows = [(1, said), (2, "order version 212-555-0187"), (3, None), (4, "")]
    rows += [(i, f"write a{i}@x.com tel +1 (212) 555-01{i}") for i in range(10, 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(table).collect()}
    assert [(s["kind"], said[s["start"]:s["end"]]) for s in got[1]["standard"]] == [("card", "4111 1111 1111 1111")]
    assert {said[s["start"]:s["end"]] for s in got[1]["added"]} == {"(212) 555-0187", "ann (at) mail (dot) org"}
    assert all(not got[i]["standard"] and not got[i]["added"] for i in (2, 3, 4))
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(table).collect()}
    assert clean[10] == "write [email] tel [phone]" and clean[3] is None


def test_empty_tables(docs):
    none = docs.where("false")
    assert similarity_join.near_duplicate_groups(none).count() == 0
    assert mixing.taken_words(none).count() == 0 and mixing.mixed_blocks(none).count() == 0
    assert substring_dedup.cut_repeats(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert quality.quality_scores(none, quality.fit([], np.empty(0))).count() == 0
    assert none.select(F.lit(1)).count() == 0


def test_personal_spans_match_plain_patterns():
    """Made-up pieces glued at random: linear search finds what the plain patterns find."""
    pieces = ["ann@mail.org", "@", "a.b", "4111 1111-1111 1111", "4111111111111111", "1.2.3.4", "256.1.1.1", ".", "-",
              " ", "+1 (212) 555-0187", "+", "007", "é", "a (at) b (dot) org", "212-555-0187", "(", "4111.1111.1111.1111"]
    rng = random.Random(5)
    for _ in range(2000):
        said = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        wanted = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", said)]
        wanted += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", said)
                   if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", said):
            digits = re.sub(r"[^0-9]", "", m[0])
            odd = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
            wanted += [("card", *m.span())] if 16 <= len(digits) <= 19 and odd % 10 == 0 else []
        wanted += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", said)
                   if 8 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]
        fixed = personal_data.standard_spans(said)
        assert fixed == wanted, said
        free = []
        for kind, pattern in personal_data._LOOSE:
            free += [(kind, *m.span()) for m in pattern.finditer(said)
                     if all(m.end() <= s or e <= m.start() for _, s, e in fixed + free)]
        assert personal_data.candidate_spans(said, fixed) == free, said


def test_repeated_rows_and_rows_without_id(spark):
    """Made-up rows: every document twice, and two texts without an id."""
    once = spark.createDataFrame([(i, text(i, 40), "a") for i in range(6)], "doc_id long, text string, source string")
    lost = spark.createDataFrame([(None, text(1, 40), "a"), (None, None, None)], once.schema)
    table = once.unionByName(once).unionByName(lost)
    items = spark.createDataFrame([(1, text(3, 20)), (1, text(3, 20)), (None, text(4, 20))], "item_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in similarity_join.near_duplicate_groups(table).collect()}
    assert all(groups[i] == i for i in range(6))
    hit = {r["doc_id"]: r["n_hit"] for r in decontamination.contamination(table, items).collect()}
    assert hit == {0: 0, 1: 0, 2: 0, 3: 20, 4: 20, 5: 0, None: 0}
    assert sorted(map(tuple, mixing.taken_words(table, 16).collect())) == sorted(map(tuple, mixing.taken_words(once, 16).collect()))
    assert sorted(map(tuple, mixing.mixed_blocks(table, 16).collect())) == sorted(map(tuple, mixing.mixed_blocks(once, 16).collect()))
    assert personal_data.find_personal_data(table).count() == 14
    assert substring_dedup.cut_repeats(table).count() == 14
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, label int")
    assert quality.quality_scores(table, quality.train(table, labels)).count() == 14
