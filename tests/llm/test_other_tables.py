"""Chats, embeddings, URLs and secrets on small made-up rows."""

import random

import numpy as np

from casetrends.llm import chat, embedding_dedup, secret_scan, url_filter


def test_chats_are_read_back_exactly(spark):
    """Made-up turns that hold the template's own control strings."""
    parts = ["###", "</turn>\n", "<part>", "\\", ": ", "\\h", "#", "é", " ", "</turn"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "a: b", None]),
             rng.choice([None, "".join(rng.choices(parts, k=rng.randint(0, 8)))])) for c in range(60) for t in range(5)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(turns)
    got = {r["conv_id"]: r for r in chats.withColumn("turns", chat.read_turns(chats["text"])).collect()}
    for c in range(60):
        own = [(r or "", t or "") for i, _, r, t in rows if i == c]
        assert [tuple(t) for t in got[c]["turns"]] == own
        assert len(got[c]["loss"]) == sum(r == "assistant" for r, _ in own)
    assert chat.format_chats(turns.where("false")).count() == 0


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.3).tolist() for i in range(200)]
    vectors += [vectors[0], None, [0.0] * 8, [float("nan")] * 8, [], [1.0, 2.0], [None] * 8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    unit = np.array(vectors[:201]) / np.linalg.norm(vectors[:201], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 16) > 0
    for i in range(201):
        assert got[i]["n_links"] == linked[i].sum() - 1
        assert got[i]["component_id"] == np.flatnonzero(reach[i])[0]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(201, 207))


def test_url_rules_and_trees(spark):
    """Made-up URLs: those of the blocked kind have long numbers in their paths."""
    rows = [(i, f"https://a{i}.com/{'de/' + '9' * 30 if i % 2 else 'fr/news'}") for i in range(200)]
    rows += [(900, "http://b.net/x/" + "9" * 30), (901, "http://b.net/news"), (902, None), (903, "no scheme"),
             (904, "http://Sub.Example.ORG/es/1?x#y"), (905, "http://notorg/")]
    got = {r["page_id"]: r for r in url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(got) == len(rows)
    assert got[1]["verdict"] == "block" and got[0]["verdict"] == "allow"
    assert got[900]["rule"] is None and got[900]["verdict"] == "block" and got[901]["verdict"] == "allow"
    assert (got[902]["host"], got[903]["path"]) == ("", "")
    assert tuple(got[904])[1:] == ("sub.example.org", "/es/1", "example.org/es/", "block")
    assert got[905]["rule"] is None


def test_false_findings_are_removed(spark):
    """Made-up tokens: random ones are secrets, joined dictionary words are not."""
    rng = random.Random(6)
    words = ["river", "stone", "winter", "garden", "letter", "orange"]
    rows = []
    for i in range(300):
        value = "".join(rng.choices("0123456789abcdef", k=40)) if i % 2 else "".join(rng.choices(words, k=6))
        rows.append((i, f"{' '.join(words)} {'key = ' if i % 2 else 'see '}{value} end", "src/app"))
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, path string")
    found = secret_scan.candidates(docs, "path")
    labels = found.where("doc_id < 200").selectExpr("doc_id", "start", "cast(doc_id % 2 as int) as label")
    got = secret_scan.scan_secrets(found, labels).collect()
    assert len(got) == 300 and all(r["secret"] == bool(r["doc_id"] % 2) for r in got)


def test_short_and_broken_up_values_are_candidates():
    """Made-up passwords and keys."""
    said = ('password = "p@ss w!9"\n{"api_key": "a#1$b"} db?x=1;pwd=s3c!ret next\nAuthorization: Bearer ab.c1\n'
            "DB_PASSWORD='it\\'s'\ncolour = red, token:\nsee " + "a1" * 12 + ' secret="' + "b2" * 12 + '!$x"')
    found = [said[s:e] for s, e in secret_scan.candidate_spans(said)]
    assert found == ["p@ss w!9", "a#1$b", "s3c!ret", "ab.c1", "it\\'s", "a1" * 12, "b2" * 12 + "!$x"]


def test_entropy_counts_the_whole_value():
    value = "a" * 5000 + "b" * 5000
    assert secret_scan.value_features(value, 0, len(value), "", set())[6] == 1


def test_repeated_rows_and_rows_without_id(spark):
    """Made-up rows: repeated ones stay, and missing ids break nothing."""
    vectors = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [0.0, 1.0]), (None, None)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in embedding_dedup.near_duplicate_vectors(table).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 2), (None, 0, None), (None, 1, 2)]
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/"), (None, None)], "page_id long, url string")
    assert url_filter.filter_urls(pages).count() == 3
    turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 1, "user", "a"), (None, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    assert {r["conv_id"]: r["n_turns"] for r in chat.chat_digests(turns).collect()} == {1: 2, None: 1}
    docs = spark.createDataFrame([(None, "key = " + "a1" * 20, None)] * 2, "doc_id long, text string, path string")
    found = secret_scan.candidates(docs, "path")
    assert secret_scan.scan_secrets(found, found.selectExpr("doc_id", "start", "1 as label")).count() == 2
