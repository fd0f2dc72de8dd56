"""Secret scan on made-up keys, passwords and harmless strings that look like them."""

import random
import string

from casetrends.llm import secret_scan

WORDS = ["river", "stone", "winter", "garden", "letter", "orange", "handler", "config", "service", "report"]
HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def test_unclear_findings_stay_unlabelled(spark):
    rows = [('token = "', "0a" * 20, 1), ("key: ", "AKIA" + "A1" * 8, 1), ("use ", "ghp_" + "a1B" * 12, 1),
            ("see ", "somewordsjoinedtogether", 0), ("password = ", "somewordsjoinedtogether", None),
            ("commit ", "0a" * 20, None), ("pwd=", "p@ss!9", None)]
    table = spark.createDataFrame(rows, "before string, value string, wanted int")
    assert all(r["label"] == r["wanted"] for r in table.withColumn("label", secret_scan.known_forms()).collect())


def findings(rng):
    """Sentences with one made-up finding each: (text, whether it is a secret, whether its form is labelled)."""
    def some(signs, n):
        return "".join(rng.choices(signs, k=n))
    joined = "".join(rng.sample(WORDS, 5))
    return [
        (f'token = "{some(HEX, 40)}"', True, True),
        (f"api_key: AKIA{some(string.ascii_uppercase + string.digits, 16)}", True, True),
        (f"see {joined} here", False, True),
        (f"open {'/'.join(rng.sample(WORDS, 5))} first", False, True),
        (f"commit {some(HEX, 40)} fixed it", False, True),
        (f"password = \"{some(MIXED + '!$%&', 14)}\"", True, False),
        (f"secret: {some(MIXED + '/+', 44)}", True, False),
        (f"auth_key={some(HEX, 32)}", True, False),
        (f"call {'_'.join(rng.sample(WORDS, 4))}_{rng.randint(1, 9)} then", False, False),
        (f"checksum {some(HEX, 64)} matches", False, False),
        (f"{''.join(w.title() for w in rng.sample(WORDS, 5))} runs", False, False),
    ]


def test_forms_without_labels_are_told_apart(spark):
    rng = random.Random(8)
    made = [f for _ in range(60) for f in findings(rng)]
    rows = [(i, f"the {' '.join(rng.sample(WORDS, 6))} {said} and more", "src/app") for i, (said, _, _) in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string")
    known = spark.createDataFrame([(i, int(real)) for i, (_, real, labelled) in enumerate(made) if labelled],
                                  "doc_id long, label int")
    found = secret_scan.candidates(docs, "path").drop("before", "value")
    labels = found.join(known, "doc_id").select("doc_id", "start", "label")
    judged = {r["doc_id"]: r["secret"] for r in secret_scan.scan_secrets(found, labels).collect()}
    unseen = [i for i, (_, _, labelled) in enumerate(made) if not labelled]
    assert set(unseen) <= set(judged)
    hits = sum(judged[i] and made[i][1] for i in unseen)
    precision = hits / max(1, sum(judged[i] for i in unseen))
    recall = hits / sum(made[i][1] for i in unseen)
    print(f"precision {precision:.3f}, recall {recall:.3f}")
    assert precision >= 0.9 and recall >= 0.9


def test_common_words_come_from_all_texts(spark):
    """Words inside candidates and rare words don't count."""
    said = [("river stone " * 5,), ("stone key = " + "winter" * 5,), ("garden",), (None,), ("",)]
    docs = spark.createDataFrame(said, "text string")
    assert secret_scan.common_words(docs) == {"river", "stone", "key", "garden"}
    assert secret_scan.common_words(docs, 3) == {"river", "stone"}
    assert secret_scan.common_words(docs.where("false")) == set()


def test_odd_rows(spark):
    """Empty tables, and extra columns that carry the operator's own names."""
    docs = spark.createDataFrame([(1, "key = " + "a1" * 20, "src", 7, "x", 0)],
                                 "doc_id long, text string, source string, start int, value string, label int")
    found = secret_scan.candidates(docs, "source")
    assert [(r["start"], r["end"]) for r in found.collect()] == [(6, 46)]
    none = secret_scan.candidates(docs.where("false"), "source")
    assert secret_scan.scan_secrets(none, none.selectExpr("doc_id", "start", "1 as label")).count() == 0
