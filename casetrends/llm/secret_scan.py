"""Secret scan: candidates, and a random forest that removes false findings.

Candidates are long tokens, and values of any length and characters that are assigned to a name
such as password, key or token.

The forest learns from labelled findings.  It looks at a candidate's length, its changes between
kinds of characters, how much of it is made of the corpus's common words, the document's path, and
the neighbouring words.  Where nobody has labelled findings, ``known_forms`` labels the clear ones.

Values are never stored: tables and checkpoints hold positions, features and labels only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.common import map_documents, stored

TRAINING_ROWS = 10_000
# A common word makes up at least one in so many words; there can't be more common words than that.
COMMON_WORD = 100_000
LONGEST_WORD = 12
_VALUE = re.compile(r"[A-Za-z0-9_/+=.-]{20,}")
_NAME = re.compile(r"""(?<![\w.-])([\w.-]++)["'`]?[^\S\n]*+(?:=>|:=|==?|:)[^\S\n]*+(?:(?i:bearer|basic)[^\S\n]++)?""")
_SECRET_NAME = re.compile(r"pass|pwd|secret|token|key|auth|credential", re.IGNORECASE)
_GIVEN = re.compile(r"""(["'`])(?P<quoted>(?:\\.|(?!\1)[^\\\n])++)\1|["'`]?(?P<plain>[^\s"'`]\S*)""")
_WORD = re.compile(r"[a-z]{3,}")
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
_NAMES = {"token", "key", "secret", "password", "passwd", "pwd", "api", "auth", "bearer", "credential"}
_HARMLESS = {"example", "sample", "test", "dummy", "checksum", "commit", "sha", "md5", "digest", "uuid"}
# Forms that only secrets have: keys of cloud, code, chat and payment services, and signed web tokens.
_KNOWN = (r"^(AKIA[0-9A-Z]{16}|AIza[0-9A-Za-z_-]{35}|gh[pousr]_[0-9A-Za-z]{36,}|github_pat_[0-9A-Za-z_]{22,}"
          r"|glpat-[0-9A-Za-z_-]{20,}|xox[abprs]-[0-9A-Za-z-]{10,}|[sr]k_live_[0-9A-Za-z]{16,}"
          r"|eyJ[0-9A-Za-z_-]+\.eyJ[0-9A-Za-z_-]+\.[0-9A-Za-z_-]+)$")


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _covered(value: str, words: set[str]) -> float:
    """Share of the value's characters inside common words."""
    covered = [False] * len(value)
    for start in range(len(value)):
        for end in range(min(len(value), start + LONGEST_WORD), start + 2, -1):
            if value[start:end] in words:
                covered[start:end] = [True] * (end - start)
                break
    return sum(covered) / len(value)


def value_features(text: str, start: int, end: int, path: str, words: set[str]) -> list[float]:
    value = text[start:end]
    kinds = Counter(map(_kind, value))
    before, after = text[max(0, start - 40):start], text[end:end + 20]
    near = set(_WORD.findall(f"{before} | {after}".lower()))
    counts = Counter(value)
    return [float(len(value)), *(kinds[k] / len(value) for k in range(4)),
            sum(_kind(a) != _kind(b) for a, b in zip(value, value[1:])) / len(value),
            -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values()),
            _covered(value.lower(), words), float(bool(_ASSIGNED.search(before))),
            float(bool(near & _NAMES)), float(bool(near & _HARMLESS)),
            float(path.count("/")), float(bool(set(_WORD.findall(path.lower())) & _HARMLESS))]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Long tokens and assigned values; of two with the same start the longer one counts.

    A value ends at its closing quote, or at white space if it has none.
    """
    spans = dict(m.span() for m in _VALUE.finditer(text))
    for name in _NAME.finditer(text):
        if _SECRET_NAME.search(name[1]) and (given := _GIVEN.match(text, name.end())):
            start, end = given.span("quoted" if given["quoted"] else "plain")
            spans[start] = max(end, spans.get(start, 0))
    return sorted(spans.items())


def _outside(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with a space in place of every candidate."""
    parts, at = [], 0
    for start, end in spans:
        parts.append(text[at:start])
        at = max(at, end)
    return " ".join([*parts, text[at:]])


def _words_outside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter()
        for text in batch["text"]:
            if text:
                counts.update(_WORD.findall(_outside(text, candidate_spans(text)).lower()))
        yield pd.DataFrame(list(counts.items()), columns=["word", "n"])


def common_words(docs: DataFrame, rarest: int = COMMON_WORD) -> set[str]:
    """Words that make up at least one in ``rarest`` of all words outside candidates.

    All texts are counted.  At most ``rarest`` words can be that common, so the set stays small.
    """
    counts = stored(docs.select("text").mapInPandas(_words_outside, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where((F.col("n") * rarest >= total) & (F.length("word") <= LONGEST_WORD))
    return {r["word"] for r in common.select("word").collect()}


def _finder(words: set[str]) -> Callable:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, s, e, text[max(0, s - 40):s], text[s:e], value_features(text, s, e, path or "", words))
                    for doc_id, text, path in zip(batch["doc_id"], batch["text"], batch["path"]) if text
                    for s, e in candidate_spans(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "before", "value", "features"])
    return find


def candidates(docs: DataFrame, path: str) -> DataFrame:
    """Long tokens and assigned values: (doc_id, start, end, before, value, features).

    ``docs`` has ``doc_id`` and ``text``; ``path`` names the column that says where a document comes
    from, other columns are ignored.  Null and empty texts have no candidates, repeated rows repeat
    theirs, and an empty table gives no rows.  Drop ``before`` and ``value`` before storing the result.
    """
    return map_documents(docs.select("doc_id", "text", F.col(path).alias("path")), _finder(common_words(docs)),
                         "start int, end int, before string, value string, features array<double>")


def known_forms() -> Column:
    """Label of a candidate whose ``value`` and ``before`` leave no doubt, else null.

    1 for keys of known services and for random values given to a token, 0 for plain words that
    nothing is given.
    """
    value, before = F.col("value"), F.col("before")
    random = before.rlike(r"token = \"$") & value.rlike("^[0-9a-f]{40}$")
    words = value.rlike(r"^\p{L}+([_/.-]+\p{L}+)*$") & ~before.rlike(r"[=:]\s*[\"'`]?$")
    return F.when(random | value.rlike(_KNOWN), 1).when(words, 0)


def scan_secrets(found: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """One row per candidate: (doc_id, start, end, score, secret).

    ``found`` comes from ``candidates``; ``labels`` (doc_id, start, label) marks findings as real (1)
    or false (0), null labels are left out.  At most ``most`` of them, chosen by hash, train the
    forest.  With labels of one kind every candidate gets that kind; without labels all count as
    secrets, since nothing tells them to be false.
    """
    rows = found.select("doc_id", "start", "end", array_to_vector("features").alias("features"))
    chosen = labels.where("label is not null").orderBy(F.xxhash64("doc_id", "start")).limit(most)
    known = stored(rows.join(chosen, ["doc_id", "start"]).select("features", F.col("label").cast("double").alias("label")))
    kinds = [r[0] for r in known.select("label").distinct().collect()]
    if len(kinds) < 2:
        score = F.lit(kinds[0] if kinds else 1.0)
        return rows.select("doc_id", "start", "end", score.alias("score"), (score >= 0.5).alias("secret"))
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=11).fit(known)
    score = vector_to_array("probability")[1]
    return forest.transform(rows).select("doc_id", "start", "end", score.alias("score"), (score >= 0.5).alias("secret"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every candidate in the ``documents`` table, learned from those in known forms."""
    found = candidates(spark.read.parquet(f"{data_dir}/documents.parquet"), "source")
    rows = stored(found.select("doc_id", "start", "end", "features", known_forms().alias("label")))
    return scan_secrets(rows, rows.select("doc_id", "start", "label"))
