"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Comparing all words would take a row for every pair.  So letters are reduced to a few symbols first.
Two words that are one edit apart have reduced words that are equal or one edit apart.  Each word
therefore looks up the one-edit neighbourhood of its reduced word among all reduced words, and only
words that meet there are compared letter by letter.  Every edit is looked up from one side: a
replacement from the word with the lower symbol, a deletion from the longer word, and an insertion is
the deletion seen from the other word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.llm.common import stored

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
LEAD = 5  # a form is at least this many times as frequent as its variant
SYMBOLS = 8
_WORD = re.compile(r"[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
_HELD_WORDS = 200_000
# Reduced words are hashed as numbers in this odd base, so a neighbour's hash follows from the word's
# in one step.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2 ** 64))


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())},
                                           pa.schema([("word", pa.string()), ("n", pa.int64())]))
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                # Bytes lower A-Z only.
                counts.update(_WORD.findall(text.as_buffer().to_pybytes().lower().decode()))
            if len(counts) > _HELD_WORDS:
                yield flush()
    yield flush()


def neighbourhood(word: str) -> tuple[int, np.ndarray]:
    """Hash of the reduced word, and the hashes that its near words may have, its own included."""
    symbols = np.array([ord(c) * 0x9E3779B1 >> 7 for c in word], np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(word) - 1, _BASE, np.uint64)])
    terms = symbols * powers
    before = np.cumsum(terms)
    whole = before[-1]
    deleted = before - terms + (whole - before) * _INVERSE
    raised = [(whole + powers * np.uint64(step))[symbols + np.uint64(step) <= SYMBOLS] for step in range(1, SYMBOLS)]
    return int(whole.view(np.int64)), np.unique(np.concatenate([[whole], deleted, *raised])).view(np.int64)


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 1_000):
            rows = batch.slice(part, 1_000)
            found = [neighbourhood(word) for word in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([own for own, _ in found], pa.int64()),
                 pa.array([near for _, near in found], pa.list_(pa.int64()))], ["id", "own", "near"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all words with enough letters and occurrences; A-Z are lower-cased, nothing else."""
    counted = docs.select("text").mapInArrow(_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids, once each, of words that differ by one inserted, deleted or replaced letter.

    ``words`` has one row (id, word) per word and is read several times, so it should be stored.
    """
    reduced = stored(words.select("id", "word").mapInArrow(_neighbourhoods, "id long, own long, near array<long>"))
    met = (reduced.select(F.col("id").alias("a"), F.explode("near").alias("key"), "own")
           .join(reduced.select(F.col("id").alias("b"), F.col("own").alias("key")), "key")
           .where("own <> key or a < b"))
    pairs = (met.join(words.select(F.col("id").alias("a"), F.col("word").alias("word_a")), "a")
             .join(words.select(F.col("id").alias("b"), F.col("word").alias("word_b")), "b"))
    return pairs.where(F.levenshtein("word_a", "word_b", 1) == 1).select("a", "b")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word end.

    Each step doubles the distance covered.  A form is several times as frequent as its variant, so
    there are no circles and few steps.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """One row per word of the documents: (word, form, root, n, n_near, form_n).

    ``docs`` has ``text``; other columns are ignored.  Null texts have no words, and repeated rows
    count as often as they stand there.  ``n_near`` is the number of words one letter away.  ``form`` is
    the most frequent of them (of several, the first in code-point order) if it is ``LEAD`` times as
    frequent as the word, else null.  ``root`` is the last form that the word leads to, or the word
    itself.  An empty table gives no rows.
    """
    words = stored(word_counts(docs).withColumn("id", F.monotonically_increasing_id()))
    pairs = near_words(words)
    sides = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("near")),
                              F.struct(F.col("b").alias("id"), F.col("a").alias("near")))).alias("p")
    other = words.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("less"), "word").alias("other"))
    near = (pairs.select(sides).select("p.*").join(other, "near").groupBy("id")
            .agg(F.count("*").alias("n_near"), F.min("other").alias("best")))
    led = -F.col("best.less") >= LEAD * F.col("n")
    found = stored(words.join(near, "id", "left").select(
        "word", F.when(led, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, -F.col("best.less")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
