"""Substring dedup: of every passage that repeats across the corpus, keep the first and cut the rest.

Two kinds of passages are compared, by their lower-cased words, whatever white space separates them:

* runs of whole sentences or lines with ``LEAST_WORDS`` words or more together; shorter ones repeat
  by chance and stay;
* runs of ``RUN`` words, wherever they start and end.

Comparing every run would take one row per word.  So each run first names a part of itself: it
looks for its short gram with the smallest hash and takes the words on the side of it where the run
has more.  Equal runs name equal parts, and a text names few different ones; only runs whose part
occurs elsewhere are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.common import stored_compact

LEAST_WORDS = 8
RUN = 50
GRAM = 12
PART = RUN - (RUN - GRAM) // 2
_SPACE = np.array([chr(c).isspace() for c in range(0x3001)] + [False])
# Hashes of grams are compared by their upper bits, so that a number can also hold the place.
_PLACE_BITS = np.uint64(24)
# The last character of a line, or what ends a sentence.
_END = re.compile(r"""\n|[.!?…]["')\]}»”’]*(?=\s|\Z)""")
_SPANS = "array<struct<start:int,end:int,first_doc_id:long>>"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x632BE59BD9B4E019))
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` words, from the hashes of the words."""
    size = 1
    while 2 * size <= width:
        words, size = _mixed(words[:-size], words[size:]), 2 * size
    rest = width - size
    return _mixed(words[:-rest], words[rest:]) if rest else words


def _word_hashes(text: str) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _places_of_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every window, how far in its least value stands, the first of equal ones."""
    if len(values) >> int(_PLACE_BITS):
        return np.lib.stride_tricks.sliding_window_view(values, width).argmin(axis=1)
    found, size = values << _PLACE_BITS | np.arange(len(values), dtype=np.uint64), 1
    while 2 * size <= width:
        found, size = np.minimum(found[:-size], found[size:]), 2 * size
    if size < width:
        found = np.minimum(found[:size - width], found[width - size:])
    return (found & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64) - np.arange(len(found))


def _runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs, and where the part that each names starts."""
    if len(words) < RUN:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    least = _places_of_least(_run_hashes(words, GRAM) >> _PLACE_BITS, RUN - GRAM + 1)
    least -= np.where(least >= PART - GRAM, PART - GRAM, 0)
    return _run_hashes(words, RUN), least + np.arange(len(least))


def _units(text: str, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shortest runs of whole sentences or lines with enough words, as ranges of words.

    One starts and one ends at every sentence or line, where there are enough words.  Together they
    cover every longer run, so a repeated one is found whatever stands around it.
    """
    ends = np.searchsorted(starts, np.array([m.start() for m in _END.finditer(text)], np.int64), side="right")
    bounds = np.unique(np.r_[0, ends, len(starts)])
    after = np.searchsorted(bounds, bounds + LEAST_WORDS)
    before = np.searchsorted(bounds, bounds - LEAST_WORDS, side="right") - 1
    first = np.r_[bounds[after < len(bounds)], bounds[before[before >= 0]]]
    last = np.r_[bounds[after[after < len(bounds)]], bounds[before >= 0]]
    ranges = np.unique(first * (len(starts) + 1) + last)
    return ranges // (len(starts) + 1), ranges % (len(starts) + 1)


_BASES = np.array([[0x9E3779B97F4A7C15], [0xD6E8FEB86659FD93]], np.uint64)
_INVERSES = np.array([[pow(int(b), -1, 2 ** 64)] for b in _BASES[:, 0]], np.uint64)


def _range_hashes(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Two hashes for every range of words, as differences of running sums over powers of a base."""
    ones = np.ones((2, 1), np.uint64)
    powers = np.cumprod(np.hstack([ones, np.repeat(_BASES, len(words), axis=1)]), axis=1)
    back = np.cumprod(np.hstack([ones, np.repeat(_INVERSES, len(words), axis=1)]), axis=1)
    terms = np.vstack([words, _mixed(words, words >> np.uint64(7))]) * powers[:, :-1]
    sums = np.hstack([ones - ones, np.cumsum(terms, axis=1)])
    found = (sums[:, last] - sums[:, first]) * back[:, first]
    return _mixed(found, np.vstack([last - first] * 2).astype(np.uint64))


def _table(ids: list, columns: list[list[np.ndarray]], names: list[str]) -> pa.RecordBatch:
    """Rows from one array per document and column; ``ids`` has the document of each array."""
    lengths = [len(c) for c in columns[0]]
    owner = pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), lengths)))
    arrays = [pa.array(np.concatenate(c) if c else np.empty(0, np.int64)) for c in columns]
    types = {"start": pa.int32(), "end": pa.int32()}
    return pa.RecordBatch.from_arrays([owner, *[a.cast(types.get(n, pa.int64())) for a, n in zip(arrays, names)]], ["doc_id", *names])


def _spans(text: str) -> np.ndarray:
    """Start and end of every word, with the white space after it up to a line break."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    space = np.r_[True, _SPACE[np.minimum(letters, 0x3001)], True]
    turns = np.flatnonzero(space[1:] != space[:-1])
    starts, stops = turns[::2], turns[1::2]
    breaks = np.r_[np.flatnonzero(letters == 10), len(letters)]
    ends = np.minimum(breaks[np.searchsorted(breaks, stops)], np.r_[starts[1:], len(letters)])
    return np.column_stack([starts, ends])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Units of every text, with two hashes, and named parts, with one hash and no end."""
    for batch in batches:
        ids, columns = [], [[], [], [], []]
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            spans = _spans(text or "")
            if not len(spans):
                continue
            words = _word_hashes(text)
            first, last = _units(text, spans[:, 0])
            digests = _range_hashes(words, first, last).view(np.int64)
            named = np.unique(_runs(words)[1])
            parts = _run_hashes(words, PART)[named].view(np.int64) if len(named) else named
            none = np.zeros(len(named), np.int64)
            ids.append(doc_id)
            for column, units, part in zip(columns, (*digests, spans[first, 0], spans[last - 1, 1]),
                                           (parts, none, spans[named, 0], none)):
                column.append(np.r_[units, part])
        yield _table(ids, columns, ["digest", "other", "start", "end"])


def _compared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose named part occurs elsewhere, but for those that the cut units cover anyway."""
    for batch in batches:
        ids, columns = [], [[], [], []]
        for doc_id, text, cut, shared in zip(*(c.to_pylist() for c in batch.columns)):
            spans = _spans(text)
            runs, named = _runs(_word_hashes(text))
            covered = np.zeros(len(spans) + 1, np.int64)
            a, b = np.searchsorted(spans[:, 0], np.array([[c["start"], c["end"]] for c in cut], np.int64).reshape(-1, 2).T)
            np.add.at(covered, a, 1)
            np.add.at(covered, b, -1)
            covered = np.r_[0, np.cumsum(np.cumsum(covered[:-1]) > 0)]
            at = np.flatnonzero(np.isin(spans[named, 0], shared) & (covered[RUN:] - covered[:-RUN] < RUN))
            ids.append(doc_id)
            for column, values in zip(columns, (runs[at].view(np.int64), spans[at, 0], spans[at + RUN - 1, 1])):
                column.append(values)
        yield _table(ids, columns, ["digest", "start", "end"])


def _with_first(passages: DataFrame, *digest: str) -> DataFrame:
    """Passages that occur more than once, each with its first occurrence.

    They are dealt by digest once, for finding the first ones and for joining them.
    """
    passages = passages.repartition(*digest)
    first = (passages.groupBy(*digest).agg(F.min(F.struct("doc_id", "start", "end")).alias("first"),
                                           F.count("*").alias("n")).where("n > 1").drop("n"))
    return passages.join(first, [*digest])


def _repeats(passages: DataFrame) -> DataFrame:
    """All occurrences but the first; one that overlaps the first counts from where that ends."""
    start = F.when(F.col("doc_id") == F.col("first.doc_id"), F.greatest("start", "first.end")).otherwise(F.col("start"))
    return (passages.where(F.struct("doc_id", "start", "end") != F.col("first"))
            .select("doc_id", start.alias("start"), "end", F.col("first.doc_id").alias("first_doc_id")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document with repeats: (doc_id, cut), cut a list of (start, end, first_doc_id).

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are ignored.  The first
    occurrence is that of the smallest doc_id, then position.  ``start`` and ``end`` are code points
    in the original text; the entries of a list may overlap.  Null and empty texts have no passages.
    """
    docs = docs.select("doc_id", "text")
    passages = docs.mapInArrow(_passages, "doc_id long, digest long, other long, start int, end int")
    found = stored_compact(_with_first(passages, "digest", "other").drop("digest", "other"))
    span = F.struct("start", "end", "first_doc_id")
    units = _repeats(found.where("end > 0")).select("doc_id", span.alias("cut"), F.lit(None).cast("int").alias("part"))
    parts = found.where("end = 0").select("doc_id", F.lit(None).cast(units.schema["cut"].dataType).alias("cut"),
                                          F.col("start").alias("part"))
    marks = stored_compact(units.unionByName(parts).groupBy("doc_id").agg(F.collect_list("cut").alias("cut"),
                                                                         F.collect_set("part").alias("parts")))
    runs = (docs.join(marks.where("size(parts) > 0"), "doc_id").select("doc_id", "text", "cut", "parts")
            .mapInArrow(_compared_runs, "doc_id long, digest long, start int, end int"))
    found = stored_compact(_repeats(_with_first(runs, "digest")))
    return (marks.select("doc_id", F.explode("cut").alias("cut"))
            .unionByName(found.select("doc_id", span.alias("cut")))
            .groupBy("doc_id").agg(F.collect_list("cut").alias("cut")))


def without(text: str, cut: list) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without the cut spans, and these spans sorted, disjoint and split at line ends.

    A line that is cut as a whole goes with its line break.
    """
    spans: list[list[int]] = []
    for start, end, first in sorted((c["start"], c["end"], c["first_doc_id"]) for c in cut):
        if spans and start <= spans[-1][1] and first == spans[-1][2]:
            spans[-1][1] = max(end, spans[-1][1])
        elif not spans or end > spans[-1][1]:
            spans.append([max(start, spans[-1][1]) if spans else start, end, first])
    kept, removed, at, k = [], [], 0, 0
    for line in text.split("\n"):
        stop, done, pieces, gone = at + len(line), at, [], False
        while k < len(spans) and spans[k][0] < stop:
            start, end = max(spans[k][0], at), min(spans[k][1], stop)
            if not text[at:start].strip():
                start = at
            if start < end:
                pieces.append(text[done:start])
                removed.append((start, end, spans[k][2]))
                done, gone = end, True
            if spans[k][1] > stop:
                break
            k += 1
        left = "".join(pieces) + text[done:stop]
        if left or not gone:
            kept.append(left)
        at = stop + 1
    return "\n".join(kept), removed


def _cut(text: pd.Series, cut: pd.Series) -> pd.DataFrame:
    done = [(t, []) if c is None else without(t, c) for t, c in zip(text, cut)]
    removed = [[{"start": s, "end": e, "first_doc_id": f} for s, e, f in r] for _, r in done]
    return pd.DataFrame({"text": [t for t, _ in done], "removed": removed})


def cut_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, text, removed), the text without its repeated passages.

    ``removed`` lists the cut parts of lines (start, end, first_doc_id) in the original text.  Texts
    without repeats, null ones included, stay as they are.
    """
    done = F.pandas_udf(_cut, f"text string, removed {_SPANS}")
    return (docs.select("doc_id", "text").join(repeated_passages(docs), "doc_id", "left")
            .select("doc_id", done("text", "cut").alias("done")).select("doc_id", "done.text", "done.removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table with repeated passages cut."""
    return cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
