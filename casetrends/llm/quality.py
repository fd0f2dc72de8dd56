"""Quality classifier: a factorisation machine over hashed words and text structure.

Features are the hashes of a text's distinct words and binned statistics of its structure:
shares of character classes, length, word length, repeated words and lines.  The machine weighs
every feature and, through low-rank factors, every pair of features.  The sum over all pairs is
scored in linear time: half of the squared sum minus the sum of squares, per factor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.common import map_documents

WORD_SLOTS = 1 << 14
BINS = 24
FACTORS = 8
TRAINING_ROWS = 10_000
EPOCHS = 8
KEEP_SCORE = 0.3

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b" \t", b".", b",", b"!?", b"|",
            b"%#&$*", b"<>{}[]()=/\\", b"\"'`:;-_+@^~", bytes(range(128, 256))]
_STATISTICS = len(_CLASSES) + 5
SLOTS = WORD_SLOTS + _STATISTICS * BINS


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots and values of a text; null counts as empty."""
    data = (text or "").encode()
    size = len(data) + 1
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.lower().split(), data.split(b"\n")
    distinct = set(words)
    shares = [counts[np.frombuffer(c, np.uint8)].sum() / size for c in _CLASSES]
    shares += [len(distinct) / (len(words) + 1), len(set(lines)) / len(lines)]
    bins = [min(BINS - 1, int(-2 * math.log2(s + 2 ** -12))) if s < 1 else 0 for s in shares]
    bins += [min(BINS - 1, int(2 * math.log10(size))),
             min(BINS - 1, size // (len(words) + 1)),
             min(BINS - 1, int(2 * math.log2(1 + max(map(len, words), default=0))))]
    structure = WORD_SLOTS + np.arange(_STATISTICS) * BINS + np.array(bins)
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w) % WORD_SLOTS for w in distinct), np.int64, len(distinct))
    values = np.r_[np.full(_STATISTICS, 0.5), np.full(len(distinct), 1 / math.sqrt(len(distinct) + 1))]
    return np.r_[structure, hashed], values.astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, weights and factors; scores are probabilities of label 1."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, slots: np.ndarray, values: np.ndarray, starts: np.ndarray):
        """Scores before the logistic function, and the factor sums, of rows laid end to end."""
        scaled = self.factors[slots] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat((scaled ** 2).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[slots] * values, starts)
        return self.bias + linear + ((sums ** 2).sum(axis=1) - squares) / 2, sums

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        if not rows:
            return np.empty(0)
        raw, _ = self.raw(*_laid_out(rows))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _laid_out(rows: list[tuple[np.ndarray, np.ndarray]]):
    sizes = [len(s) for s, _ in rows]
    return (np.concatenate([s for s, _ in rows]), np.concatenate([v for _, v in rows]),
            np.r_[0, np.cumsum(sizes)[:-1]].astype(np.int64))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
    """Train on log loss with AdaGrad.  Labels of one kind only, or none, give a constant score."""
    rng = np.random.default_rng(7)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorisationMachine(math.log(share / (1 - share)), np.zeros(SLOTS, np.float32),
                                 np.zeros((SLOTS, FACTORS), np.float32))
    if not len(labels) or labels.min() == labels.max():
        return model
    model.factors = rng.normal(0, 0.05, (SLOTS, FACTORS)).astype(np.float32)
    seen_w, seen_v, seen_b = np.full(SLOTS, 1e-6), np.full((SLOTS, FACTORS), 1e-6), 1e-6
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 64):
            batch = order[at:at + 64]
            slots, values, starts = _laid_out([rows[i] for i in batch])
            raw, sums = model.raw(slots, values, starts)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]
            row = np.repeat(np.arange(len(batch)), np.diff(np.r_[starts, len(slots)]))
            pull = (error[row] * values / len(batch))[:, None]
            each = pull * (sums[row] - model.factors[slots] * values[:, None])
            used, place = np.unique(slots, return_inverse=True)
            grad_w = np.bincount(place, pull[:, 0], len(used)) + 1e-5 * model.weights[used]
            grad_v = np.stack([np.bincount(place, each[:, f], len(used)) for f in range(FACTORS)], 1)
            grad_v += 1e-5 * model.factors[used]
            seen_w[used] += grad_w ** 2
            seen_v[used] += grad_v ** 2
            seen_b += error.mean() ** 2
            model.weights[used] -= 0.2 * grad_w / np.sqrt(seen_w[used])
            model.factors[used] -= 0.05 * grad_v / np.sqrt(seen_v[used])
            model.bias -= 0.1 * error.mean() / math.sqrt(seen_b)
    return model


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [features(t) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                            "slots": [s.astype(np.int32) for s, _ in rows], "values": [v for _, v in rows]})


def _fitted(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("doc_id", kind="stable")
    model = fit(list(zip(rows["slots"], rows["values"])), rows["label"].to_numpy(float))
    return pd.DataFrame({"bias": [model.bias], "weights": [model.weights.tobytes()],
                         "factors": [model.factors.tobytes()]})


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit the classifier on ``labels`` (doc_id, label 0 or 1) of ``docs`` (doc_id, text).

    At most ``most`` labelled documents are used, chosen by a hash of their ids; null labels and
    labels without a document are left out.  One task fits the model on that bounded sample, so
    the driver receives only the weights.
    """
    known = labels.select("doc_id", "label").where("label is not null")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    row = (docs.select("doc_id", "text").join(chosen, "doc_id")
           .mapInPandas(_extract, "doc_id long, label int, slots array<int>, values array<float>")
           .withColumn("one", F.lit(True)).groupBy("one").applyInPandas(_fitted, "bias double, weights binary, factors binary").first())
    if row is None:
        return fit([], np.empty(0))
    return FactorisationMachine(row["bias"], np.frombuffer(row["weights"], np.float32),
                                np.frombuffer(row["factors"], np.float32).reshape(SLOTS, FACTORS))


def _scorer(model: FactorisationMachine) -> Callable:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [model.scores([features(t) for t in batch["text"].iloc[k:k + 256]])
                     for k in range(0, len(batch), 256)]
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": np.concatenate([np.empty(0), *parts])})
    return score


def quality_scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """One row per document: (doc_id, score), the probability of good quality.

    Only the text is looked at.  Null texts score as empty ones; an empty table gives no rows.
    """
    return map_documents(docs.select("doc_id", "text"), _scorer(model), "score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """``docs`` without the documents that score under ``least``."""
    rejected = quality_scores(docs, train(docs, labels)).where(F.col("score") < least).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality labels of the documents outside the held-out fifth."""
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def held_out():
    """Whether a document belongs to the fifth that is kept for measuring the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the ``labels`` outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs, training_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
