"""Embedding near-dedup: links of cosine 0.9 or more between vectors, found cell by cell.

Spherical k-means, fitted on a bounded sample, assigns every vector to the cell of its nearest
centroid.  A vector is compared within its cell and with every other cell that can hold a partner:
the border between two cells is a plane through the origin, and a vector farther from it than the
longest link has no partner beyond.  No link is lost.  Cells are cut into blocks of bounded size;
each task multiplies two blocks and returns counts and a spanning forest, never the pairs.

Vectors without any cluster structure lie near all borders, so the search then compares most
blocks and its cost grows with the square of the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.common import connected_components, stored

COSINE = 0.9
BLOCK = 4096
TRAINING_ROWS = 10_000
MOST_CELLS = 1024


def fit_cells(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of spherical k-means."""
    rng = np.random.default_rng(3)
    centroids = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def _units(rows: pd.Series) -> np.ndarray:
    vectors = np.stack(rows.to_numpy()).astype(float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assigner(centroids: dict[int, np.ndarray]) -> Callable:
    longest = math.sqrt(2 - 2 * COSINE) + 1e-9

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["embedding"].map(len)):
                own = centroids.get(size)
                if own is None:  # no vector of this length was in the sample: one cell for all
                    own = np.eye(1, size)
                near = _units(group["embedding"]) @ own.T
                home = np.argmax(near, axis=1)
                gaps = np.sqrt(np.maximum(0, 2 - 2 * own @ own.T))[home]
                reach = near.max(axis=1, keepdims=True) - near <= longest * gaps + 1e-12
                yield pd.DataFrame({
                    "vec_id": group["vec_id"], "copies": group["copies"], "embedding": group["embedding"],
                    "cell": size * MOST_CELLS + home,
                    "visits": [size * MOST_CELLS + np.flatnonzero(r) for r in reach]})
    return assign


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links between two blocks, or within one: partners per vector and a spanning forest."""
    group = group.sort_values("vec_id", kind="stable")
    ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
    units, left = _units(group["embedding"]), ~group["right"].to_numpy(bool)
    within = group["within"].iloc[0]
    rows = np.arange(len(ids)) if within else np.flatnonzero(left)
    columns = rows if within else np.flatnonzero(~left)
    label, partners = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for at in range(0, len(rows), 512):
        part = rows[at:at + 512]
        linked = units[part] @ units[columns].T >= COSINE
        if within:
            linked[np.arange(len(part)), at + np.arange(len(part))] = False
        partners[part] += linked @ copies[columns]
        if not within:
            partners[columns] += copies[part] @ linked
        for i in np.flatnonzero(linked.any(axis=1)):
            met = np.unique(np.r_[label[part[i]], label[columns[linked[i]]]])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    some = partners > 0
    return pd.DataFrame({"vec_id": ids[some], "partners": partners[some], "lead": ids[label[some]]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vector: (vec_id, n_links, component_id, kept).

    ``vectors`` has ``vec_id`` (unique, not null) and ``embedding``; other columns are ignored.
    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, and
    neither do vectors of different lengths.  One vector per component, that with the smallest id,
    is kept.  An empty table gives an empty result.
    """
    usable = ("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
              "and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = stored(given.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(TRAINING_ROWS).select("embedding").toPandas()["embedding"]
    cells = min(MOST_CELLS, distinct.count() // BLOCK + 1)
    centroids = {size: fit_cells(_units(rows), cells) for size, rows in sample.groupby(sample.map(len))}
    placed = stored(distinct.mapInPandas(
        _assigner(centroids), "vec_id long, copies long, embedding array<double>, cell long, visits array<long>"))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = placed.join(sizes, "cell").withColumn(
        "block", F.expr("struct(cell, pmod(xxhash64(vec_id), parts) as part)"))
    targets = (placed.select("vec_id", "copies", "embedding", "block", F.explode("visits").alias("to"))
               .join(sizes.withColumnRenamed("cell", "to"), "to")
               .select("vec_id", "copies", "embedding", F.col("block").alias("a"),
                       F.explode(F.expr("transform(sequence(0L, parts - 1), p -> struct(to as cell, p as part))")).alias("b"))
               .where("a <= b").withColumn("within", F.expr("a = b")).withColumn("right", F.lit(False)))
    pairs = targets.where("a < b").select("a", "b").distinct()
    members = pairs.join(placed, pairs["b"] == placed["block"]).select(
        "vec_id", "copies", "embedding", "a", "b", F.lit(False).alias("within"), F.lit(True).alias("right"))
    found = stored(targets.unionByName(members).groupBy("a", "b")
                   .applyInPandas(_compare, "vec_id long, partners long, lead long"))
    groups = connected_components(found.select("vec_id", "lead"))
    partners = found.groupBy("vec_id").agg(F.sum("partners").alias("partners"))
    classes = (distinct.join(partners, "vec_id", "left").join(groups, F.col("vec_id") == groups["id"], "left")
               .select("embedding", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "vec_id").alias("component_id")))
    return (given.join(classes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
