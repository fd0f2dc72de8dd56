"""Steps shared by the corpus operators: stored intermediate tables and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.session import ensure_checkpoint_dir, shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there afterwards.

    Later stages then survive lost executors without repeating the work that led to ``df``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored_compact(df: DataFrame) -> DataFrame:
    """Like ``stored``, as a compressed table: for many narrow rows, which a checkpoint keeps at full width."""
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_documents(docs: DataFrame, function: Callable, columns: str) -> DataFrame:
    """``docs.mapInPandas`` with ``doc_id`` and ``columns`` as its result; ids stay exact.

    The ids travel as text, since pandas turns whole numbers beside a null into floats.
    """
    rows = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    return (rows.mapInPandas(function, f"doc_id string, {columns}")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge: rows (id, component_id).

    ``edges`` holds two integer columns in any direction, repeats and loops allowed.  Alternates
    the large-star and small-star steps until nothing changes; each step is a minimum per node
    plus a join, so a node with very many edges is combined before it is shuffled.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u > v").distinct())
    mark = _mark(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = (both.where("v > u").join(low, "u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u > v").distinct())
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return members.unionByName(roots)


def _mark(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal marks mean equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
