"""Similarity join of documents on word shingles: exact Jaccard, searched by T-occurrence.

A document is the set of its distinct five-word shingles.  Two documents link when their sets
have a Jaccard similarity of 0.75 or more.  The join runs in four steps:

1. Every document becomes one row: set size, digest of the set, and the 48 smallest shingle
   hashes.  Documents with equal digests have equal sets; one of them stands for all.
2. Linked sets share most of their smallest hashes.  A pair at 0.75 shares fewer than 12 of the
   48 smallest of its union with a probability under 1e-12, the same order of certainty as the
   64-bit hashes themselves.  Documents that share fewer than they need with the whole corpus
   drop out; the others meet over their rarest shared hashes only, which keeps passages that
   thousands of documents quote out of the candidate groups.
3. Groups of candidates, cut into blocks of bounded size, are searched on the full sets with
   DivideSkip: short inverted lists are merged, long ones are probed by binary search, and every
   survivor's Jaccard similarity is computed exactly.  A group larger than a block is first
   compared with one of its parts only, which connects most of a group of copies.
4. The links found are joined into components.  Documents of a large group outside its largest
   component are then compared with the whole group; pairs inside that component need no look.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.common import connected_components, map_documents, stored

SHINGLE = 5
SKETCH = 48
SKETCH_SHARED = 12
BLOCK_SHINGLES = 1_000_000
PERCENT = 75


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles; empty without words.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer than five words
    is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(h))
    mixed = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ h[k:len(h) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            s = shingle_set(text)
            digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
            rows.append((len(s), digest, s[:SKETCH].view(np.int64)))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [r[0] for r in rows],
                            "digest": [r[1] for r in rows], "sketch": [r[2] for r in rows]})


def linked_pairs(sets: list[np.ndarray], first: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect every group of sets with Jaccard similarity of 0.75 or more.

    Returns a spanning forest of the link graph as index pairs.  With ``first``, a boolean per
    set, only pairs of one set where it is true and one where it is false are compared.

    DivideSkip: a set of n shingles needs ``t = ceil(0.75 n)`` common ones with any partner.  Its
    ``k`` longest inverted lists are set aside, the rest merged; only sets met ``t - k`` times
    are looked up in the long lists.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(tokens, kind="stable")
    ranked = tokens[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.r_[starts, len(ranked)])
    postings = owner[order]
    list_of = np.empty(len(tokens), np.int64)
    list_of[order] = np.cumsum(new) - 1
    keys = (np.cumsum(new) - 1) * count + postings  # ascending: by list, then by set
    bounds = np.r_[0, np.cumsum(sizes)]
    parent = list(range(count))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for q in range(count):
        if first is not None and not first[q]:
            continue
        need = -(-PERCENT * int(sizes[q]) // 100)
        lists = list_of[bounds[q]:bounds[q + 1]]
        lists = lists[lengths[lists] > 1]
        if len(lists) < need:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        longest = int(lengths[lists[-1]])
        aside = min(need - 1, int(need / (0.0085 * math.log2(longest) + 1)))
        short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
        spans = lengths[short]
        at = np.repeat(starts[short] - np.r_[0, np.cumsum(spans)[:-1]], spans) + np.arange(spans.sum())
        met = np.bincount(postings[at], minlength=count)
        near = np.flatnonzero(met >= need - aside)
        near = near[(100 * sizes[near] >= PERCENT * sizes[q]) & (PERCENT * sizes[near] <= 100 * sizes[q])]
        near = near[near > q] if first is None else near[~first[near]]
        mine = root(q)
        near = np.array([x for x in near.tolist() if root(x) != mine], np.int64)
        if not len(near):
            continue
        common = met[near]
        if len(long):
            for k in range(0, len(near), 4096):
                part = near[k:k + 4096]
                wanted = long[:, None] * count + part[None, :]
                found = np.searchsorted(keys, wanted)
                common[k:k + 4096] += (keys[np.minimum(found, len(keys) - 1)] == wanted).sum(axis=0)
        for x, both in zip(near.tolist(), common.tolist()):
            if 100 * both >= PERCENT * (int(sizes[q]) + int(sizes[x]) - both):
                links.append((q, x))
                parent[root(x)] = root(q)
    return links


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Links among the documents of one block, or between the two blocks of a pair."""
    ids = group["doc_id"].to_numpy()
    sets = [shingle_set(t) for t in group["text"]]
    first = group["first"].to_numpy(bool) if group["cross"].iloc[0] else None
    links = linked_pairs(sets, first)
    return pd.DataFrame({"a": ids[[x for x, _ in links]], "b": ids[[y for _, y in links]]},
                        dtype="int64")


def candidate_groups(sketches: DataFrame) -> DataFrame:
    """Groups outside which no document has a partner: rows (doc_id, n_shingles, group_id).

    ``sketches`` has one row (doc_id, n_shingles, sketch) per distinct set.
    """
    need = F.least(F.lit(SKETCH_SHARED), F.ceil(F.col("n_shingles") * PERCENT / 100)).cast("int")
    hashes = sketches.select("doc_id", "n_shingles", need.alias("need"),
                             F.explode("sketch").alias("hash"))
    shared = (hashes.groupBy("hash").agg(F.count("*").alias("docs"), F.min("doc_id").alias("lead"))
              .where("docs > 1"))
    rarest = F.sort_array(F.collect_list(F.struct("docs", "hash", "lead")))
    met = stored(hashes.join(shared, "hash").groupBy("doc_id", "n_shingles", "need")
                 .agg(rarest.alias("met")).where(F.size("met") >= F.col("need"))
                 .select("doc_id", "n_shingles",
                         F.expr("array_distinct(transform(slice(met, 1, size(met) - need + 1), "
                                "m -> m.lead))").alias("leads")))
    groups = connected_components(met.select("doc_id", F.explode("leads").alias("lead")))
    return met.join(groups, met["doc_id"] == groups["id"]).select(
        met["doc_id"], "n_shingles", F.col("component_id").alias("group_id"))


def _parts(weight: str) -> Column:
    return F.ceil(F.col(weight) / BLOCK_SHINGLES).cast("int")


def _placed(candidates: DataFrame) -> DataFrame:
    """Candidates with the number of parts of their group and their own: (doc_id, n_shingles, group_id, parts, part)."""
    sizes = (candidates.groupBy("group_id").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("members"))
             .where("members > 1").select("group_id", _parts("weight").alias("parts")))
    return candidates.join(sizes, "group_id").select(
        "doc_id", "n_shingles", "group_id", "parts", F.expr("cast(pmod(xxhash64(doc_id), parts) as int)").alias("part"))


def _first_blocks(placed: DataFrame) -> DataFrame:
    """Blocks of the first search: rows (member, block, cross, first).

    Small groups share blocks of about ``BLOCK_SHINGLES``.  Every part of a larger group meets the
    group's part 0.
    """
    total = placed.where("parts = 1").agg(F.sum("n_shingles")).first()[0] or 0
    return placed.select(F.col("doc_id").alias("member"), F.explode(F.expr(f"""
        if(parts = 1,
           array(struct(concat('s', pmod(xxhash64(group_id), {total // BLOCK_SHINGLES + 1})) as block,
                        false as cross, true as first)),
           transform(if(part = 0, sequence(0, parts - 1), array(part)), other -> struct(
               concat_ws('-', group_id, other) as block, other > 0 as cross, part = 0 as first)))""")).alias("b")
    ).select("member", "b.*")


def _left_over(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """Large groups with documents outside their largest component: (doc_id, group_id, rest, part, rests, mains).

    ``rest`` marks those documents.  They and the others are cut into ``rests`` and ``mains`` parts.
    """
    large = placed.where("parts > 1").join(classes, placed["doc_id"] == classes["id"], "left").select(
        "doc_id", "n_shingles", "group_id", F.coalesce("component_id", "doc_id").alias("class"))
    counts = large.groupBy("group_id", "class").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"))
    groups = (counts.groupBy("group_id").agg(F.max(F.struct("n", "class", "weight")).alias("main"),
                                             F.sum("weight").alias("weight"))
              .withColumn("others", F.col("weight") - F.col("main.weight")).where("others > 0")
              .select("group_id", F.col("main.class").alias("main"), _parts("others").alias("rests"),
                      _parts("main.weight").alias("mains")))
    rest = F.col("class") != F.col("main")
    return large.join(groups, "group_id").select(
        "doc_id", "group_id", rest.alias("rest"), "rests", "mains",
        F.expr("cast(pmod(xxhash64(doc_id), if(class <> main, rests, mains)) as int)").alias("part"))


def _second_blocks(left: DataFrame) -> DataFrame:
    """Blocks in which left-over documents meet each other and the rest of their group."""
    return left.select(F.col("doc_id").alias("member"), F.explode(F.expr("""
        if(rest,
           concat(transform(sequence(0, rests - 1), other -> struct(
                      concat_ws('-', group_id, 'r', least(part, other), greatest(part, other)) as block,
                      part <> other as cross, part <= other as first)),
                  transform(sequence(0, mains - 1), other -> struct(
                      concat_ws('-', group_id, 'm', part, other) as block, true as cross, true as first))),
           transform(sequence(0, rests - 1), other -> struct(
               concat_ws('-', group_id, 'm', other, part) as block, true as cross, false as first)))""")).alias("b")
    ).select("member", "b.*")


def _links(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Links (a, b) that connect what is linked within the blocks."""
    return (docs.join(blocks, docs["doc_id"] == blocks["member"])
            .select("doc_id", "text", "block", "cross", "first")
            .groupBy("block").applyInPandas(_search, "a long, b long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id).

    ``docs`` has ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    ``component_id`` is the smallest doc_id reachable over links.  Null and blank texts have no
    shingles and keep their own id, as does every document without a partner.  An empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(map_documents(docs, _sketches, "n_shingles long, digest binary, sketch array<long>"))
    distinct = (sketches.where("digest is not null").groupBy("digest")
                .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                     F.first("sketch").alias("sketch")))
    placed = stored(_placed(candidate_groups(distinct)))
    classes = connected_components(_links(docs, _first_blocks(placed)))
    left = stored(_left_over(placed, classes))
    if not left.isEmpty():
        classes = connected_components(classes.unionByName(
            _links(docs, _second_blocks(left)).toDF("id", "component_id")))
    stands = (sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("stand")))
    return (sketches.select("doc_id", "n_shingles", "digest").join(stands, "digest", "left")
            .join(classes, F.col("stand") == classes["id"], "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "stand", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
