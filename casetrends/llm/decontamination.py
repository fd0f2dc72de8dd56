"""Benchmark decontamination: find benchmark passages in training documents and remove them.

Texts become words: runs of digits, letters a-z (A-Z lower-cased) and characters outside ASCII.
A benchmark item is cut into its windows of 13 consecutive words; a shorter item is one window.
A document word inside any occurrence of a window is hit.  A document is contaminated when at
least one word in twenty is hit.

The windows are a broadcast hash set.  A document is not compared at every word: any occurrence
of a window contains a short gram that starts at a multiple of a fixed stride, so only those grams
are looked up, and the few that are found are verified window by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 13
HIT_SHARE = 20
BROADCAST_BYTES = 100_000_000
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PIECE = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The normalised words of a text; null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _GAP), "")


def _windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows (length, window, items) with the ids of the items that hold them."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    length = f"least(size(words), {WINDOW})"
    return (items.select("item_id", F.expr(length).alias("length"), F.explode(F.expr(
        f"transform(sequence(1, size(words) - {length} + 1), "
        f"s -> array_join(slice(words, s, {length}), ' '))")).alias("window"))
        .groupBy("length", "window").agg(F.collect_set("item_id").alias("items")))


def _lookup(df: DataFrame, size: int) -> DataFrame:
    """``df`` as a broadcast hash set while it is small; a larger one is joined by shuffling."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def window_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark window: rows (doc_id, start, length, items).

    ``start`` counts the document's words from 0.
    """
    windows = _windows(benchmark)
    ids = F.array_join(F.transform("items", lambda i: i.cast("string")), ",")
    sizes = {r["length"]: r["size"] for r in windows.groupBy("length").agg(
        F.sum(F.octet_length("window") + F.octet_length(ids)).alias("size")).collect()}
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    found = None
    for length, size in sorted(sizes.items()):
        gram = max(1, 2 * length // 5)
        stride = length - gram + 1
        own = windows.where(F.col("length") == length)
        grams = own.select(F.explode(F.expr(
            f"transform(sequence(1, {stride}), s -> array_join(slice(split(window, ' '), s, {gram}), ' '))"))
            .alias("gram")).distinct()
        first = f"greatest(0, at - {length - gram})"
        places = (texts.where(F.size("words") >= length).select("doc_id", F.explode(F.expr(f"""
            transform(sequence(0, size(words) - {gram}, {stride}), at -> struct(
                array_join(slice(words, at + 1, {gram}), ' ') as gram, {first} as first,
                slice(words, {first} + 1, at + {length} - {first}) as near))""")).alias("p"))
            .select("doc_id", "p.*"))
        near = places.join(_lookup(grams, size * stride), "gram", "left_semi")
        spans = near.where(F.size("near") >= length).select("doc_id", F.explode(F.expr(f"""
            transform(sequence(0, size(near) - {length}), s -> struct(
                first + s as start, array_join(slice(near, s + 1, {length}), ' ') as window))""")).alias("w"))
        hits = (spans.select("doc_id", "w.*").join(_lookup(own, size), "window")
                .select("doc_id", "start", "length", "items"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("length"),
                            F.array(F.lit(None).cast(benchmark.schema["item_id"].dataType)).alias("items")).where("false")
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: (doc_id, n_words, n_hit, items, spans, contaminated).

    ``docs`` has ``doc_id`` (unique, not null) and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  ``items`` lists the items found, ``spans`` the hit word
    ranges (start, length), which may overlap.  Null and wordless texts have no words and are
    clean; null and wordless items match nothing.  Either table may be empty.
    """
    per_doc = window_hits(docs, benchmark).groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))
    covered = F.expr("""aggregate(spans, struct(0 as n, 0 as upto),
        (s, x) -> struct(s.n + greatest(0, x.start + x.length - greatest(x.start, s.upto)) as n,
                         greatest(s.upto, x.start + x.length) as upto), s -> s.n)""")
    sizes = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce(covered, F.lit(0)).cast("long")
    return (sizes.join(per_doc, "doc_id", "left").withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit", "items", "spans",
                    ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))
                    .alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated documents."""
    bad = contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def cut_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every hit word cut from its text, together with the characters before it."""
    spans = contamination(docs, benchmark).where("n_hit > 0").select("doc_id", "spans")
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    kept = F.filter(F.regexp_extract_all("doc.text", F.lit(_PIECE), F.lit(0)), lambda _, i: ~F.exists(
        "spans", lambda s: (i >= s["start"]) & (i < s["start"] + s["length"])))
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, ""))
    return (rows.join(spans, F.col("doc.doc_id") == spans["doc_id"], "left")
            .select(F.col("doc").withField("text", text).alias("doc")).select("doc.*"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the ``benchmark`` table, with a digest of the item ids."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    ids = F.sort_array(F.transform(F.coalesce("items", F.array()), lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), "contaminated")
