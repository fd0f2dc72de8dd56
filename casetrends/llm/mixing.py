"""Mixing sources to target weights in fixed-length blocks.

Every source's documents form one long stream of words, cut into blocks.  The mix has as many
slots as its target weights ask for; each slot is dealt to an output shard at random, which makes
the counts of sources per shard multinomial draws while every source's total stays exact.  A
pseudorandom permutation of the source's block numbers says which block fills a slot, so a source
is used up evenly before any of its blocks repeats.

All random choices are hashes of stable keys: reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetrends.llm.common import stored

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
TASK_SLOTS = 50_000
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SEED = 17
_SPACE = r"\x20\x09-\x0D"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Targets per source: (source_no, source, source_size, docs, target).

    ``sizes`` has (source, size).  Sources in code point order, null last, take the weights in
    turn and share the total size by them.  A target stops at ``MOST_REPEATS`` times its source's
    size and the others share the excess by weight: every target is the smaller of that cap and
    ``level * weight``, with the level found from running sums over the sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
               .withColumn("source_no", F.row_number().over(order) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("source_no") % len(weights) + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * MOST_REPEATS))
    full, used = F.coalesce(F.sum("cap").over(before), F.lit(0)), F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - used)
    sources = sources.withColumn("level", level)
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level")))
    return (sources.withColumn("fit", fits.over(everything)["level"])
            .select("source_no", "source", "source_size", "docs",
                    F.least(F.col("cap").cast("double"), F.col("fit") * F.col("weight")).alias("target")))


def _offsets(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds each document's first word position in its source's stream.

    A running sum in two levels, over about the square root of the source's documents each, so
    that no source is summed up in one task.
    """
    rows = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
            .select("doc_id", "size", "source_no", "docs")
            .withColumn("part", F.expr("pmod(xxhash64(doc_id), cast(ceil(sqrt(docs)) as long))")))
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    within = (Window.partitionBy("source_no", "part").orderBy("doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("upto", F.sum("size").over(within)).join(parts, ["source_no", "part"])
            .select("doc_id", "source_no", "size", (F.col("base") + F.col("upto") - F.col("size")).alias("start")))


def block_slots(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: (source_no, slot, shard, block)."""
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.least(blocks * MOST_REPEATS, F.round(F.col("target") * blocks / F.col("source_size")).cast("long"))
    plan = (sources.where("source_size > 0").select("source_no", blocks.alias("blocks"), slots.alias("slots"))
            .withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS))
            .where("slots > 0"))
    # Two steps of explode keep the number of slots made from one row small.
    chunks = plan.select("*", F.explode(F.expr("sequence(0L, (slots - 1) div 10000)")).alias("chunk"))
    # The chunks are few small rows that grow a thousandfold, so their number of tasks is stated.
    tasks = (plan.agg(F.sum("slots")).first()[0] or 0) // TASK_SLOTS + 1
    rows = (chunks.repartition(int(tasks), "source_no", "chunk")
            .select("*", F.explode(F.expr(
                "sequence(chunk * 10000, least(slots, (chunk + 1) * 10000) - 1)")).alias("slot")))
    # Swap-or-not shuffle: in each round a number and its mirror image either both move or both stay.
    mirror = f"pmod(pmod(xxhash64({SEED}, source_no, slot div blocks, r), blocks) - x, blocks)"
    block = F.expr(f"""aggregate(sequence(1, 24), slot % blocks, (x, r) -> if(
        xxhash64(r, source_no, slot div blocks, greatest(x, {mirror})) % 2 = 0, {mirror}, x))""")
    shard = F.expr(f"pmod(xxhash64(source_no, slot, {SEED}), shards)")
    return rows.select("source_no", "slot", shard.alias("shard"), block.alias("block"))


def _mix(docs: DataFrame, block_words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes per document, sources with targets, and the pieces of documents that the mix takes."""
    count = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), f"[{_SPACE}]+"), "")).cast("long")
    sizes = stored(docs.where("doc_id is not null").select("doc_id", "source", count.alias("size")).distinct())
    sources = stored(source_targets(sizes))
    pieces = (_offsets(sizes, sources).where("size > 0")
              .select("doc_id", "source_no", "start", "size", F.explode(F.expr(
                  f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
              .withColumn("first", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")))
              .withColumn("words", F.least("size", (F.col("block") + 1) * block_words - F.col("start")) - F.col("first"))
              .withColumn("place", F.col("start") + F.col("first") - F.col("block") * block_words))
    # Slots are made from a few rows, so Spark takes them for small; the hint keeps them from being broadcast.
    taken = pieces.join(block_slots(sources, block_words).hint("merge"), ["source_no", "block"]).select(
        "shard", "source_no", "slot", "place", "doc_id", "first", "words")
    return sizes, sources, taken


def mixed_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as training blocks: (shard, source, slot, doc_ids, n_words, text).

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.  Repeated rows count
    as one document, and rows without an id are left out.  A block holds ``block_words`` words of one source, the last of a source fewer; documents are
    joined by a newline, and white space inside them is kept.  Null and blank texts add nothing,
    and null is a source of its own.  An empty table gives no blocks.
    """
    _, sources, taken = _mix(docs, block_words)
    wanted = (taken.groupBy("doc_id").agg(F.collect_list(
        F.struct("shard", "source_no", "slot", "place", "first", "words")).alias("pieces")))
    tokens = F.regexp_extract_all("text", F.lit(f"[{_SPACE}]*[^{_SPACE}]+"), F.lit(0))
    pieces = (docs.select("doc_id", tokens.alias("tokens")).join(wanted, "doc_id")
              .select("doc_id", F.explode(F.expr(
                  "transform(pieces, p -> struct(p.shard, p.source_no, p.slot, p.place, p.words, "
                  "array_join(slice(tokens, cast(p.first + 1 as int), cast(p.words as int)), '') as text))"))
                  .alias("p")).select("doc_id", "p.*"))
    blocks = (pieces.groupBy("shard", "source_no", "slot")
              .agg(F.sort_array(F.collect_set(F.struct("place", "doc_id", "text", "words"))).alias("parts")))
    names = sources.select("source_no", "source")
    return blocks.join(names, "source_no").select(
        "shard", "source", "slot", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.words", F.lit(0).cast("long"), lambda n, w: n + w).alias("n_words"),
        F.array_join("parts.text", "\n").alias("text"))


def taken_words(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: (doc_id, size, source_size, target, taken), all in words.

    ``taken`` counts repeats.  Repeated rows give one row, rows without an id none.  Documents that the mix leaves out have 0.
    """
    sizes, sources, taken = _mix(docs, block_words)
    used = taken.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"]))
            .select("doc_id", "size", "source_size", "target").join(used, "doc_id", "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix of the whole ``documents`` table takes."""
    return taken_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
