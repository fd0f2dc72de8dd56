"""Chat formatting: conversations as one training text each, with the spans that carry loss.

A turn reads ``### role: text</turn>`` and a line break.  Adjacent turns of one role share a
header, with ``<part>`` between their texts.  Control strings inside roles and texts are escaped
with a backslash, so the turns can be read back exactly.  Everything is Spark expressions: marks and
positions come from a window over each conversation's turns, and arrays put its text together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, END, PART, ROLE_END = "### ", "</turn>\n", "<part>", ": "
# What each control string becomes inside a role or text, after backslashes are doubled.
ESCAPES = [("###", "\\h"), ("</turn>", "\\e"), (PART, "\\p"), (ROLE_END, "\\c")]


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``.  Cutting at doubled backslashes first leaves only whole codes."""
    def decoded(part: Column) -> Column:
        for plain, code in ESCAPES:
            part = F.replace(part, F.lit(code), F.lit(plain))
        return part
    return F.array_join(F.transform(F.split(text, r"\\\\"), decoded), "\\")


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: (conv_id, text, loss), ``loss`` a list of (start, length).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    are ordered by turn (null first), then role and text; repeated rows are separate turns.  Null
    roles and texts count as empty.  Positions are code points from 0 and cover the texts of
    ``learned_role`` only, neither headers nor marks.  An empty table gives no rows.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("at", F.row_number().over(order)).withColumn("before", F.lag("role").over(order))
    head = F.concat(F.lit(HEAD), escaped(F.col("role")), F.lit(ROLE_END))
    mark = (F.when(F.col("before").isNull(), head).when(F.col("before") == F.col("role"), PART)
            .otherwise(F.concat(F.lit(END), head)))
    rows = rows.select("conv_id", "at", mark.alias("mark"), escaped(F.col("text")).alias("text"),
                       (F.col("role") == learned_role).alias("learned"))
    length = F.length("text")
    so_far = F.sum(F.length("mark") + length).over(Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    span = F.struct((so_far - length).cast("int").alias("start"), length.alias("length"))
    pieces = rows.select("conv_id", F.struct("at", F.concat("mark", "text").alias("piece"), F.when(F.col("learned"), span).alias("span")).alias("p"))
    chats = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("p")).alias("p"))
    return chats.select("conv_id", F.concat(F.array_join("p.piece", ""), F.lit(END)).alias("text"),
                        F.filter("p.span", lambda s: s.isNotNull()).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: a list of (role, text)."""
    blocks = F.split(F.substr(text, F.lit(1), F.length(text) - len(END)), END)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, ROLE_END, 1)
        texts = F.split(F.substr(block, F.length(role) + len(ROLE_END) + 1), PART)
        name = unescaped(F.substr(role, F.lit(len(HEAD) + 1)))
        return F.transform(texts, lambda t: F.struct(name.alias("role"), unescaped(t).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def learned_text(text: Column, loss: Column) -> Column:
    """The texts under the loss spans, unescaped and joined.

    Cut from a form with four bytes a character, where every position is found at once.
    """
    def spans(wide: Column) -> Column:
        return F.array_join(F.transform(loss, lambda s: unescaped(F.decode(
            F.substring(wide, s["start"] * 4 + 1, s["length"] * 4), "UTF-32"))), "")
    return F.transform(F.array(F.encode(text, "UTF-32")), spans)[0]


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: sizes and digests of turns and learned text."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_chats(turns).withColumn("turns", read_turns(F.col("text")))
            .withColumn("learned", learned_text(F.col("text"), F.col("loss")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(spoken, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars")))
