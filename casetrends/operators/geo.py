"""The state area lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LookupConflict(ValueError):
    """One state has two different areas in the lookup."""


def trim_spaces(col):
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_lookup(geo: DataFrame, trim_keys: bool = True) -> DataFrame:
    """One row per trimmed state name with its area.

    Rows equal after trimming count once; empty names are dropped.
    """
    state = trim_spaces(F.col("state")) if trim_keys else F.col("state")
    return (geo.select(state.alias("state"), F.col("area"))
            .where(F.col("state").isNotNull() & (F.col("state") != ""))
            .dropDuplicates(["state", "area"]))


def conflicting_states(clean: DataFrame) -> DataFrame:
    """Trimmed states with more than one area (NULL counts as an area)."""
    return clean.groupBy("state").agg(F.count(F.lit(1)).alias("areas")).where("areas > 1")


def checked_lookup(geo: DataFrame, trim_keys: bool = True) -> DataFrame:
    """The clean lookup, failing when a state has two areas.

    Whether the lookup is broadcast is left to Spark, which knows its size at run time.
    """
    clean = clean_lookup(geo, trim_keys)
    per_state = clean.groupBy("state").agg(F.count(F.lit(1)).alias("areas"))
    if per_state.where("areas > 1").limit(1).count():
        bad = [r["state"] for r in conflicting_states(clean).collect()]
        raise LookupConflict(f"states with two areas in the lookup: {bad}")
    return clean


def attach_area(totals: DataFrame, geo: DataFrame) -> DataFrame:
    """Left-join the area by exact state name; no match gives NULL."""
    return totals.join(geo.select("state", "area"), "state", "left")
