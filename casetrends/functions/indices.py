"""The per-1,000 indices and their export form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INDEX_SCALE = 1000


def per_thousand(count: Column, divisor: Column, scale: int = INDEX_SCALE) -> Column:
    """count * scale / divisor as a double; NULL when the divisor is 0 or NULL."""
    return F.when(divisor != 0, count.cast("double") * F.lit(scale) / divisor.cast("double"))


def finite_or_null(x: Column) -> Column:
    """NaN and infinities become NULL, as a JSON export stores them."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def round_half_away(x: Column, digits: int = 10) -> Column:
    """Round half away from zero through a decimal, exact for the printed digits."""
    return F.round(x.cast("decimal(38,18)"), digits).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
