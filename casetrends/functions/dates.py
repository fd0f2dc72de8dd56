"""Date and time expressions.

All arithmetic is in UTC and independent of the session time zone: instants
are compared as microseconds since the epoch and dates as days since it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def report_date_of(text: Column) -> Column:
    """The report date of a record: its first ten characters as YYYY-MM-DD.

    The feed spells dates three ways (plain, with ``T00:00:00Z`` and with
    milliseconds); only the leading day matters.  Anything else gives NULL.
    """
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def report_text_between(text: Column, first=None, last=None) -> Column:
    """A filter on raw date text that keeps every row whose report date is in [first, last].

    Valid text starts with the ISO day, so a day range is a string range:
    ``text >= first`` and ``text < last + 1 day``.  Parquet can push this
    into the scan; the exact report-date test still runs afterwards.
    """
    cond = text.isNotNull()
    if first is not None:
        cond = cond & (text >= F.lit(as_date(first).isoformat()))
    if last is not None:
        cond = cond & (text < F.lit((as_date(last) + dt.timedelta(days=1)).isoformat()))
    return cond


def hours_after_day_end(ts: Column, day: Column) -> Column:
    """Hours from UTC midnight ending ``day`` to the instant ``ts``, as a double."""
    day_end = (F.unix_date(day).cast("bigint") + 1) * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(ts) - day_end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday of the Monday-to-Sunday week holding ``day``."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)).cast("int"))


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_spine(spark: SparkSession, today, days: int, name: str = "date") -> DataFrame:
    """The ``days`` calendar days before ``today``: today-days to today-1."""
    end = as_date(today)
    return spark.range(1).select(
        F.explode(F.sequence(F.date_sub(F.lit(end), days), F.date_sub(F.lit(end), 1)))
        .alias(name))
