"""Outages of the feed: runs of requests without data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.dates import MICROS_PER_HOUR, utc_hour


def _with_data_around(attempts: DataFrame) -> DataFrame:
    """Adds the last request with data before each request and the first after it.

    Both are looked up within the hour, and from the other hours where it has none.  Only the hours,
    whose number the calendar bounds, are put in order in one task.
    """
    data = F.when(F.col("got_data"), F.struct("attempted_at", "attempt_id"))
    attempts = attempts.withColumn("data", data).withColumn("hour", utc_hour(F.col("attempted_at")))
    within, across = Window.partitionBy("hour").orderBy("attempted_at", "attempt_id"), Window.orderBy("hour")
    past, coming = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    hours = attempts.groupBy("hour").agg(F.min("data").alias("first"), F.max("data").alias("last")).select(
        "hour", F.max("last").over(across.rowsBetween(*past)).alias("earlier"),
        F.min("first").over(across.rowsBetween(*coming)).alias("later"))
    near = attempts.withColumn("before", F.max("data").over(within.rowsBetween(*past))).withColumn(
        "after", F.min("data").over(within.rowsBetween(*coming)))
    return near.join(hours, "hour").withColumn("before", F.coalesce("before", "earlier")).withColumn(
        "after", F.coalesce("after", "later"))


def feed_outages(attempts: DataFrame, gap_hours: int = 2, least_hours: int = 1) -> DataFrame:
    """One row per run of requests without data that lasts ``least_hours`` or more.

    A request with data ends a run, whatever its page, and so does a pause of more than ``gap_hours``.
    Requests are summed by minute first: no pause that ends a run fits into one.
    """
    got_data = F.coalesce((F.col("http_status") == 200) & (F.col("n_records") > 0), F.lit(False))
    failed = _with_data_around(attempts.withColumn("got_data", got_data)).where("not got_data")
    empty = (F.col("http_status") == 200) & (F.col("n_records") == 0)
    pages = failed.groupBy(
        F.coalesce("before.attempt_id", F.lit(-1)).alias("since"), F.date_trunc("minute", "attempted_at").alias("minute"),
        "req_date", "page_no").agg(
        F.min("attempted_at").alias("first"), F.max("attempted_at").alias("last"), F.count("*").alias("requests"),
        F.count_if(empty).alias("empties"), F.min("after.attempted_at").alias("recovered_at")).checkpoint()
    minutes = pages.groupBy("since", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("since").orderBy("minute")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    runs = minutes.withColumn("starts", (pause > gap_hours * MICROS_PER_HOUR).cast("int")).select(
        "since", "minute", F.coalesce(F.sum("starts").over(order), F.lit(0)).alias("run"))
    found = pages.join(runs, ["since", "minute"]).groupBy("since", "run").agg(
        F.min("first").alias("started_at"), F.max("last").alias("last_failed_at"), F.min("recovered_at").alias("recovered_at"),
        F.sum("requests").alias("requests"), F.count_distinct(F.struct("req_date", "page_no")).alias("pages"),
        F.sum("empties").alias("empties"))
    long_enough = F.unix_micros("last_failed_at") - F.unix_micros("started_at") >= least_hours * MICROS_PER_HOUR
    return found.where(long_enough).drop("since", "run")
