"""Input layouts and values that once led to wrong results."""

import os
import time

from pyspark.sql import functions as F
from casetrends.operators.ranking import positions
from casetrends.streaming import jobs


def test_positions_agree_with_the_order_of_many_rows(spark):
    rows = spark.range(1_000_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"),
                                         F.repeat(F.col("id").cast("string"), 5).alias("extra"))
    found = positions(rows, ["g"], ["k"])
    ends = found.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("position").alias("d"),
                                  F.max("position").alias("last")).collect()
    assert all(r["n"] == r["d"] == r["last"] + 1 for r in ends)


def test_streams_read_a_topic_stored_as_a_folder(spark, sf001, scratch):
    topic = os.path.join(scratch, "topic")
    spark.read.parquet(f"{sf001}/feed_messages.parquet").repartition(3).write.parquet(f"{topic}/feed_messages.parquet")
    one = jobs.stream_national_totals(spark, sf001, warehouse=os.path.join(scratch, "one"))
    many = jobs.stream_national_totals(spark, sf001, warehouse=os.path.join(scratch, "many"), topic_dir=topic)
    assert one.count() > 0
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_upsert_follows_a_growing_archive(spark, sf001, scratch):
    data = os.path.join(scratch, "data")
    reports = spark.read.parquet(f"{sf001}/county_reports.parquet")
    spark.read.parquet(f"{sf001}/feed_messages.parquet").coalesce(1).write.parquet(f"{data}/feed_messages.parquet")
    reports.where(F.col("uid") % 5 > 0).write.parquet(f"{data}/county_reports.parquet")
    jobs.stream_county_upsert(spark, data, warehouse=os.path.join(scratch, "grown"))
    reports.where(F.col("uid") % 5 == 0).write.mode("append").parquet(f"{data}/county_reports.parquet")
    grown = jobs.stream_county_upsert(spark, data, warehouse=os.path.join(scratch, "grown"))
    fresh = jobs.stream_county_upsert(spark, data, warehouse=os.path.join(scratch, "fresh"))
    assert grown.count() == fresh.count() and grown.exceptAll(fresh).count() == 0
