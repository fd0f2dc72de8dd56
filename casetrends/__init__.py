"""casetrends: daily regional case reports on Spark.

County records land from a paged feed (files or a message stream), roll up
into a date-partitioned state history, and feed trailing 14-report totals
with per-population and per-area indices.  Every job is a function from
DataFrames to DataFrames, so the same code serves batch, backfill and
streaming runs.
"""

__version__ = "0.1.0"
