"""The feed as a Spark data source: one input partition per report day (and page).

A feed serves one report day per request, in pages, as a JSON array of
county records.  This source turns a date range into input partitions, so
days are fetched in parallel by executors instead of one after another.  Records
may carry another day than the one requested, so filters on ``report_date`` do
not limit the requests; ``start`` and ``end`` do.

Options:

* ``url`` (required): template with ``{date}`` (YYYY-MM-DD) and ``{page}``,
  for example ``file:///landing/feed/{date}/page-{page}.json``.
* ``start``, ``end``: inclusive day range to request.
* ``pages``: pages per day when known; each (day, page) becomes its own
  partition.  Without it a partition reads pages 0, 1, ... until one is
  missing or an empty array; a template without ``{page}`` is requested once.
  A day without records answers with an empty array: a missing first page, like
  any other failed request, fails the job.

Records are typed with the message codec's rules; records whose own date is
not readable keep a NULL ``report_date`` and list ``date`` in ``bad_fields``.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from casetrends import schemas

SOURCE_NAME = "casetrends_feed"
RECORD_FIELDS = [f.name for f in schemas.TYPED_RECORD.fields]


class DayPage(InputPartition):
    """One report day, and one page of it when the page count is known."""

    def __init__(self, day: str, page: int | None):
        self.day = day
        self.page = page


def _fetch(url: str) -> bytes | None:
    try:
        with urllib.request.urlopen(url, timeout=90) as response:
            return response.read()
    except urllib.error.HTTPError as error:
        if error.code == 404:
            return None
        raise
    except urllib.error.URLError as error:
        if isinstance(error.reason, FileNotFoundError):
            return None
        raise


class FeedReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.url = options["url"]
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.pages = int(options["pages"]) if options.get("pages") else None

    def partitions(self):
        days = []
        d = self.start
        while d <= self.end:
            days.append(d.isoformat())
            d += dt.timedelta(days=1)
        if self.pages:
            return [DayPage(day, page) for day in days for page in range(self.pages)]
        return [DayPage(day, None) for day in days]

    def read(self, partition: DayPage):
        from casetrends.functions.messages import type_record

        pages = [partition.page] if partition.page is not None else None
        page = 0
        while True:
            number = pages[0] if pages else page
            body = _fetch(self.url.format(date=partition.day, page=number))
            if body is None and number == 0:
                raise FileNotFoundError(f"the feed has no answer for {partition.day}")
            if body is None:
                return
            records = json.loads(body.decode("utf-8"))
            if records == []:
                return
            if not isinstance(records, list):
                raise ValueError(f"feed page {partition.day}/{number} is not a JSON array")
            for element in records:
                typed = type_record(element)
                yield tuple(typed[name] for name in RECORD_FIELDS)
            if pages or "{page}" not in self.url:
                return
            page += 1


class FeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return schemas.TYPED_RECORD

    def reader(self, schema):
        return FeedReader(self.options, schema)


def register_feed_source(spark: SparkSession) -> None:
    spark.dataSource.register(FeedSource)


def read_feed_days(spark: SparkSession, url: str, start, end, pages: int | None = None
                   ) -> DataFrame:
    """Typed county records of every requested day in [start, end]."""
    from casetrends.session import apply_job_conf

    apply_job_conf(spark)
    register_feed_source(spark)
    reader = spark.read.format(SOURCE_NAME).option("url", url) \
        .option("start", str(start)).option("end", str(end))
    if pages:
        reader = reader.option("pages", str(pages))
    return reader.load()
