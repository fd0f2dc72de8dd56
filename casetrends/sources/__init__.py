"""Readers for the landed tables, files and the message stream."""

from casetrends.sources.tables import (read_county_reports, read_feed_messages,
                                       read_fetch_attempts, read_state_geo, read_table,
                                       stream_table)
from casetrends.sources.files import read_county_csv, read_feed_json, read_state_csv
from casetrends.sources.feed_source import read_feed_days, register_feed_source

__all__ = ["read_county_reports", "read_feed_messages", "read_fetch_attempts",
           "read_state_geo", "read_table", "stream_table", "read_county_csv",
           "read_feed_json", "read_state_csv", "read_feed_days", "register_feed_source"]
