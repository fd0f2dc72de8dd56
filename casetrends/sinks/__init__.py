"""Idempotent writers: every write replaces what it covers, nothing is appended twice."""

from casetrends.sinks.tables import (create_if_absent, overwrite_partitions,
                                     overwrite_table, read_partitioned)

__all__ = ["create_if_absent", "overwrite_partitions", "overwrite_table", "read_partitioned"]
