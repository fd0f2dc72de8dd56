"""Structured Streaming jobs over the message topic.

Every job runs the same landing step in ``foreachBatch`` and then rebuilds
only the report dates the batch touched, with partition overwrites, so
replays, redeliveries and restarts leave the same tables.
"""
