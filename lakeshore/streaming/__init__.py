"""Structured Streaming jobs over landing folders of daily extract files.

Every job keeps its progress in a checkpoint folder next to its tables, so a
stopped job restarted with the same lakehouse neither loses nor repeats rows.
Sinks are exactly-once: Parquet file sinks commit through their metadata log,
and ``foreachBatch`` sinks are idempotent per batch id.
"""
