"""Streaming variants of the ingest, counting and merge jobs.

Each job reads a table as a stream of appended Parquet files, keeps its
progress (and Spark's operator state) in a checkpoint folder, and writes its
result as a change log: every micro-batch commits its changed rows once
under its own number, and an attempt stopped half-way is never read, so a
restart after a failure neither loses nor repeats a change. The current
table is the newest change per key (``larkspur.streaming.changelog``).
"""
