"""Physical layout of tables for lookups and joins on a key.

Parquet has no indexes; what lets a lookup of one key value skip data is
that rows of that value sit together, so the min/max statistics of most
files and row groups exclude it. ``cluster_by_key`` range-partitions a table
on (key, tiebreak) and sorts each partition the same way: files cover
disjoint key ranges, and a hot key, whose rows are split by the tiebreak,
spreads over several files instead of loading one write task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TARGET_FILE_BYTES = 128 * 1024 * 1024
# A small table is split into this many key ranges too, so that a lookup can skip most of it.
MIN_FILES = 16


def partitions_for(size_bytes: int, target: int = TARGET_FILE_BYTES) -> int:
    """Number of output files for a table of ``size_bytes``."""
    return max(MIN_FILES, math.ceil(size_bytes / target))


def cluster_by_key(df: DataFrame, key: str, tiebreak: str, partitions: int) -> DataFrame:
    """The same rows, range-partitioned and sorted on (key, tiebreak)."""
    return (df.repartitionByRange(partitions, key, tiebreak)
            .sortWithinPartitions(key, tiebreak))
