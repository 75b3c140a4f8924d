"""Tables kept as a log of per-micro-batch changes.

Parquet files cannot be updated in place. A streaming job therefore commits
the rows each micro-batch changed under that micro-batch's key, with the
micro-batch number in a ``_batch`` column (``larkspur.sources.commits``). A
micro-batch re-run after a failure finds its own commit and writes nothing
twice; an attempt stopped half-way is never read. Reading the table takes
the newest row per key (a group-limited window, reduced on the map side).

So that reading does not grow with the age of a stream, a state log is
compacted now and then: the newest row per key up to micro-batch b is
committed as ``snapshot-b``, and readers take the latest snapshot plus the
micro-batches after it. Nothing is deleted; older keys are simply no longer
read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larkspur.operators.relational import latest_per_key
from larkspur.session import is_file
from larkspur.sources.commits import commit, committed_keys, read_paths

BATCH = "_batch"
SNAPSHOT = "snapshot-"

# Micro-batches between compactions of a state log.
COMPACT_EVERY = 64

# Files per micro-batch when the caller names no limit: a backlog is worked
# off in bounded micro-batches rather than one that holds all of it.
FILES_PER_TRIGGER = 1000


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Commit one micro-batch's rows under its number, once."""
    commit(rows.sparkSession, rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")), path,
           f"{batch_id:012d}")


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH, LongType(), True)])


def _batches(keys: dict[str, str], after: int, before: int | None) -> list[str]:
    return [path for key, path in sorted(keys.items())
            if not key.startswith(SNAPSHOT) and after < int(key)
            and (before is None or int(key) < before)]


def read_changes(spark: SparkSession, path: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """All logged rows (with their ``_batch``), optionally only those of earlier micro-batches."""
    return read_paths(spark, _batches(committed_keys(spark, path), -1, before), _with_batch(schema))


def since_snapshot(spark: SparkSession, path: str, schema: StructType,
                   snapshots_before: int | None, batches_before: int | None) -> DataFrame:
    """The latest snapshot before ``snapshots_before`` and the micro-batches after it.

    Micro-batches are taken up to, not including, ``batches_before``; None
    lifts either limit. Rows keep their ``_batch``.
    """
    committed = committed_keys(spark, path)
    snapshots = sorted(int(k[len(SNAPSHOT):]) for k in committed if k.startswith(SNAPSHOT)
                       and (snapshots_before is None or int(k[len(SNAPSHOT):]) < snapshots_before))
    upto = snapshots[-1] if snapshots else -1
    paths = [committed[f"{SNAPSHOT}{upto:012d}"]] if snapshots else []
    return read_paths(spark, paths + _batches(committed, upto, batches_before), _with_batch(schema))


def snapshot(spark: SparkSession, rows: DataFrame, path: str, upto: int) -> None:
    """Commit ``rows`` as the snapshot of the log up to micro-batch ``upto``, once."""
    commit(spark, rows.withColumn(BATCH, F.lit(upto).cast("bigint")), path,
           f"{SNAPSHOT}{upto:012d}")


def _current(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
             before: int | None) -> DataFrame:
    changes = since_snapshot(spark, path, schema, before, before)
    return latest_per_key(changes, list(keys), [F.col(BATCH).desc()])


def current_rows(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                 before: int | None = None) -> DataFrame:
    """The newest logged row of every key (of micro-batches before ``before``, if given)."""
    return _current(spark, path, schema, keys, before).drop(BATCH)


def compaction_due(batch_id: int, every: int = COMPACT_EVERY) -> bool:
    """Whether micro-batch ``batch_id`` ends a run of ``every`` micro-batches (0: never)."""
    return bool(every) and batch_id % every == every - 1


def compact(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
            upto: int) -> None:
    """Commit the newest row per key of the micro-batches up to ``upto`` as a snapshot."""
    snapshot(spark, _current(spark, path, schema, keys, upto + 1).drop(BATCH), path, upto)


def overlay(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``base`` with every row replaced or added by the newest changes (one row per key)."""
    return base.join(changes.select(key), key, "left_anti").unionByName(changes)


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of appended files, under a declared schema.

    A table stored as one file is read through its folder with a file-name
    filter, since a file stream watches a folder.
    """
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_trigger or FILES_PER_TRIGGER))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)
