"""Write-once folders with commit markers, for jobs that must survive a restart.

A job that may be stopped and rerun must neither lose nor repeat output,
and must not delete what an earlier attempt left behind. Every write goes
to a fresh attempt folder, ``<folder>/<key>/<attempt>``; once Spark has
committed it, an empty marker ``<folder>/<key>/_commits/<attempt>`` is
created. Readers take, per key, the committed attempt with the smallest
name and ignore unmarked ones, so a half-written attempt is never read and
nothing needs to be removed. A key is written at most once: a rerun finds
its marker and skips the work.

Keys name the unit of idempotence: a step of a load, an import batch, a
micro-batch of a stream. Appends use a fresh, time-ordered key per call.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _fresh_name() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def committed(spark: SparkSession, folder: str, key: str) -> str | None:
    """The committed attempt folder of ``key``, or None."""
    hpath, fs = _fs(spark, f"{folder}/{key}/{COMMITS}")
    if not fs.exists(hpath):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath))
    return f"{folder}/{key}/{names[0]}" if names else None


def commit(spark: SparkSession, df: DataFrame, folder: str, key: str | None = None,
           split_by: str | None = None) -> str:
    """Write ``df`` once under ``key`` (a fresh key when None); return the committed folder.

    ``split_by`` names a column whose values get folders of their own.
    """
    key = key or _fresh_name()
    done = committed(spark, folder, key)
    if done:
        return done
    attempt = _fresh_name()
    (df.write.partitionBy(split_by) if split_by else df.write).parquet(f"{folder}/{key}/{attempt}")
    marker, fs = _fs(spark, f"{folder}/{key}/{COMMITS}/{attempt}")
    fs.create(marker, False).close()
    return committed(spark, folder, key)


def committed_keys(spark: SparkSession, folder: str) -> dict[str, str]:
    """Every committed key under ``folder`` with its committed attempt folder."""
    pattern, fs = _fs(spark, f"{folder}/*/{COMMITS}/*")
    found = fs.globStatus(pattern) or []
    best: dict[str, tuple[str, str]] = {}
    for status in found:
        attempt = status.getPath()
        key_dir = attempt.getParent().getParent()
        key, name = key_dir.getName(), attempt.getName()
        if key not in best or name < best[key][1]:
            best[key] = (key_dir.toString(), name)
    return {k: f"{where}/{name}" for k, (where, name) in best.items()}


def committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """The committed attempt folder of every key under ``folder``, in key order."""
    keys = committed_keys(spark, folder)
    return [keys[k] for k in sorted(keys)]


def read_paths(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """The union of committed folders under one schema (empty when there are none)."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_committed(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Everything committed under ``folder`` as one table (empty when nothing is)."""
    paths = committed_folders(spark, folder)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"nothing committed under {folder}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def write_table_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table once at ``path`` (a folder and the table's key); return it read back."""
    folder, key = path.rstrip("/").rsplit("/", 1)
    return spark.read.parquet(commit(spark, df, folder, key))


def read_table_once(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table_once``."""
    folder, key = path.rstrip("/").rsplit("/", 1)
    done = committed(spark, folder, key)
    if done is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(done)
