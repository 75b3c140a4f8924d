"""Intermediate tables of the corpus jobs, kept in the session's shared work folder."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.words import slices
from larkspur.session import run_dir

FILTER_BITS = 1 << 25


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage, survives the loss of executors, and gives the
    planner the table's true size, so that it broadcasts only small ones.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text with each text compressed to bytes, for a join that has to move all texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1).compress
        for part in slices(batches):
            yield pa.record_batch({"doc_id": part.column("doc_id"), "packed": pa.array(
                [press((t or "").encode()) for t in part.column("text").to_pylist()], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id long, packed binary")


def id_marks(ids: DataFrame) -> DataFrame:
    """A bit field in which every doc_id of ``ids`` has marked its place, as 64-bit words (at, marks).

    It has FILTER_BITS places whatever the number of ids, so it can be sent to every executor; the
    more ids, the more others share a marked place, so an exact join has to follow
    where the difference matters.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    return stored(ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
                  .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("marks")), "id_marks")


def with_mark(rows: DataFrame, marks: DataFrame, marked: bool = True) -> DataFrame:
    """The rows whose doc_id has a marked place, or else those that have none. Rows stay where they are."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    hit = F.expr("coalesce(shiftright(marks, cast(place & 63 as int)) & 1, 0)") == int(marked)
    return (rows.withColumn("place", place).withColumn("at", F.shiftright("place", 6))
            .join(F.broadcast(marks), "at", "left").where(hit).select(rows.columns))
