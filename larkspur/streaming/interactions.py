"""Streaming jobs over the interaction log as it grows.

The log arrives as appended Parquet files. Copies of an interaction (same
id) may land in different micro-batches, so jobs that count interactions
drop repeated ids with Spark's streaming deduplication, whose state (every
id seen) lives in the checkpoint. No watermark is set: late rows count like
any other, however late they arrive, and earlier groups are updated.
Aggregations run in update mode; each micro-batch logs the groups it
changed (``larkspur.streaming.changelog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from larkspur.functions.timeparts import utc_hour_start
from larkspur.operators import maintenance as M
from larkspur.operators.relational import distinct_by_id, missing_keys
from larkspur.schema import SCHEMAS
from larkspur.session import run_dir
from larkspur.sources.tables import read_table, table_path
from larkspur.streaming.changelog import (COMPACT_EVERY, compact, compaction_due, current_rows,
                                          read_changes, stream_table, write_changes)

COUNTS = StructType([StructField("contact_id", LongType()), StructField("interactions", LongType())])
LATEST = StructType([StructField("contact_id", LongType()), StructField("id", LongType()),
                     StructField("channel", StringType()), StructField("received_at", TimestampType())])
HOURLY = StructType([StructField("hour_start", TimestampType()), StructField("channel", StringType()),
                     StructField("interactions", LongType())])
QUARANTINE = StructType(list(SCHEMAS["interactions"].fields) + [StructField("reason", StringType())])


def _state_log(spark: SparkSession, path: str, schema: StructType, keys: list[str],
               every: int):
    """A micro-batch handler that logs changed rows and compacts the log now and then."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, path, batch_id)
        if compaction_due(batch_id, every):
            compact(spark, path, schema, keys, batch_id)
    return handle


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_interaction_counts(spark: SparkSession, landed: str, target: str,
                              files_per_trigger: int | None = None,
                              compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Running distinct interaction count per contact_id; returns the current counts."""
    log = stream_table(spark, landed, SCHEMAS["interactions"], files_per_trigger)
    counts = (log.select("id", "contact_id").dropDuplicates(["id"])
              .groupBy("contact_id").agg(F.count(F.lit(1)).alias("interactions")))
    _run(counts, _state_log(spark, f"{target}/counts", COUNTS, ["contact_id"], compact_every),
         f"{target}/checkpoint")
    return current_rows(spark, f"{target}/counts", COUNTS, ["contact_id"])


def stream_last_interaction(spark: SparkSession, landed: str, target: str,
                            files_per_trigger: int | None = None,
                            compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Newest interaction per contact_id (null time newest, ties to the higher id).

    The state per contact is the maximum of (time is null, time, id), so a
    late row with an older time never replaces a newer one.
    """
    log = stream_table(spark, landed, SCHEMAS["interactions"], files_per_trigger)
    newest = F.struct(F.col("received_at").isNull().alias("undated"), "received_at", "id", "channel")
    latest = (log.where(F.col("contact_id").isNotNull()).groupBy("contact_id")
              .agg(F.max(newest).alias("_m"))
              .select("contact_id", F.col("_m.id").alias("id"), F.col("_m.channel").alias("channel"),
                      F.col("_m.received_at").alias("received_at")))
    _run(latest, _state_log(spark, f"{target}/latest", LATEST, ["contact_id"], compact_every),
         f"{target}/checkpoint")
    return current_rows(spark, f"{target}/latest", LATEST, ["contact_id"])


def stream_hourly_channel_counts(spark: SparkSession, landed: str, target: str,
                                 files_per_trigger: int | None = None,
                                 compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Distinct interactions per UTC hour and stored channel; late rows update old hours."""
    log = stream_table(spark, landed, SCHEMAS["interactions"], files_per_trigger)
    hourly = (log.where(F.col("received_at").isNotNull())
              .select("id", "channel", "received_at").dropDuplicates(["id"])
              .groupBy(utc_hour_start(F.col("received_at")).alias("hour_start"), "channel")
              .agg(F.count(F.lit(1)).alias("interactions")))
    _run(hourly, _state_log(spark, f"{target}/hourly", HOURLY, ["hour_start", "channel"],
                            compact_every),
         f"{target}/checkpoint")
    return current_rows(spark, f"{target}/hourly", HOURLY, ["hour_start", "channel"])


def stream_ingest_interactions(spark: SparkSession, landed: str, contacts: DataFrame,
                               target: str, files_per_trigger: int | None = None) -> DataFrame:
    """The interaction ingest as a stream: each id once, bad rows quarantined.

    Deduplication state spans micro-batches; contacts is a static table joined
    to every micro-batch. Each micro-batch appends its accepted rows to the
    clean table and its rejected rows, with the reason, to the quarantine.
    Returns the clean table.
    """
    log = stream_table(spark, landed, SCHEMAS["interactions"], files_per_trigger)
    columns = [f.name for f in SCHEMAS["interactions"].fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Spark cannot read a persisted micro-batch that ends in a sort-merge join, so it is joined afterwards.
        batch.persist()
        rows = M.with_reason(batch, missing_keys(batch, "contact_id", contacts))
        write_changes(rows.where(F.col("reason").isNull()).select(*columns),
                      f"{target}/clean", batch_id)
        write_changes(rows.where(F.col("reason").isNotNull()).select(*columns, "reason"),
                      f"{target}/quarantine", batch_id)
        batch.unpersist()

    _run(distinct_by_id(log), handle, f"{target}/checkpoint", mode="append")
    return read_changes(spark, f"{target}/clean", SCHEMAS["interactions"]).drop("_batch")


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Rows the streaming ingest quarantined, with their reason."""
    return read_changes(spark, f"{target}/quarantine", QUARANTINE).drop("_batch")


# --- entry points taking (spark, root) -----------------------------------------------------

def run_stream_interaction_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return stream_interaction_counts(spark, table_path(root, "interactions"),
                                     target or run_dir(spark, "stream_interaction_counts"))


def run_stream_last_interaction(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return stream_last_interaction(spark, table_path(root, "interactions"),
                                   target or run_dir(spark, "stream_last_interaction"))


def run_stream_hourly_channel_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return stream_hourly_channel_counts(spark, table_path(root, "interactions"),
                                        target or run_dir(spark, "stream_hourly_channel_counts"))


def run_stream_ingest_interactions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return stream_ingest_interactions(spark, table_path(root, "interactions"),
                                      read_table(spark, root, "contacts"),
                                      target or run_dir(spark, "stream_ingest_interactions"))
