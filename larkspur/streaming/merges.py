"""Streaming merges of the stage-move and contact-import feeds.

Both jobs process each micro-batch with ``foreachBatch`` and log the rows
they change (``larkspur.streaming.changelog``); the target table (leads or
contacts) is the stored table overlaid with the newest logged row per id.
Stage moves keep the last move per contact in Spark's state store. Contact
imports must judge each import batch whole, so they keep all staged rows and
the verdicts in logs: a micro-batch reads no log of a later one, so running it
again after a failure computes the same rows and skips what it had already
committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from larkspur.operators import maintenance as M
from larkspur.operators.ids import assign_ids, next_id_base
from larkspur.operators.relational import latest_per_key
from larkspur.schema import LEAD_STAGES, SCHEMAS
from larkspur.session import checkpoint, run_dir
from larkspur.sources.tables import read_table, table_path
from larkspur.streaming.changelog import (BATCH, COMPACT_EVERY, compact, compaction_due,
                                          current_rows, overlay, read_changes, stream_table,
                                          write_changes)

LEADS = StructType([f for f in SCHEMAS["leads"].fields])
CONTACTS = StructType([f for f in SCHEMAS["contacts"].fields])
LAST_MOVES = StructType([StructField("contact_id", LongType()), StructField("new_stage", StringType()),
                         StructField("moved_at", TimestampType()), StructField("move_id", LongType())])
MOVE_REJECTS = StructType(list(SCHEMAS["stage_moves"].fields) + [StructField("reason", StringType())])
VERDICTS = StructType([StructField("batch_id", LongType()), StructField("loaded_at", TimestampType()),
                       StructField("rows", LongType()), StructField("reason", StringType())])


def _run(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# --- stage moves ----------------------------------------------------------------------

def merge_last_moves(leads: DataFrame, last_moves: DataFrame, target: str, batch_id: int,
                     compact_every: int = COMPACT_EVERY) -> None:
    """Log the new last move of each contact in this micro-batch, and its leads."""
    changed = checkpoint(last_moves.select("contact_id", F.col("_m.new_stage").alias("new_stage"),
                                           F.col("_m.moved_at").alias("moved_at"),
                                           F.col("_m.move_id").alias("move_id")))
    write_changes(changed, f"{target}/last_moves", batch_id)
    touched = leads.join(changed.select("contact_id"), "contact_id", "left_semi")
    write_changes(M.apply_moves(touched, changed), f"{target}/lead_changes", batch_id)
    if compaction_due(batch_id, compact_every):
        spark = leads.sparkSession
        compact(spark, f"{target}/last_moves", LAST_MOVES, ["contact_id"], batch_id)
        compact(spark, f"{target}/lead_changes", LEADS, ["id"], batch_id)


def stream_stage_moves(spark: SparkSession, leads: DataFrame, moves_path: str, target: str,
                       files_per_trigger: int | None = None,
                       compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Apply the stage-move feed to ``leads`` as it arrives; returns the resulting leads.

    The last valid move per contact is a streaming maximum of (moved_at,
    move_id), kept in the state store, so a late move never overrides a later
    one already applied. In update mode each micro-batch sees only contacts
    whose maximum it touched, and logs those contacts' leads with the new
    stage and updated_at. Rejected moves are logged by a second, stateless
    query over the same feed.
    """
    feed = stream_table(spark, moves_path, SCHEMAS["stage_moves"], files_per_trigger)
    last = (feed.where(F.col("new_stage").isin(list(LEAD_STAGES))).groupBy("contact_id")
            .agg(F.max(F.struct("moved_at", "move_id", "new_stage")).alias("_m")))
    _run(last, lambda batch, batch_id: merge_last_moves(leads, batch, target, batch_id,
                                                        compact_every),
         f"{target}/checkpoint", mode="update")
    rejected = M.stage_move_rejections(feed)
    _run(rejected,
         lambda batch, batch_id: write_changes(batch, f"{target}/rejected_moves", batch_id),
         f"{target}/checkpoint_rejected")
    return current_leads(spark, leads, target)


def current_leads(spark: SparkSession, leads: DataFrame, target: str) -> DataFrame:
    changes = current_rows(spark, f"{target}/lead_changes", LEADS, ["id"])
    return overlay(leads, changes, "id")


def last_moves(spark: SparkSession, target: str) -> DataFrame:
    """The last applied move of every contact the feed has moved."""
    return current_rows(spark, f"{target}/last_moves", LAST_MOVES, ["contact_id"])


def rejected_moves(spark: SparkSession, target: str) -> DataFrame:
    return read_changes(spark, f"{target}/rejected_moves", MOVE_REJECTS).drop(BATCH)


# --- contact imports ------------------------------------------------------------------

def merge_contact_imports(spark: SparkSession, contacts: DataFrame, rows: DataFrame,
                          target: str, batch_id: int,
                          compact_every: int = COMPACT_EVERY) -> None:
    """Stage one micro-batch of import rows and bring the contacts they touch up to date.

    Every import batch with new rows is judged again on all its rows so far, so
    it may arrive in pieces and at any time. The contacts named in those batches
    are then worked out anew from the stored contacts and every accepted row, in
    order of (loaded_at, batch_id); contacts added before keep their ids. A
    contact that only a now rejected batch had added is logged with a null name,
    which removes it.
    """
    staged_path, changes_path = f"{target}/staged", f"{target}/contact_changes"
    write_changes(rows, staged_path, batch_id)
    logged = read_changes(spark, staged_path, SCHEMAS["contact_imports"], before=batch_id + 1)
    touched = checkpoint(logged.where(F.col(BATCH) == batch_id).select("batch_id").distinct())
    staged = logged.drop(BATCH)
    again = checkpoint(staged.join(touched, "batch_id", "left_semi"))
    write_changes(M.contact_batch_verdicts(again).select("batch_id", "loaded_at", "rows", "reason"),
                  f"{target}/verdicts", batch_id)
    rejected = _latest_verdicts(spark, target, batch_id + 1).where(F.col("reason").isNotNull())
    emails = again.where(F.col("email").isNotNull()).select("email").distinct()
    accepted = (staged.join(emails, "email", "left_semi")
                .join(rejected.select("batch_id"), "batch_id", "left_anti"))
    stored = contacts.join(emails, "email", "left_semi")
    merged = checkpoint(M.upsert_contacts(stored, accepted)[0])
    given = current_rows(spark, changes_path, CONTACTS, ["id"], before=batch_id)
    earlier = given.join(contacts.select("email"), "email", "left_anti")
    new = merged.join(stored.select("email"), "email", "left_anti")
    known = new.drop("id").join(earlier.select("email", "id"), "email")
    fresh = new.withColumnRenamed("id", "_order").join(earlier.select("email"), "email", "left_anti")
    base = max(next_id_base(contacts), next_id_base(given))
    gone = (earlier.join(emails, "email", "left_semi").join(new.select("email"), "email", "left_anti")
            .withColumn("name", F.lit(None).cast("string")))
    columns = [f.name for f in CONTACTS.fields]
    changed = merged.join(stored.select("email"), "email", "left_semi").select(columns)
    for more in (known, assign_ids(fresh, [F.col("_order")], base), gone):
        changed = changed.unionByName(more.select(columns))
    write_changes(changed, changes_path, batch_id)
    if compaction_due(batch_id, compact_every):
        compact(spark, changes_path, CONTACTS, ["id"], batch_id)


def _latest_verdicts(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    verdicts = read_changes(spark, f"{target}/verdicts", VERDICTS, before=before)
    return latest_per_key(verdicts, ["batch_id"], [F.col(BATCH).desc()]).drop(BATCH)


def stream_upsert_contacts(spark: SparkSession, contacts: DataFrame, imports_path: str,
                           target: str, files_per_trigger: int | None = None,
                           compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Apply the contact-import feed to ``contacts`` as it arrives; returns the result."""
    feed = stream_table(spark, imports_path, SCHEMAS["contact_imports"], files_per_trigger)
    _run(feed, lambda batch, batch_id: merge_contact_imports(spark, contacts, batch, target,
                                                             batch_id,
                                                             compact_every=compact_every),
         f"{target}/checkpoint")
    return current_contacts(spark, contacts, target)


def current_contacts(spark: SparkSession, contacts: DataFrame, target: str) -> DataFrame:
    """The stored contacts under the logged changes, without contacts logged as removed."""
    changes = current_rows(spark, f"{target}/contact_changes", CONTACTS, ["id"])
    return overlay(contacts, changes.where(F.col("name").isNotNull()), "id")


def rejected_batches(spark: SparkSession, target: str) -> DataFrame:
    return _latest_verdicts(spark, target).where(F.col("reason").isNotNull())


# --- entry points taking (spark, root) -----------------------------------------------------

def run_stream_stage_moves(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return stream_stage_moves(spark, read_table(spark, root, "leads"),
                              table_path(root, "stage_moves"), target or run_dir(spark, "stream_stage_moves"))


def run_stream_upsert_contacts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return stream_upsert_contacts(spark, read_table(spark, root, "contacts"),
                                  table_path(root, "contact_imports"),
                                  target or run_dir(spark, "stream_upsert_contacts"))
