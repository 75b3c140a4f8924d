"""Table maintenance as set-at-a-time DataFrame jobs.

The row-level statements of a relational CRM (upsert on email, insert by a
looked-up key, stage updates, promotion of won leads) become functions from
the old tables to new ones. Import feeds arrive in batches that apply in
order of (loaded_at, batch_id); rather than loop over batches, each job
judges every batch at once (batch verdicts depend only on the batch and the
tables as given) and then folds the accepted rows per key with aggregates,
which gives the same result as applying the batches one after another.

Every job returns DataFrames; writing them (to new locations, idempotently)
is done by ``larkspur.plans.load``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.money import fits_money, round_cents
from larkspur.operators.ids import assign_ids, next_id_base
from larkspur.operators.inserts import BROKEN, judged
from larkspur.operators.relational import distinct_by_id, latest_per_key, missing_keys
from larkspur.schema import (CHANNELS, DEFAULT_CUSTOMER_STATUS, DEFAULTS, LEAD_SCORES, LEAD_STAGES, MONEY, NOW,
                             ORDER_STATUSES, SCHEMAS, TODAY)
from larkspur.session import checkpoint

CONTACT_COLUMNS = ("id", "name", "email", "company", "phone", "created_at", "updated_at")
LEAD_COLUMNS = ("id", "contact_id", "lead_score", "stage", "source", "created_at", "updated_at")
ORDER_COLUMNS = ("id", "customer_id", "description", "amount", "status", "created_at", "updated_at")
CUSTOMER_COLUMNS = ("id", "contact_id", "since", "status", "created_at")
BATCH_ORDER = ("loaded_at", "batch_id", "row_id")


def _batch_order() -> list[Column]:
    return [F.col(c).asc() for c in BATCH_ORDER]


def _reasons(*flags: tuple[str, Column]) -> Column:
    """Comma-separated names of the failed rules (null when none failed)."""
    text = F.concat_ws(",", *[F.when(F.max(cond.cast("int")) == 1, F.lit(name)) for name, cond in flags])
    return F.when(text != "", text)


def _verdicts(rows: DataFrame, *flags: tuple[str, Column]) -> DataFrame:
    """One row per batch: batch_id, loaded_at, rows, reason (null when accepted)."""
    return rows.groupBy("batch_id").agg(F.min("loaded_at").alias("loaded_at"),
                                        F.count(F.lit(1)).alias("rows"),
                                        _reasons(*flags).alias("reason"))


def contact_ids_by_email(contacts: DataFrame) -> DataFrame:
    """email -> contact_id, exact match; a repeated email resolves to its lowest id."""
    return contacts.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.min("id").alias("contact_id"))


# --- generic inserts --------------------------------------------------------------

class RejectedInsert(ValueError):
    """An insert batch breaks a table rule; nothing of it is written."""


def apply_defaults(batch: DataFrame, table: str, now: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    """The batch with every column of ``table`` the batch leaves out filled in.

    Omitted columns take the table's default (a constant, ``now`` or the UTC
    date of ``now``) or null; columns the batch names keep their values,
    explicit nulls included. Output columns follow the declared schema, then
    the batch's own columns named in ``keep``.
    """
    given = set(batch.columns)
    columns = []
    for field in SCHEMAS[table].fields:
        if field.name in given:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = {NOW: F.lit(now), TODAY: F.lit(now.date())}.get(default, F.lit(default))
        columns.append(value.cast(field.dataType).alias(field.name))
    return batch.select(*columns, *keep)


def rows_to_insert(table: DataFrame, batch: DataFrame, name: str, now: dt.datetime,
                   parents: Mapping[str, DataFrame] | None = None, order: Sequence[str] | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The rows that inserting ``batch`` adds to the table, under all of the table's rules.

    Omitted columns are defaulted and new ids go above every existing id in
    ``order`` (the batch's columns by default). The whole batch is refused with
    ``RejectedInsert`` if any row breaks a rule: a required value missing, an
    off-list value, a negative amount, a reference to no row of ``parents``, or a
    unique key that repeats in the batch or is taken. Only counts per rule reach the driver.
    """
    filled = apply_defaults(batch.drop("id"), name, now, keep)
    keys = [F.col(c).asc_nulls_first() for c in (order or [c for c in batch.columns if c != "id"])]
    added = assign_ids(filled.drop("id"), keys, next_id_base(table)).select(*SCHEMAS[name].names, *keep)
    broken = (judged(added, name, parents or {}, table).where(F.col(BROKEN).isNotNull())
              .groupBy(f"{BROKEN}.rule", f"{BROKEN}.column_name").count().collect())
    if broken:
        raise RejectedInsert(", ".join(sorted(f"{b.rule}:{b.column_name} ({b['count']} rows)" for b in broken)))
    return added


def insert_rows(table: DataFrame, batch: DataFrame, name: str, now: dt.datetime,
                parents: Mapping[str, DataFrame] | None = None, order: Sequence[str] | None = None) -> DataFrame:
    """The table with the rows of ``batch`` added, as ``rows_to_insert`` judges and fills them."""
    return table.unionByName(rows_to_insert(table, batch, name, now, parents, order))


def update_where(table: DataFrame, cond: Column, assignments: dict[str, Column],
                 now: dt.datetime, stamp: str | None = "updated_at") -> DataFrame:
    """Set columns on the rows matching ``cond``; stamp them with ``now``.

    ``cond`` and the new values are taken on the old row, as one UPDATE
    statement does; every matched row is stamped even when no value changes,
    and rows that do not match keep all values. No match is no change.
    """
    matched = F.coalesce(cond, F.lit(False))
    columns = []
    for name in table.columns:
        if name in assignments:
            columns.append(F.when(matched, assignments[name]).otherwise(F.col(name)).alias(name))
        elif name == stamp:
            columns.append(F.when(matched, F.lit(now)).otherwise(F.col(name)).alias(name))
        else:
            columns.append(F.col(name))
    return table.select(*columns)


# --- contacts ---------------------------------------------------------------------

def contact_batch_verdicts(imports: DataFrame) -> DataFrame:
    """Contact import batches: rejected for a null name or email, or an email twice."""
    return imports.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"),
        F.concat_ws(",",
                    F.when(F.max((F.col("name").isNull() | F.col("email").isNull()).cast("int")) == 1,
                           F.lit("null_name_or_email")),
                    F.when(F.count("email") > F.countDistinct("email"), F.lit("duplicate_email")))
        .alias("reason")).withColumn("reason", F.when(F.col("reason") != "", F.col("reason")))


def upsert_contacts(contacts: DataFrame, imports: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply contact import batches in order: insert new emails, update known ones.

    A matched contact keeps id, name and created_at and takes company and
    phone from the last accepted batch naming its email (nulls included),
    with updated_at = that batch's loaded_at. A new email becomes a contact
    with the name of its first batch, company and phone of its last, and a
    new id above all existing ids (in order of first appearance).

    Returns (resulting contacts, rejected batches with reason, added contacts).
    """
    # One small row per batch, kept so the verdicts are computed once.
    verdicts = checkpoint(contact_batch_verdicts(imports))
    rejected = verdicts.where(F.col("reason").isNotNull())
    accepted = imports.join(verdicts.where(F.col("reason").isNull()).select("batch_id"),
                            "batch_id", "left_semi")
    per_email = accepted.groupBy("email").agg(
        F.min(F.struct("loaded_at", "batch_id", "row_id", "name")).alias("first"),
        F.max(F.struct("loaded_at", "batch_id", "row_id", "company", "phone")).alias("last"))
    updates = per_email.select("email", F.col("last.company").alias("new_company"),
                               F.col("last.phone").alias("new_phone"),
                               F.col("last.loaded_at").alias("new_updated_at"))
    matched = F.col("new_updated_at").isNotNull()
    kept = contacts.join(updates, "email", "left").select(
        "id", "name", "email",
        F.when(matched, F.col("new_company")).otherwise(F.col("company")).alias("company"),
        F.when(matched, F.col("new_phone")).otherwise(F.col("phone")).alias("phone"),
        "created_at",
        F.when(matched, F.col("new_updated_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    fresh = per_email.join(contacts.select("email"), "email", "left_anti").select(
        F.col("first.name").alias("name"), "email",
        F.col("last.company").alias("company"), F.col("last.phone").alias("phone"),
        F.col("first.loaded_at").alias("created_at"), F.col("last.loaded_at").alias("updated_at"),
        F.col("first.batch_id").alias("_batch"), F.col("first.row_id").alias("_row"))
    added = assign_ids(fresh, [F.col("created_at"), F.col("_batch"), F.col("_row")],
                       next_id_base(contacts)).select(*CONTACT_COLUMNS)
    return kept.select(*CONTACT_COLUMNS).unionByName(added), rejected, added


def first_new_contacts(contacts: DataFrame, imports: DataFrame) -> DataFrame:
    """The import rows that insert a contact: the first complete row of every email no contact has."""
    rows = imports.where(F.col("name").isNotNull() & F.col("email").isNotNull())
    first = rows.groupBy("email").agg(F.min(F.struct("loaded_at", "row_id", "name", "company", "phone")).alias("first"))
    return first.join(contacts.select("email"), "email", "left_anti").select("email", "first.*")


# --- leads ------------------------------------------------------------------------

def lead_batch_verdicts(imports: DataFrame, contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lead import rows resolved to contacts, and one verdict per batch."""
    rows = imports.join(contact_ids_by_email(contacts), "email", "left")
    verdicts = _verdicts(
        rows,
        ("unknown_email", F.col("contact_id").isNull()),
        ("bad_lead_score", ~F.coalesce(F.col("lead_score").isin(list(LEAD_SCORES)), F.lit(False))),
        ("bad_stage", ~F.coalesce(F.col("stage").isin(list(LEAD_STAGES)), F.lit(False))))
    return rows, verdicts


def insert_leads_by_email(leads: DataFrame, imports: DataFrame,
                          contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New leads from accepted import batches, each resolved to a contact by email.

    Returns (added leads with their import row_id and batch_id, rejected batches).
    """
    rows, verdicts = lead_batch_verdicts(imports, contacts)
    verdicts = checkpoint(verdicts)
    good = rows.join(verdicts.where(F.col("reason").isNull()).select("batch_id"),
                     "batch_id", "left_semi")
    added = assign_ids(good, _batch_order(), next_id_base(leads)).select(
        "row_id", "id", "contact_id", "lead_score", "stage", "source",
        F.col("loaded_at").alias("created_at"), F.col("loaded_at").alias("updated_at"), "batch_id")
    return added, verdicts.where(F.col("reason").isNotNull())


# --- orders -----------------------------------------------------------------------

def customer_by_contact(customers: DataFrame) -> DataFrame:
    """contact_id -> its customers rows: how many, and the id when there is one."""
    return customers.groupBy("contact_id").agg(F.count(F.lit(1)).alias("customer_rows"),
                                               F.min("id").alias("customer_id"))


def order_batch_verdicts(imports: DataFrame, contacts: DataFrame,
                         customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order import rows resolved email -> contact -> customer, and batch verdicts."""
    rows = (imports.join(contact_ids_by_email(contacts), "email", "left")
            .join(customer_by_contact(customers), "contact_id", "left")
            .withColumn("rounded", round_cents(F.col("amount"))))
    amount_ok = F.col("amount").isNotNull() & (F.col("amount") >= 0) & fits_money(F.col("rounded"))
    verdicts = _verdicts(
        rows,
        ("unknown_email", F.col("contact_id").isNull()),
        ("not_one_customer", F.coalesce(F.col("customer_rows"), F.lit(0)) != 1),
        ("bad_amount", ~F.coalesce(amount_ok, F.lit(False))),
        ("bad_status", ~F.coalesce(F.col("status").isin(list(ORDER_STATUSES)), F.lit(False))))
    return rows, verdicts


def insert_orders_by_email(orders: DataFrame, imports: DataFrame, contacts: DataFrame,
                           customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New orders from accepted import batches, money rounded to cents.

    Returns (added orders with import row_id and batch_id, rejected batches).
    """
    rows, verdicts = order_batch_verdicts(imports, contacts, customers)
    verdicts = checkpoint(verdicts)
    good = rows.join(verdicts.where(F.col("reason").isNull()).select("batch_id"),
                     "batch_id", "left_semi")
    added = assign_ids(good, _batch_order(), next_id_base(orders)).select(
        "row_id", "id", "customer_id", "description", F.col("rounded").cast(MONEY).alias("amount"),
        "status", F.col("loaded_at").alias("created_at"), F.col("loaded_at").alias("updated_at"),
        "batch_id")
    return added, verdicts.where(F.col("reason").isNotNull())


# --- stage moves and promotion ---------------------------------------------------

def stage_move_rejections(moves: DataFrame) -> DataFrame:
    """Moves whose new_stage is null or not exactly an allowed stage, with the reason."""
    return (moves.where(~F.coalesce(F.col("new_stage").isin(list(LEAD_STAGES)), F.lit(False)))
            .withColumn("reason", F.when(F.col("new_stage").isNull(), "null_stage")
                        .otherwise("off_list_stage")))


def last_valid_moves(moves: DataFrame) -> DataFrame:
    """The last valid move per contact by (moved_at, move_id)."""
    valid = moves.where(F.col("new_stage").isin(list(LEAD_STAGES)))
    return latest_per_key(valid, ["contact_id"], [F.col("moved_at").desc(), F.col("move_id").desc()])


def apply_moves(leads: DataFrame, last_moves: DataFrame) -> DataFrame:
    """Set each lead's stage and updated_at from its contact's last move."""
    moved = last_moves.select("contact_id", F.col("new_stage").alias("_stage"),
                              F.col("moved_at").alias("_moved_at"))
    hit = F.col("_moved_at").isNotNull()
    return leads.join(moved, "contact_id", "left").select(
        "id", "contact_id", "lead_score",
        F.when(hit, F.col("_stage")).otherwise(F.col("stage")).alias("stage"), "source",
        "created_at", F.when(hit, F.col("_moved_at")).otherwise(F.col("updated_at")).alias("updated_at"))


def apply_stage_moves(leads: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply valid stage moves to every lead of the contact; the last move wins.

    Returns (the whole resulting leads table, rejected moves with reason).
    """
    return apply_moves(leads, last_valid_moves(moves)), stage_move_rejections(moves)


def promote_won_leads(leads: DataFrame, customers: DataFrame, contacts: DataFrame,
                      now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """One new Active customer per contact with a Won lead that is not a customer.

    Returns (added customers, Won leads skipped because their contact is missing).
    """
    won = leads.where(F.col("stage") == "Won")
    known = contacts.select(F.col("id").alias("contact_id"))
    skipped = won.join(known, "contact_id", "left_anti").select(
        F.col("id").alias("lead_id"), "contact_id", F.lit("unknown_contact").alias("reason"))
    fresh = (won.select("contact_id").distinct()
             .join(known, "contact_id", "left_semi")
             .join(customers.select("contact_id"), "contact_id", "left_anti"))
    added = assign_ids(fresh, [F.col("contact_id").asc()], next_id_base(customers)).select(
        "contact_id", "id", F.lit(now.date()).alias("since"),
        F.lit(DEFAULT_CUSTOMER_STATUS).alias("status"), F.lit(now).alias("created_at"))
    return added, skipped


def add_column(table: DataFrame, name: str, value, data_type: str) -> DataFrame:
    """Add a column whose existing rows all take ``value`` (a column added with a default)."""
    return table.withColumn(name, F.lit(value).cast(data_type))


# --- interaction log ---------------------------------------------------------------

def classify_interactions(landed: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each landed id once, with reason null (accepted), unknown_contact or bad_channel."""
    return with_reason(distinct_by_id(landed), missing_keys(landed, "contact_id", contacts))


def with_reason(interactions: DataFrame, unknown: DataFrame) -> DataFrame:
    """Interactions with the reason to quarantine them; ``unknown`` holds the contact_ids of no contact."""
    rows = interactions.join(unknown.withColumn("_unknown", F.lit(True)), "contact_id", "left")
    channel_ok = F.col("channel").isNull() | F.col("channel").isin(list(CHANNELS))
    reason = (F.when(F.col("contact_id").isNull() | F.col("_unknown"), "unknown_contact")
              .when(~channel_ok, "bad_channel"))
    return rows.withColumn("reason", reason).drop("_unknown")
