"""Maintenance jobs that write tables, and the ordered CRM load.

Writes never touch their inputs. Every written step is committed once under
a target folder (``larkspur.sources.commits``): a rerun with the same target
reads committed steps back instead of recomputing them, so a job stopped
half-way resumes without adding any row twice, and nothing is deleted.
Reading a written step back also cuts the lineage between steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larkspur.operators import maintenance as M
from larkspur.operators.layout import cluster_by_key, partitions_for
from larkspur.session import DEFAULT_NOW, as_utc, checkpoint, content_bytes, run_dir
from larkspur.sources.commits import commit, committed, read_committed, read_table_once, write_table_once
from larkspur.sources.tables import Crm, strict_scan, table_path
from larkspur.schema import SCHEMAS


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed copy is there; return it read back.

    The write goes to a fresh attempt folder and counts once its commit
    marker exists (``larkspur.sources.commits``), so a stopped run leaves
    nothing a rerun would read, and nothing is ever deleted.
    """
    return write_table_once(spark, df, path)


# --- single steps -------------------------------------------------------------------

def upsert_contacts_job(spark: SparkSession, crm: Crm, target: str) -> DataFrame:
    """Upsert contact imports; writes contacts and rejected batches under ``target``."""
    contacts, rejected, _ = M.upsert_contacts(crm.contacts, crm.contact_imports)
    materialize(spark, rejected, f"{target}/rejected_contact_batches")
    return materialize(spark, contacts, f"{target}/contacts")


def insert_leads_job(spark: SparkSession, crm: Crm, target: str) -> DataFrame:
    """Add leads from imports: writes the added rows under ``target`` (``with_added`` reads the
    table they belong to) and returns them."""
    added, rejected = M.insert_leads_by_email(crm.leads, crm.lead_imports, crm.contacts)
    materialize(spark, rejected, f"{target}/rejected_lead_batches")
    return materialize(spark, added, f"{target}/leads_added").drop("batch_id")


def insert_orders_job(spark: SparkSession, crm: Crm, target: str) -> DataFrame:
    """Add orders from imports: writes the added rows under ``target`` (``with_added`` reads the
    table they belong to) and returns them."""
    added, rejected = M.insert_orders_by_email(crm.customer_orders, crm.order_imports,
                                               crm.contacts, crm.customers)
    materialize(spark, rejected, f"{target}/rejected_order_batches")
    return materialize(spark, added, f"{target}/customer_orders_added").drop("batch_id")


def apply_stage_moves_job(spark: SparkSession, crm: Crm, target: str) -> DataFrame:
    leads, rejected = M.apply_stage_moves(crm.leads, crm.stage_moves)
    materialize(spark, rejected, f"{target}/rejected_moves")
    return materialize(spark, leads, f"{target}/leads")


def promote_won_leads_job(spark: SparkSession, crm: Crm, target: str,
                          now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Promote won leads: writes the added customers under ``target`` and returns them."""
    added, skipped = M.promote_won_leads(crm.leads, crm.customers, crm.contacts, as_utc(now))
    materialize(spark, skipped, f"{target}/skipped_won_leads")
    return materialize(spark, added, f"{target}/customers_added")


def with_added(spark: SparkSession, stored: DataFrame, target: str, name: str) -> DataFrame:
    """The stored table ``name`` followed by the rows that an insert job added under ``target``.

    The added rows are files of their own beside the stored ones, which stay as they are.
    """
    return stored.unionByName(read_table_once(spark, f"{target}/{name}_added").select(*stored.columns))


# --- the ordered load -----------------------------------------------------------------

def table_once(spark: SparkSession, path: str, build) -> DataFrame:
    """The table committed at ``path``; ``build()`` runs only when there is none yet.

    ``build`` writes the step's side outputs (rejected rows) before returning
    the table, so a committed table means the whole step is done.
    """
    folder, key = path.rstrip("/").rsplit("/", 1)
    done = committed(spark, folder, key)
    return spark.read.parquet(done) if done else write_table_once(spark, build(), path)


def load_crm(spark: SparkSession, crm: Crm, target: str,
             now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Upsert contacts, add leads, apply stage moves, promote won leads, add orders.

    Each step reads the tables as left by the steps before it and is written
    (parents before children) before the next starts; a rerun with the same
    target skips the steps already committed. Output: table_name, row_count,
    rows_added for contacts, leads, customers and customer_orders.
    """
    now = as_utc(now)
    contacts_in, leads_in = crm.contacts, crm.leads
    customers_in, orders_in = crm.customers, crm.customer_orders

    def upsert():
        merged, rejected, _ = M.upsert_contacts(contacts_in, crm.contact_imports)
        materialize(spark, rejected, f"{target}/rejected/contact_batches")
        return merged

    contacts = table_once(spark, f"{target}/contacts", upsert)

    def leads_step():
        added, rejected = M.insert_leads_by_email(leads_in, crm.lead_imports, contacts)
        materialize(spark, rejected, f"{target}/rejected/lead_batches")
        moved, rejected_moves = M.apply_stage_moves(
            leads_in.unionByName(added.select(*M.LEAD_COLUMNS)), crm.stage_moves)
        materialize(spark, rejected_moves, f"{target}/rejected/stage_moves")
        return moved

    leads = table_once(spark, f"{target}/leads", leads_step)

    def promote():
        added, skipped = M.promote_won_leads(leads, customers_in, contacts, now)
        materialize(spark, skipped, f"{target}/rejected/won_leads")
        return customers_in.unionByName(added.select(*M.CUSTOMER_COLUMNS))

    customers = table_once(spark, f"{target}/customers", promote)

    def orders_step():
        added, rejected = M.insert_orders_by_email(orders_in, crm.order_imports, contacts, customers)
        materialize(spark, rejected, f"{target}/rejected/order_batches")
        return orders_in.unionByName(added.select(*M.ORDER_COLUMNS))

    orders = table_once(spark, f"{target}/customer_orders", orders_step)

    # Every step only adds rows, so rows_added is the growth of each table.
    # One job counts the eight tables; eight small rows reach the driver.
    parts = [("contacts", contacts, contacts_in), ("leads", leads, leads_in),
             ("customers", customers, customers_in), ("customer_orders", orders, orders_in)]
    counted = None
    for name, table, before in parts:
        for kind, frame in (("after", table), ("before", before)):
            one = frame.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n")
            counted = one if counted is None else counted.unionByName(one)
    n = {(r.table_name, r.kind): r.n for r in counted.collect()}
    summary = [(name, n[(name, "after")], n[(name, "after")] - n[(name, "before")])
               for name, _, _ in parts]
    return spark.createDataFrame(summary, "table_name string, row_count bigint, rows_added bigint")


# --- entry points taking (spark, root) ---------------------------------------------------

def run_upsert_contacts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return upsert_contacts_job(spark, Crm.load(spark, root), target or run_dir(spark, "upsert_contacts"))


def run_insert_leads_by_email(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return insert_leads_job(spark, Crm.load(spark, root), target or run_dir(spark, "insert_leads_by_email"))


def run_insert_orders_by_email(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return insert_orders_job(spark, Crm.load(spark, root), target or run_dir(spark, "insert_orders_by_email"))


def run_apply_stage_moves(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return apply_stage_moves_job(spark, Crm.load(spark, root), target or run_dir(spark, "apply_stage_moves"))


def run_promote_won_leads(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return promote_won_leads_job(spark, Crm.load(spark, root), target or run_dir(spark, "promote_won_leads"))


def run_add_column_with_default(spark: SparkSession, root: str, target: str | None = None,
                                now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Widen customers with updated_at = now and write it to a new location."""
    widened = M.add_column(Crm.load(spark, root).customers, "updated_at", as_utc(now), "timestamp")
    return materialize(spark, widened, f"{target or run_dir(spark, 'add_column_with_default')}/customers")


def run_load_crm(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return load_crm(spark, Crm.load(spark, root), target or run_dir(spark, "load_crm"))


def run_ingest_interactions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the landed log into a new clean table and a quarantine; return the clean rows."""
    crm = Crm.load(spark, root)
    target = target or run_dir(spark, "ingest_interactions")
    return ingest_interactions(spark, crm.interactions, crm.contacts, f"{target}/clean",
                               f"{target}/quarantine")


def ingest_interactions(spark: SparkSession, landed: DataFrame, contacts: DataFrame,
                        clean_path: str, quarantine_path: str) -> DataFrame:
    """Append accepted interactions to the clean table; quarantine the rest.

    Ids already committed to the clean table or the quarantine are skipped,
    and each run appends one committed part to each, so a rerun after a stop
    neither loses nor repeats a row. Returns the clean table.
    """
    columns = [f.name for f in SCHEMAS["interactions"].fields]
    held_schema = StructType(list(SCHEMAS["interactions"].fields)
                             + [StructField("reason", StringType())])
    rows = M.classify_interactions(landed, contacts)
    for done, schema in ((clean_path, SCHEMAS["interactions"]), (quarantine_path, held_schema)):
        rows = rows.join(read_committed(spark, done, schema).select("id"), "id", "left_anti")
    rows = checkpoint(rows)
    commit(spark, rows.where(F.col("reason").isNotNull()).select(*columns, "reason"),
           quarantine_path)
    commit(spark, rows.where(F.col("reason").isNull()).select(*columns), clean_path)
    return read_committed(spark, clean_path, SCHEMAS["interactions"])


def quarantined_interactions(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rows the ingest quarantined, with their reason."""
    schema = StructType(list(SCHEMAS["interactions"].fields) + [StructField("reason", StringType())])
    return read_committed(spark, quarantine_path, schema)


def run_scan_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Read customer_orders after checking its stored schema against the declared one."""
    return strict_scan(spark, table_path(root, "customer_orders"), SCHEMAS["customer_orders"])


# Tables laid out by their foreign key, with the column that splits a hot key.
CLUSTERED = (("customer_orders", "customer_id", "id"),
             ("interactions", "contact_id", "id"),
             ("leads", "contact_id", "id"))


def cluster_by_foreign_key(spark: SparkSession, root: str, target: str,
                           partitions: dict[str, int] | None = None) -> DataFrame:
    """Rewrite orders, interactions and leads clustered on their foreign key.

    Rows are kept exactly (copies and nulls included). The file count of each
    table follows its stored size unless ``partitions`` names it. Output:
    table_name and the row count read back from the written table.
    """
    summary = []
    for name, key, tiebreak in CLUSTERED:
        source = table_path(root, name)
        n = (partitions or {}).get(name) or partitions_for(content_bytes(spark, source))
        table = spark.read.schema(SCHEMAS[name]).parquet(source)
        written = materialize(spark, cluster_by_key(table, key, tiebreak, n), f"{target}/{name}")
        summary.append((name, written.count()))
    return spark.createDataFrame(summary, "table_name string, row_count bigint")


def run_cluster_by_foreign_key(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return cluster_by_foreign_key(spark, root, target or run_dir(spark, "cluster_by_foreign_key"))
