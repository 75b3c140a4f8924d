"""Breakdowns of the pipeline, revenue and contact data.

Grouped reports (per month, status, source, stage or cohort), top-k rankings,
follow-up lists (won leads not yet customers, dormant or non-paying
customers) and data-quality views (namesakes, email case collisions, import
batch verdicts). As in ``larkspur.plans.reports``, the large tables are
aggregated before they are joined, so every join sees one row per customer
or contact and a hot key is reduced by partial aggregation on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.money import zero_total
from larkspur.functions.text import email_key
from larkspur.functions.timeparts import month_of, utc_month
from larkspur.operators import maintenance as M
from larkspur.operators.relational import (distinct_by_id, interaction_counts, order_stats,
                                           previous_in_order)
from larkspur.schema import LEAD_STAGES, TOTAL
from larkspur.session import DEFAULT_NOW, as_utc
from larkspur.sources.tables import Crm


def _total(column: str) -> Column:
    """An exact money sum column as decimal(20,2), 0 when null."""
    return F.coalesce(F.col(column), zero_total()).cast(TOTAL)


# --- follow-up lists -----------------------------------------------------------------

def won_leads_not_promoted(leads: DataFrame, customers: DataFrame) -> DataFrame:
    """Won leads whose contact has no customers row (one row per lead)."""
    return (leads.where(F.col("stage") == "Won")
            .join(customers.select("contact_id"), "contact_id", "left_anti")
            .select("id", "contact_id", "updated_at"))


def customers_without_paid_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no Paid order, with their order count of any status."""
    stats = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.max((F.col("status") == "Paid").cast("int")).alias("_paid"))
    return (customers.select("id", "contact_id")
            .join(stats.withColumnRenamed("customer_id", "id"), "id", "left")
            .where(F.coalesce(F.col("_paid"), F.lit(0)) == 0)
            .select("id", "contact_id",
                    F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count")))


def dormant_customers(customers: DataFrame, interactions: DataFrame,
                      now: dt.datetime = DEFAULT_NOW, days: int = 90) -> DataFrame:
    """Active customers whose contact's latest interaction is older than ``days``.

    The latest time per contact is a max, aggregated per map task before the
    shuffle, so the busiest contact costs one row per task.
    """
    cutoff = as_utc(now) - dt.timedelta(days=days)
    last = interactions.groupBy("contact_id").agg(F.max("received_at").alias("last_received_at"))
    active = customers.where(F.col("status") == "Active").select("id", "contact_id")
    seen = F.col("last_received_at")
    return (active.join(last, "contact_id", "left")
            .where(seen.isNull() | (seen < F.lit(cutoff)))
            .select("id", "contact_id", "last_received_at"))


# --- rankings ------------------------------------------------------------------------

def top_contacts_by_interactions(contacts: DataFrame, interactions: DataFrame,
                                 k: int = 10) -> DataFrame:
    """The k contacts with the most distinct interactions, ties to the lower id."""
    counts = interaction_counts(interactions, "n")
    ranked = (contacts.select(F.col("id").alias("contact_id"), "name")
              .join(counts, "contact_id", "left")
              .select("contact_id", "name",
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("interactions")))
    return ranked.orderBy(F.col("interactions").desc(), F.col("contact_id").asc()).limit(k)


def top_customers_by_lifetime_value(customers: DataFrame, contacts: DataFrame,
                                    orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest order totals, ties to the lower id."""
    totals = orders.groupBy("customer_id").agg(F.sum("amount").alias("_value"))
    names = contacts.select(F.col("id").alias("contact_id"), "name")
    ranked = (customers.select("id", "contact_id")
              .join(totals.withColumnRenamed("customer_id", "id"), "id", "left")
              .join(names, "contact_id", "left")
              .select("id", "name", _total("_value").alias("lifetime_value")))
    return ranked.orderBy(F.col("lifetime_value").desc(), F.col("id").asc()).limit(k)


# --- grouped breakdowns ----------------------------------------------------------------

def monthly_revenue_by_status(orders: DataFrame) -> DataFrame:
    """Order count and exact amount per UTC calendar month of created_at and status."""
    return (orders.groupBy(utc_month(F.col("created_at")).alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("amount").cast(TOTAL).alias("total_amount")))


def channel_mix_by_month(interactions: DataFrame) -> DataFrame:
    """Distinct interactions and distinct contacts per UTC month and stored channel."""
    return (distinct_by_id(interactions)
            .groupBy(utc_month(F.col("received_at")).alias("month"), "channel")
            .agg(F.count(F.lit(1)).alias("interactions"),
                 F.countDistinct("contact_id").alias("contacts")))


def lead_funnel_by_source(leads: DataFrame) -> DataFrame:
    """Leads and distinct contacts per stored source and stage."""
    return leads.groupBy("source", "stage").agg(F.count(F.lit(1)).alias("leads"),
                                                F.countDistinct("contact_id").alias("contacts"))


def conversion_by_source(leads: DataFrame, customers: DataFrame) -> DataFrame:
    """Per stored source: leads, Won leads, leads whose contact is a customer, win rate."""
    buyers = customers.select("contact_id").distinct().withColumn("_customer", F.lit(1))
    return (leads.select("contact_id", "stage", "source")
            .join(buyers, "contact_id", "left")
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("leads"),
                 F.count(F.when(F.col("stage") == "Won", 1)).alias("won"),
                 F.count("_customer").alias("promoted"))
            .withColumn("won_rate", F.col("won").cast("double") / F.col("leads").cast("double")))


def revenue_by_customer_status(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders and exact revenue per stored customer status."""
    stats = order_stats(orders).withColumnRenamed("customer_id", "id")
    return (customers.select("id", "status").join(stats, "id", "left")
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders"),
                 F.sum("total_amount").alias("_total"), F.sum("paid_total").alias("_paid"))
            .select("status", "customers", "orders", _total("_total").alias("total_amount"),
                    _total("_paid").alias("paid_total")))


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers per month of since: how many, how many ordered, revenue and paid revenue."""
    stats = order_stats(orders).withColumnRenamed("customer_id", "id")
    return (customers.select("id", month_of(F.col("since")).alias("cohort"))
            .join(stats, "id", "left")
            .groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("order_count").alias("buyers"),
                 F.sum("total_amount").alias("_total"), F.sum("paid_total").alias("_paid"))
            .select("cohort", "customers", "buyers", _total("_total").alias("revenue"),
                    _total("_paid").alias("paid_revenue")))


def stage_transition_counts(moves: DataFrame) -> DataFrame:
    """(from_stage, to_stage) pairs of consecutive valid moves per contact.

    The previous move of a contact is found with ``previous_in_order``, which
    range-partitions the moves so a contact with a very long history is split
    over several tasks instead of loading one.
    """
    valid = moves.where(F.col("new_stage").isin(list(LEAD_STAGES))).select(
        "contact_id", "moved_at", "move_id", "new_stage")
    steps = previous_in_order(valid, "contact_id", ["moved_at", "move_id"], "new_stage", "from_stage")
    return (steps.groupBy("from_stage", F.col("new_stage").alias("to_stage"))
            .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("contact_id").alias("contacts")))


def stage_dwell_times(moves: DataFrame) -> DataFrame:
    """How long contacts stay in a stage before their next valid move.

    Per contact, valid moves are taken in order of (moved_at, move_id); each
    move ends the stay in the stage set by the move before it. Per stage:
    stays (ended stays), contacts making them, and the total and longest
    stay, each stay counted in whole seconds (rounded down). The predecessor is found with the same
    range-partitioned helper as ``stage_transition_counts``.
    """
    valid = (moves.where(F.col("new_stage").isin(list(LEAD_STAGES)))
             .select("contact_id", "moved_at", "move_id",
                     F.struct("new_stage", "moved_at").alias("_entered")))
    steps = previous_in_order(valid, "contact_id", ["moved_at", "move_id"], "_entered", "_prev")
    micros = F.unix_micros(F.col("moved_at")) - F.unix_micros(F.col("_prev.moved_at"))
    seconds = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return (steps.where(F.col("_prev").isNotNull())
            .select(F.col("_prev.new_stage").alias("stage"), "contact_id", seconds.alias("_s"))
            .groupBy("stage")
            .agg(F.count(F.lit(1)).alias("stays"), F.countDistinct("contact_id").alias("contacts"),
                 F.sum("_s").alias("total_dwell_seconds"), F.max("_s").alias("max_dwell_seconds")))


# --- data quality ----------------------------------------------------------------------

def namesake_contacts(contacts: DataFrame) -> DataFrame:
    """Exact names held by two or more contacts."""
    return (contacts.groupBy("name").agg(F.count(F.lit(1)).alias("contacts"))
            .where(F.col("contacts") > 1))


def email_case_collisions(contacts: DataFrame) -> DataFrame:
    """Email keys (trimmed, lower-cased) shared by two or more contacts."""
    return (contacts.groupBy(email_key(F.col("email")).alias("email_key"))
            .agg(F.count(F.lit(1)).alias("contacts"), F.min("id").alias("first_id"))
            .where(F.col("contacts") > 1))


def import_batch_verdicts(crm: Crm) -> DataFrame:
    """Accept or reject every batch of the three import feeds against the given tables."""
    contact_v = M.contact_batch_verdicts(crm.contact_imports)
    _, lead_v = M.lead_batch_verdicts(crm.lead_imports, crm.contacts)
    _, order_v = M.order_batch_verdicts(crm.order_imports, crm.contacts, crm.customers)
    parts = [(feed, v) for feed, v in (("contact_imports", contact_v), ("lead_imports", lead_v),
                                       ("order_imports", order_v))]
    out = None
    for feed, verdicts in parts:
        frame = verdicts.select(F.lit(feed).alias("feed"), "batch_id", "rows", "loaded_at",
                                F.col("reason").isNull().alias("accepted"))
        out = frame if out is None else out.unionByName(frame)
    return out


# --- entry points taking (spark, root) -----------------------------------------------------

def run_won_leads_not_promoted(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return won_leads_not_promoted(crm.leads, crm.customers)


def run_customers_without_paid_orders(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return customers_without_paid_orders(crm.customers, crm.customer_orders)


def run_dormant_customers(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return dormant_customers(crm.customers, crm.interactions)


def run_top_contacts_by_interactions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    crm = Crm.load(spark, root)
    return top_contacts_by_interactions(crm.contacts, crm.interactions, k)


def run_top_customers_by_lifetime_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    crm = Crm.load(spark, root)
    return top_customers_by_lifetime_value(crm.customers, crm.contacts, crm.customer_orders, k)


def run_monthly_revenue_by_status(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_by_status(Crm.load(spark, root).customer_orders)


def run_channel_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return channel_mix_by_month(Crm.load(spark, root).interactions)


def run_lead_funnel_by_source(spark: SparkSession, root: str) -> DataFrame:
    return lead_funnel_by_source(Crm.load(spark, root).leads)


def run_conversion_by_source(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return conversion_by_source(crm.leads, crm.customers)


def run_revenue_by_customer_status(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return revenue_by_customer_status(crm.customers, crm.customer_orders)


def run_customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return customer_cohorts(crm.customers, crm.customer_orders)


def run_stage_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return stage_transition_counts(Crm.load(spark, root).stage_moves)


def run_stage_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return stage_dwell_times(Crm.load(spark, root).stage_moves)


def run_namesake_contacts(spark: SparkSession, root: str) -> DataFrame:
    return namesake_contacts(Crm.load(spark, root).contacts)


def run_email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    return email_case_collisions(Crm.load(spark, root).contacts)


def run_import_batch_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return import_batch_verdicts(Crm.load(spark, root))
