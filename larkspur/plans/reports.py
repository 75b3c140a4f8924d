"""Engagement, pipeline and revenue reports over the CRM tables.

Each report is a function of DataFrames returning a DataFrame; ``run_*``
variants read the tables from a folder and take ``(spark, root)``. Semantics:

* names are compared exactly; reports grouped by name merge namesakes;
* copies of an interaction (same id) count once;
* money stays decimal: sums are ``decimal(20,2)``, means are compared as
  ``amount * n > total`` and rounded to cents exactly;
* "newest" orders put a null time first and break ties by the higher id.

Plan shape: aggregates over the big tables (interactions, orders) run before
the joins, so the joins see one row per contact or customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.money import (exact_mean, exceeds_mean, rounded_mean, zero_total)
from larkspur.operators.relational import (distinct_keys, interaction_counts, latest_per_key,
                                           newest_first, order_stats, top_k_distinct)
from larkspur.schema import TOTAL
from larkspur.sources.tables import Crm


def _contact_names(contacts: DataFrame) -> DataFrame:
    return contacts.select(F.col("id").alias("contact_id"), "name")


# --- contacts and interactions ------------------------------------------------

def recent_activity(interactions: DataFrame, contacts: DataFrame, k: int = 5) -> DataFrame:
    """The newest ``k`` interactions of known contacts, with the contact's name.

    Order: received_at descending with null first, then id descending. Only
    the top candidates are joined to contacts (see ``top_k_distinct``).
    """
    names = _contact_names(contacts)

    def known(frame: DataFrame) -> DataFrame:
        return frame.join(names, "contact_id", "inner")

    top = top_k_distinct(interactions, newest_first("received_at"), k, refine=known)
    return top.select("name", "channel", "notes", "received_at")


def interactions_per_contact(contacts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Distinct interactions per contact name (namesakes merge), zeros included."""
    counts = interaction_counts(interactions, "n")
    per_contact = contacts.select(F.col("id").alias("contact_id"), "name").join(
        counts, "contact_id", "left")
    return (per_contact.groupBy("name")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("interaction_count"))
            .orderBy(F.col("interaction_count").desc(), F.col("name").asc_nulls_last()))


def silent_contacts(contacts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Names none of whose contacts has an interaction; only contact ids leave the log."""
    seen = distinct_keys(interactions, "contact_id", "id").withColumn("seen", F.lit(1))
    return (contacts.select("id", "name").join(seen, "id", "left").groupBy("name")
            .agg(F.count("seen").alias("interaction_count")).where(F.col("interaction_count") == 0))


def engaged_contacts(contacts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Contacts with at least one interaction (a semi join on distinct contact ids)."""
    seen = distinct_keys(interactions, "contact_id", "id")
    return contacts.join(seen, "id", "left_semi").select("id", "name", "email")


def unengaged_contacts(contacts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Contacts with no interaction; an anti join that can shuffle, unlike NOT IN."""
    seen = distinct_keys(interactions, "contact_id", "id")
    return contacts.join(seen, "id", "left_anti").select("id", "name", "email")


# --- leads ----------------------------------------------------------------------

def hot_leads(leads: DataFrame, contacts: DataFrame, score: str = "Hot") -> DataFrame:
    """Leads with exactly this score, with the contact's name and email."""
    chosen = leads.where(F.col("lead_score") == score).select("contact_id", "stage", "source")
    people = contacts.select(F.col("id").alias("contact_id"), "name", "email")
    return chosen.join(people, "contact_id", "inner").select("name", "email", "stage", "source")


def _lead_groups(leads: DataFrame, contacts: DataFrame, interactions: DataFrame) -> DataFrame:
    counts = interaction_counts(interactions, "n")
    named = leads.select("contact_id", "lead_score", "stage").join(
        _contact_names(contacts), "contact_id", "inner")
    return (named.join(counts, "contact_id", "left")
            .groupBy("name", "lead_score", "stage")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("interaction_count")))


def lead_overview(leads: DataFrame, contacts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Lead groups by name, score and stage with their lead-interaction pair count.

    Each lead contributes its contact's distinct interaction count, so two
    leads of one contact in a group double it, as the three-table join would.
    """
    return (_lead_groups(leads, contacts, interactions)
            .orderBy(F.col("interaction_count").asc(), "name", "lead_score",
                     F.col("stage").asc_nulls_last()))


def neglected_leads(leads: DataFrame, contacts: DataFrame, interactions: DataFrame,
                    scores: Sequence[str] = ("Hot", "Warm")) -> DataFrame:
    """Lead groups of the chosen scores with no interactions (any stage)."""
    seen = distinct_keys(interactions, "contact_id", "contact_id").withColumn("seen", F.lit(1))
    return (leads.where(F.col("lead_score").isin(list(scores)))
            .join(_contact_names(contacts), "contact_id").join(seen, "contact_id", "left")
            .groupBy("name", "lead_score", "stage").agg(F.count("seen").alias("interaction_count"))
            .where(F.col("interaction_count") == 0))


def recently_touched_leads(leads: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every lead of a known contact, newest update first (null first)."""
    named = leads.join(_contact_names(contacts), "contact_id", "inner")
    return (named.orderBy(*newest_first("updated_at"))
            .select("name", "lead_score", "stage", "updated_at"))


def lead_engagement(leads: DataFrame, contacts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Every lead of a known contact with its contact's interaction count.

    Ordered by lead_score descending as text (Warm, Hot, Cold), then lead id.
    """
    counts = interaction_counts(interactions, "n")
    named = leads.select("id", "contact_id", "lead_score", "stage").join(
        _contact_names(contacts), "contact_id", "inner")
    return (named.join(counts, "contact_id", "left")
            .orderBy(F.col("lead_score").desc_nulls_last(), F.col("id").asc())
            .select("name", "lead_score", "stage",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_interactions")))


def last_interaction_per_contact(interactions: DataFrame) -> DataFrame:
    """The newest interaction of every contact_id in the log."""
    latest = latest_per_key(interactions.where(F.col("contact_id").isNotNull()),
                            ["contact_id"], newest_first("received_at"))
    return latest.select("contact_id", "id", "channel", "received_at")


def contact_360(contacts: DataFrame, leads: DataFrame, customers: DataFrame,
                orders: DataFrame, interactions: DataFrame) -> DataFrame:
    """One row per contact and lead: stage, customer flag, lifetime value, last channel.

    A contact without leads keeps one row; a contact with two customer rows
    doubles its rows. Lifetime value sums all orders of all the contact's
    customer rows (0 when none). Ordered by lifetime value desc, then name.
    """
    last = last_interaction_per_contact(interactions).select(
        "contact_id", F.col("channel").alias("last_channel"))
    lifetime = (orders.groupBy("customer_id").agg(F.sum("amount").alias("value"))
                .join(customers.select(F.col("id").alias("customer_id"), "contact_id"),
                      "customer_id", "inner")
                .groupBy("contact_id")
                .agg(F.sum("value").cast(TOTAL).alias("lifetime")))
    base = contacts.select(F.col("id").alias("contact_id"), "name")
    lead_rows = leads.select("contact_id", F.col("stage").alias("lead_stage"))
    customer_rows = customers.select("contact_id", F.col("id").alias("customer_row"))
    joined = (base.join(lead_rows, "contact_id", "left")
              .join(customer_rows, "contact_id", "left")
              .join(lifetime, "contact_id", "left")
              .join(last, "contact_id", "left"))
    out = joined.select(
        "name", "lead_stage",
        F.col("customer_row").isNotNull().alias("is_customer"),
        F.coalesce(F.col("lifetime"), zero_total()).alias("lifetime_value"),
        "last_channel", "contact_id")
    return (out.orderBy(F.col("lifetime_value").desc(), F.col("name").asc(),
                        F.col("contact_id").asc(), F.col("lead_stage").asc_nulls_first())
            .drop("contact_id"))


# --- customers and orders ---------------------------------------------------------

def _order_mean(orders: DataFrame):
    """Scalar subqueries for the total and the count of all order amounts."""
    stats = orders.agg(F.sum("amount").alias("total"), F.count("amount").alias("n"))
    return stats.select("total").scalar(), stats.select("n").scalar()


def above_average_orders_ranked(orders: DataFrame) -> DataFrame:
    """Orders strictly above the exact mean amount, largest first.

    The mean is a scalar subquery (one value, computed once and broadcast), so
    no join is needed; the comparison ``amount * n > total`` is exact.
    """
    total, n = _order_mean(orders)
    return (orders.where(exceeds_mean(F.col("amount"), total, n))
            .orderBy(F.col("amount").desc(), F.col("id").asc())
            .select("id", "customer_id", "amount", "status"))


def above_average_orders(orders: DataFrame) -> DataFrame:
    """Orders strictly above the exact mean amount, with their description."""
    total, n = _order_mean(orders)
    return (orders.where(exceeds_mean(F.col("amount"), total, n))
            .select("id", "description", "amount"))


def order_vs_average(orders: DataFrame) -> DataFrame:
    """Every order against the mean amount rounded to cents (halves away from zero)."""
    total, n = _order_mean(orders)
    avg = rounded_mean(total, n)
    out = orders.select("id", "description", "amount", avg.alias("avg_amount"))
    out = out.withColumn("diff_from_avg", F.col("amount") - F.col("avg_amount"))
    return out.orderBy(F.col("diff_from_avg").desc(), F.col("id").asc())


def customer_order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per customer as a correlated scalar subquery, zeros included.

    Spark decorrelates the subquery into one aggregate and a left join, so the
    per-row loop of the subquery never happens.
    """
    per_customer = (orders.where(F.col("customer_id") == F.col("c.id").outer())
                    .select(F.count(F.lit(1))).scalar())
    return (customers.alias("c")
            .select(F.col("c.id").alias("id"), F.col("c.contact_id").alias("contact_id"),
                    per_customer.alias("order_count"))
            .orderBy(F.col("order_count").desc(), F.col("id").asc()))


def customer_order_counts_joined(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per customer as a group and a left join, zeros included."""
    counts = orders.groupBy(F.col("customer_id").alias("id")).agg(F.count("id").alias("n"))
    return (customers.select("id", "contact_id").join(counts, "id", "left")
            .select("id", "contact_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count")))


def _customer_means(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.sum("amount").alias("total"),
                                             F.count("amount").alias("n"))


def high_average_customers(orders: DataFrame, min_avg: float | int | str = 100) -> DataFrame:
    """Customer ids whose exact mean amount is above ``min_avg``, by exact mean."""
    threshold = F.lit(str(min_avg)).cast(TOTAL)
    means = _customer_means(orders).where(F.col("total") > threshold * F.col("n").cast("decimal(18,0)"))
    return (means.orderBy(exact_mean(F.col("total"), F.col("n")).desc(), F.col("customer_id").asc())
            .select("customer_id", rounded_mean(F.col("total"), F.col("n")).alias("avg_total")))


def high_average_customers_cte(orders: DataFrame, min_avg: float | int | str = 100) -> DataFrame:
    """The same rows as ``high_average_customers``, ordered by the rounded mean."""
    threshold = F.lit(str(min_avg)).cast(TOTAL)
    means = _customer_means(orders).where(F.col("total") > threshold * F.col("n").cast("decimal(18,0)"))
    out = means.select("customer_id", rounded_mean(F.col("total"), F.col("n")).alias("avg_total"))
    return out.orderBy(F.col("avg_total").desc(), F.col("customer_id").asc())


def customer_tiers(orders: DataFrame, gold: float | int = 500, silver: float | int = 200) -> DataFrame:
    """Lifetime value per customer id with Gold, Silver or Bronze (bounds inclusive)."""
    value = F.col("lifetime_value")
    tier = (F.when(value >= F.lit(str(gold)).cast(TOTAL), "Gold")
            .when(value >= F.lit(str(silver)).cast(TOTAL), "Silver").otherwise("Bronze"))
    totals = orders.groupBy("customer_id").agg(F.sum("amount").cast(TOTAL).alias("lifetime_value"))
    return (totals.select("customer_id", "lifetime_value", tier.alias("tier"))
            .orderBy(value.desc(), F.col("customer_id").asc()))


def order_history(orders: DataFrame, customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Orders of known customers of known contacts, newest first (null first)."""
    owners = customers.select(F.col("id").alias("customer_id"), "contact_id").join(
        _contact_names(contacts), "contact_id", "inner")
    return (orders.join(owners, "customer_id", "inner")
            .orderBy(*newest_first("created_at"))
            .select("name", "description", "amount", "status", "created_at"))


def customer_summary(customers: DataFrame, contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and totals per contact name, split into paid and pending.

    Orders are summed per customer first (partial aggregation handles heavy
    customers), then joined to one row per customer and summed per name. Sums
    over no orders stay null.
    """
    stats = order_stats(orders).withColumnRenamed("customer_id", "id")
    owners = customers.select("id", "contact_id").join(
        _contact_names(contacts), "contact_id", "inner")
    grouped = owners.join(stats, "id", "left").groupBy("name").agg(
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.sum("total_amount").cast(TOTAL).alias("total_amount"),
        F.sum("paid_total").cast(TOTAL).alias("paid_total"),
        F.sum("pending_total").cast(TOTAL).alias("pending_total"))
    return grouped


def big_spenders(customers: DataFrame, contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose paid total is above the mean of the non-null paid totals."""
    paid = (orders.where(F.col("status") == "Paid").groupBy("customer_id")
            .agg(F.sum("amount").cast(TOTAL).alias("paid_total"))
            .withColumnRenamed("customer_id", "id"))
    totals = (customers.select("id", "contact_id")
              .join(_contact_names(contacts), "contact_id", "inner")
              .join(paid, "id", "left"))
    bench = totals.agg(F.sum("paid_total").alias("total"), F.count("paid_total").alias("n"))
    total, n = bench.select("total").scalar(), bench.select("n").scalar()
    return (totals.where(exceeds_mean(F.col("paid_total"), total, n))
            .select("name", "paid_total"))


def latest_order_per_customer(orders: DataFrame, customers: DataFrame,
                              contacts: DataFrame) -> DataFrame:
    """The newest order of each known customer with a known contact.

    The newest order is picked per customer before the joins; which customers
    count does not depend on the order rows, so this equals join-then-pick.
    """
    latest = latest_per_key(orders, ["customer_id"], newest_first("created_at"))
    owners = customers.select(F.col("id").alias("customer_id"), "contact_id").join(
        _contact_names(contacts), "contact_id", "inner")
    return (latest.join(owners, "customer_id", "inner")
            .orderBy(F.col("customer_id").asc())
            .select("customer_id", "name", "description", "amount", "created_at"))


def orders_for_customer(orders: DataFrame, customer_id: int = 42) -> DataFrame:
    """All orders of one customer; the filter is pushed down to the Parquet scan."""
    return orders.where(F.col("customer_id") == F.lit(customer_id).cast("bigint"))


def orders_by_status(orders: DataFrame, status: str = "Paid") -> DataFrame:
    """All orders with exactly this status; the filter is pushed down to the scan."""
    return orders.where(F.col("status") == status)


# --- entry points taking (spark, root) ---------------------------------------------

def run_recent_activity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    crm = Crm.load(spark, root)
    return recent_activity(crm.interactions, crm.contacts, k)


def run_interactions_per_contact(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return interactions_per_contact(crm.contacts, crm.interactions)


def run_silent_contacts(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return silent_contacts(crm.contacts, crm.interactions)


def run_engaged_contacts(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return engaged_contacts(crm.contacts, crm.interactions)


def run_unengaged_contacts(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return unengaged_contacts(crm.contacts, crm.interactions)


def run_hot_leads(spark: SparkSession, root: str, score: str = "Hot") -> DataFrame:
    crm = Crm.load(spark, root)
    return hot_leads(crm.leads, crm.contacts, score)


def run_lead_overview(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return lead_overview(crm.leads, crm.contacts, crm.interactions)


def run_neglected_leads(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return neglected_leads(crm.leads, crm.contacts, crm.interactions)


def run_recently_touched_leads(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return recently_touched_leads(crm.leads, crm.contacts)


def run_lead_engagement(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return lead_engagement(crm.leads, crm.contacts, crm.interactions)


def run_last_interaction_per_contact(spark: SparkSession, root: str) -> DataFrame:
    return last_interaction_per_contact(Crm.load(spark, root).interactions)


def run_contact_360(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return contact_360(crm.contacts, crm.leads, crm.customers, crm.customer_orders,
                       crm.interactions)


def run_above_average_orders_ranked(spark: SparkSession, root: str) -> DataFrame:
    return above_average_orders_ranked(Crm.load(spark, root).customer_orders)


def run_above_average_orders(spark: SparkSession, root: str) -> DataFrame:
    return above_average_orders(Crm.load(spark, root).customer_orders)


def run_order_vs_average(spark: SparkSession, root: str) -> DataFrame:
    return order_vs_average(Crm.load(spark, root).customer_orders)


def run_customer_order_counts(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return customer_order_counts(crm.customers, crm.customer_orders)


def run_customer_order_counts_joined(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return customer_order_counts_joined(crm.customers, crm.customer_orders)


def run_high_average_customers(spark: SparkSession, root: str) -> DataFrame:
    return high_average_customers(Crm.load(spark, root).customer_orders)


def run_high_average_customers_cte(spark: SparkSession, root: str) -> DataFrame:
    return high_average_customers_cte(Crm.load(spark, root).customer_orders)


def run_customer_tiers(spark: SparkSession, root: str) -> DataFrame:
    return customer_tiers(Crm.load(spark, root).customer_orders)


def run_order_history(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return order_history(crm.customer_orders, crm.customers, crm.contacts)


def run_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return customer_summary(crm.customers, crm.contacts, crm.customer_orders)


def run_big_spenders(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return big_spenders(crm.customers, crm.contacts, crm.customer_orders)


def run_latest_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return latest_order_per_customer(crm.customer_orders, crm.customers, crm.contacts)


def run_orders_for_customer(spark: SparkSession, root: str, customer_id: int = 42) -> DataFrame:
    return orders_for_customer(Crm.load(spark, root).customer_orders, customer_id)


def run_orders_by_status(spark: SparkSession, root: str, status: str = "Paid") -> DataFrame:
    return orders_by_status(Crm.load(spark, root).customer_orders, status)

