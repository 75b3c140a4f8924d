"""Fold duplicate contacts into one, across all tables that refer to them.

The duplicate groups give a map from replaced to surviving contact ids, and the
customers of each group a map of customer ids. Both are written first; every table
then takes its new ids through one join with a map, which is small beside the tables. All
steps are committed once, so a stopped merge goes on with the groups it began with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.maintenance import update_where
from larkspur.plans.checks import stored_tables
from larkspur.plans.identity import contact_duplicate_groups
from larkspur.plans.load import table_once
from larkspur.session import DEFAULT_NOW, as_utc, run_dir
from larkspur.sources.tables import Crm


def _first_known(column: str):
    """The value of ``column`` of the smallest id that has one."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct("id", column)))[column]


def _with_new_ids(table: DataFrame, ids: DataFrame, column: str, now: dt.datetime) -> DataFrame:
    """The table with replaced ids in ``column`` taken from ``ids``; changed rows are stamped if they can be."""
    moved = table.join(ids.select(F.col("old_id").alias(column), "new_id"), column, "left")
    return update_where(moved, F.col("new_id").isNotNull(), {column: F.col("new_id")}, now).select(table.columns)


def merge_duplicate_contacts(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                             now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Merge every group of duplicate contacts into its smallest id and write the five tables.

    The survivor keeps its name, email and created_at, and takes a missing company or phone from
    the smallest id that has one. Interactions, leads and customers move to it; of
    several customers the smallest id stays and takes over the orders. Contacts in
    no group keep all their rows as they are. Under ``target`` stand the tables, duplicate_groups,
    and replaced_contacts and replaced_customers (old_id, new_id). Returns one row per
    group: contact_id, merged, company, phone, interactions, leads, customer_id, orders.
    """
    now, contacts, customers = as_utc(now), tables["contacts"], tables["customers"]
    groups = table_once(spark, f"{target}/duplicate_groups",
                        lambda: contact_duplicate_groups(contacts).select("contact_id", "group_id"))
    people = table_once(spark, f"{target}/replaced_contacts", lambda: groups.where("contact_id <> group_id").select(
        F.col("contact_id").alias("old_id"), F.col("group_id").alias("new_id")))

    def customer_ids() -> DataFrame:
        owned = customers.join(groups, "contact_id").select("group_id", F.col("id").alias("old_id"))
        kept = owned.groupBy("group_id").agg(F.min("old_id").alias("new_id"))
        return owned.join(kept, "group_id").where("old_id <> new_id").select("old_id", "new_id")

    accounts = table_once(spark, f"{target}/replaced_customers", customer_ids)

    def merged_contacts() -> DataFrame:
        known = contacts.join(groups, F.col("id") == F.col("contact_id")).groupBy(F.col("group_id").alias("id")).agg(
            _first_known("company").alias("known_company"), _first_known("phone").alias("known_phone"))
        kept = contacts.join(people.select(F.col("old_id").alias("id")), "id", "left_anti").join(known, "id", "left")
        gained = ((F.col("company").isNull() & F.col("known_company").isNotNull())
                  | (F.col("phone").isNull() & F.col("known_phone").isNotNull()))
        return update_where(kept, gained, {"company": F.coalesce("company", "known_company"),
                                           "phone": F.coalesce("phone", "known_phone")}, now).select(contacts.columns)

    def merged_customers() -> DataFrame:
        kept = customers.join(accounts.select(F.col("old_id").alias("id")), "id", "left_anti")
        return _with_new_ids(kept, people, "contact_id", now)

    steps = {"contacts": merged_contacts, "customers": merged_customers,
             "interactions": lambda: _with_new_ids(tables["interactions"], people, "contact_id", now),
             "leads": lambda: _with_new_ids(tables["leads"], people, "contact_id", now),
             "customer_orders": lambda: _with_new_ids(tables["customer_orders"], accounts, "customer_id", now)}
    after = {name: table_once(spark, f"{target}/{name}", build) for name, build in steps.items()}
    return merged_groups(groups, after)


def merged_groups(groups: DataFrame, after: dict[str, DataFrame]) -> DataFrame:
    """What every survivor holds after the merge, each table counted before it is joined."""
    sizes = groups.groupBy(F.col("group_id").alias("contact_id")).agg((F.count(F.lit(1)) - 1).alias("merged"))

    def per_survivor(name: str, *counts) -> DataFrame:
        return after[name].join(sizes.select("contact_id"), "contact_id", "left_semi").groupBy("contact_id").agg(*counts)

    owned = per_survivor("customers", F.min("id").alias("customer_id"))
    bought = after["customer_orders"].join(owned.select("customer_id"), "customer_id", "left_semi").groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (sizes.join(after["contacts"].select(F.col("id").alias("contact_id"), "company", "phone"), "contact_id")
            .join(per_survivor("interactions", F.countDistinct("id").alias("interactions")), "contact_id", "left")
            .join(per_survivor("leads", F.count(F.lit(1)).alias("leads")), "contact_id", "left")
            .join(owned, "contact_id", "left").join(bought, "customer_id", "left")
            .select("contact_id", "merged", "company", "phone", F.coalesce("interactions", F.lit(0)).alias("interactions"),
                    F.coalesce("leads", F.lit(0)).alias("leads"), "customer_id",
                    F.coalesce("orders", F.lit(0)).alias("orders")))


def run_merge_duplicate_contacts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return merge_duplicate_contacts(spark, stored_tables(Crm.load(spark, root)),
                                    target or run_dir(spark, "merge_duplicate_contacts"))
