"""Probable duplicate people among the contacts.

Two contacts are linked when their emails are equal after trimming and
lower-casing, or when both carry the same phone; a duplicate group is a
connected component of those links, however long the chain. Keys link as
stars (see ``larkspur.operators.graph``), so a phone shared by a large share
of the table costs one edge per contact, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import email_key
from larkspur.operators.graph import connected_components, star_edges
from larkspur.sources.tables import Crm


def contact_links(contacts: DataFrame) -> DataFrame:
    """Edges (a, b) between contacts sharing an email key or an exact phone."""
    nodes = contacts.select("id", email_key(F.col("email")).alias("email_key"), "phone")
    return star_edges(nodes, "id", "email_key").unionByName(star_edges(nodes, "id", "phone"))


def contact_duplicate_groups(contacts: DataFrame) -> DataFrame:
    """Every contact in a group of two or more: contact_id, group_id (smallest id), group_size."""
    groups = connected_components(contact_links(contacts))
    return groups.select(F.col("node").alias("contact_id"), F.col("root").alias("group_id"),
                         F.col("size").alias("group_size"))


def run_contact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return contact_duplicate_groups(Crm.load(spark, root).contacts)
