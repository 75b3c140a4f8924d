"""Checked inserts: a clean copy of the stored tables, and new contacts from imports.

Both jobs commit every written table once (``larkspur.sources.commits``), so a
run that was stopped goes on where it stood when started again with the same target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from larkspur.operators import maintenance as M
from larkspur.operators.inserts import BROKEN, judged
from larkspur.operators.relational import distinct_by_id
from larkspur.plans.checks import enforce_rules, stored_tables
from larkspur.plans.load import table_once
from larkspur.schema import SCHEMAS, STORED_TABLES
from larkspur.session import DEFAULT_NOW, run_dir
from larkspur.sources.commits import commit, committed
from larkspur.sources.tables import Crm, read_table


def _read_judged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The judged rows of one table; a filter on ``accepted`` reads only that part's files."""
    extra = [StructField("rule", StringType()), StructField("accepted", BooleanType())]
    return spark.read.schema(StructType(list(SCHEMAS[name].fields) + extra)).parquet(folder)


def load_clean_crm(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Insert the rows of the five stored tables into an empty CRM, refusing those that break a rule.

    Tables go in parents first, rows by id. A refused row counts as absent, so
    it takes its children along and does not take its email or contact from a
    later row. Copies of an interaction are one row. Each table is written once under
    ``target``, accepted and refused rows in folders of their own; ``accepted_tables``
    reads the result. The accepted tables are checked against every rule before the job ends.
    Returns the refused rows: table_name, row_id, rule.
    """
    accepted, refused = {}, []
    for name in STORED_TABLES:
        verdicts = judged(tables[name], name, accepted).select(
            *SCHEMAS[name].names, F.col(f"{BROKEN}.rule").alias("rule"), F.col(BROKEN).isNull().alias("accepted"))
        if name == "interactions":  # moved by id before copies are dropped, so that only small parts are sorted
            verdicts = distinct_by_id(verdicts.repartition("id"))
        written = _read_judged(spark, commit(spark, verdicts, target, name, split_by="accepted"), name)
        accepted[name] = written.where("accepted").drop("rule", "accepted")
        refused.append(written.where("NOT accepted").select(F.lit(name).alias("table_name"),
                                                            F.col("id").alias("row_id"), "rule"))
    enforce_rules(spark, accepted, f"{target}/violations")
    return reduce(DataFrame.unionByName, refused)


def accepted_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The clean tables that ``load_clean_crm`` wrote under ``target``."""
    return {name: _read_judged(spark, committed(spark, target, name), name).where("accepted").drop("rule", "accepted")
            for name in STORED_TABLES}


def insert_new_contacts(spark: SparkSession, contacts: DataFrame, imports: DataFrame, target: str) -> DataFrame:
    """Insert imported contacts one by one, in order of (loaded_at, row_id); never change an existing one.

    A row is refused for a missing_name, a missing_email or a repeated_email (a
    contact or a row accepted before it has it). Only the added contacts are written, under
    ``target``; ``contacts`` with them is the new table. Returns row_id, reason (null if
    accepted) and the new contact's id.
    """
    def insert() -> DataFrame:
        fresh = M.first_new_contacts(contacts, imports).withColumns(
            {"created_at": F.col("loaded_at"), "updated_at": F.col("loaded_at")})
        return M.rows_to_insert(contacts, fresh, "contacts", DEFAULT_NOW, order=["loaded_at", "row_id"],
                                keep=["row_id"])

    added = table_once(spark, f"{target}/contacts_added", insert)
    reason = (F.when(F.col("name").isNull(), "missing_name").when(F.col("email").isNull(), "missing_email")
              .when(F.col("id").isNull(), "repeated_email"))
    return (imports.join(added.select("row_id", "id"), "row_id", "left")
            .select("row_id", reason.alias("reason"), "id"))


def run_load_clean_crm(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return load_clean_crm(spark, stored_tables(Crm.load(spark, root)), target or run_dir(spark, "load_clean_crm"))


def run_insert_new_contacts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return insert_new_contacts(spark, read_table(spark, root, "contacts"), read_table(spark, root, "contact_imports"),
                               target or run_dir(spark, "insert_new_contacts"))
