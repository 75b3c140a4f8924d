"""Validation jobs over stored tables, with (spark, root) entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import integrity
from larkspur.schema import MAX_MONEY, STORED_TABLES, TOTAL
from larkspur.functions.money import round_cents
from larkspur.session import run_dir
from larkspur.sources.commits import write_table_once
from larkspur.sources.tables import Crm


def stored_tables(crm: Crm) -> dict[str, DataFrame]:
    return {name: getattr(crm, name) for name in STORED_TABLES}


def coerce_import_amounts(order_imports: DataFrame) -> DataFrame:
    """Imported amounts as money: rounded half away from zero, with a verdict.

    verdict is missing (null amount), too_large (rounded magnitude above
    99,999,999.99) or ok; the converted amount is null unless ok.
    """
    rounded = round_cents(F.col("amount"))
    verdict = (F.when(F.col("amount").isNull(), "missing")
               .when(F.abs(rounded) > F.lit(MAX_MONEY).cast(TOTAL), "too_large")
               .otherwise("ok"))
    return (order_imports.select("row_id", rounded.alias("_rounded"), verdict.alias("verdict"))
            .select("row_id", F.when(F.col("verdict") == "ok", F.col("_rounded").cast("decimal(10,2)"))
                    .alias("amount"), "verdict"))


def write_report(spark: SparkSession, violations: DataFrame, path: str) -> DataFrame:
    """Write a violation report and read it back (cutting the lineage)."""
    violations.write.parquet(path)
    return spark.read.parquet(path)


def enforce_rules(spark: SparkSession, tables: dict[str, DataFrame], report: str) -> None:
    """Write every violation to ``report`` once, and raise ``IntegrityError`` if there is any.

    Besides the rules of ``integrity.validate``, no two contacts may share an email.
    """
    contacts = tables["contacts"]
    repeated = contacts.groupBy("email").count().where("count > 1 AND email IS NOT NULL").select("email")
    emails = contacts.join(repeated, "email", "left_semi").select(
        F.lit("contacts").alias("table_name"), F.lit("unique").alias("rule"), F.col("id").alias("row_id"),
        F.lit("email").alias("column_name"), F.col("email").alias("value"))
    integrity.enforce(write_table_once(spark, integrity.validate(tables).unionByName(emails), report))


def validate_and_write(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                       report: str) -> None:
    """Write the tables under ``target`` only if they keep every rule.

    The violation report is written to ``report`` first; any violation fails
    the load with ``IntegrityError`` naming the rules, and no table is written. A rerun
    after a stop goes on with the tables that are not written yet.
    """
    enforce_rules(spark, tables, report)
    for name in STORED_TABLES:
        write_table_once(spark, tables[name], f"{target}/{name}")


def run_validate_crm(spark: SparkSession, root: str) -> DataFrame:
    """Validate the stored tables and return the written violation report."""
    report = f"{run_dir(spark, 'validate_crm')}/violations"
    return write_report(spark, integrity.validate(stored_tables(Crm.load(spark, root))), report)


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(stored_tables(Crm.load(spark, root)))


def run_check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_key(stored_tables(Crm.load(spark, root)))


def run_check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(stored_tables(Crm.load(spark, root)))


def run_check_one_customer_per_contact(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_one_customer_per_contact(Crm.load(spark, root).customers)


def run_check_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_allowed_values(stored_tables(Crm.load(spark, root)))


def run_check_amount_range(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_amount_range(Crm.load(spark, root).customer_orders)


def run_check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    return integrity.check_unique_email(crm.contacts, crm.contact_imports)


def run_coerce_import_amounts(spark: SparkSession, root: str) -> DataFrame:
    return coerce_import_amounts(Crm.load(spark, root).order_imports)
