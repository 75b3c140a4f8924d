"""Integrity rules of the CRM tables, as validation jobs.

Parquet accepts nulls in required columns, repeated keys, dangling references
and off-list categories, so each rule is a DataFrame job that returns the
violating rows. Row rules (not-null, allow-list, range) are one pass over a
table; key rules aggregate ids with partial aggregation; reference rules
first reduce the child column to its distinct values, find the missing
parents among those, and only then go back to the child rows that name them.
``enforce`` turns a non-empty violation report into a failed write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.relational import missing_keys
from larkspur.schema import ALLOWED_VALUES, REFERENCES, REQUIRED, STORED_TABLES

REPORT_COLUMNS = ("table_name", "rule", "row_id", "column_name", "value")

# Tables whose id is promised unique; others (the interaction log) may hold
# exact copies, which count once in row-level rules.
_MAY_HOLD_COPIES = frozenset({"interactions"})


class IntegrityError(RuntimeError):
    """A write was blocked because the data breaks integrity rules."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        detail = ", ".join(f"{rule}: {n}" for rule, n in sorted(self.counts.items()))
        super().__init__(f"integrity rules violated ({detail})")


def _once(df: DataFrame, table: str) -> DataFrame:
    return df.distinct() if table in _MAY_HOLD_COPIES else df


def _explode_flags(df: DataFrame, table: str, flags: list[tuple[str, object, object]]) -> DataFrame:
    """One output row per (row, flagged column); ``flags`` holds (column, condition, value)."""
    entries = [F.when(cond, F.struct(F.lit(col).alias("column_name"),
                                     value.alias("value") if value is not None
                                     else F.lit(None).cast("string").alias("value")))
               for col, cond, value in flags]
    exploded = (df.select(F.col("id").alias("row_id"), F.array(*entries).alias("_hits"))
                .select("row_id", F.explode("_hits").alias("_hit"))
                .where(F.col("_hit").isNotNull())
                .select(F.lit(table).alias("table_name"), "row_id",
                        F.col("_hit.column_name").alias("column_name"),
                        F.col("_hit.value").alias("value")))
    return _once(exploded, table)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Required columns that are null: table_name, row_id, column_name."""
    parts = []
    for table, cols in REQUIRED.items():
        flags = [(c, F.col(c).isNull(), None) for c in cols]
        parts.append(_explode_flags(tables[table], table, flags)
                     .select("table_name", "row_id", "column_name"))
    return _union(parts)


def check_primary_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ids on two or more rows: table_name, row_id, copies."""
    parts = [tables[t].groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1)
             .select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"), "copies")
             for t in STORED_TABLES]
    return _union(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference names no parent id.

    Output: table_name, row_id, column_name, missing_id. The missing keys are
    found among distinct child values first, so the child rows are joined only
    against the (usually tiny) set of missing keys.
    """
    parts = []
    for child, column, parent in REFERENCES:
        missing = missing_keys(tables[child], column, tables[parent]).withColumnRenamed(column, "ref")
        rows = (tables[child].select(F.col("id").alias("row_id"), F.col(column).alias("ref"))
                .join(missing, "ref", "left_semi"))
        parts.append(_once(rows.select(F.lit(child).alias("table_name"), "row_id",
                                       F.lit(column).alias("column_name"),
                                       F.col("ref").alias("missing_id")), child))
    return _union(parts)


def check_one_customer_per_contact(customers: DataFrame) -> DataFrame:
    """Contacts held by two or more customer rows: contact_id, customers."""
    return (customers.groupBy("contact_id").agg(F.count(F.lit(1)).alias("customers"))
            .where(F.col("customers") > 1))


def check_allowed_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Category values outside their allow-list (nulls pass).

    Output: table_name, row_id, column_name, value as stored.
    """
    parts = []
    for table, columns in ALLOWED_VALUES.items():
        flags = [(c, F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)), F.col(c))
                 for c, allowed in columns.items()]
        parts.append(_explode_flags(tables[table], table, flags))
    return _union(parts)


def check_amount_range(orders: DataFrame) -> DataFrame:
    """Orders with a negative amount (zero passes): id, amount."""
    return orders.where(F.col("amount") < 0).select("id", "amount")


def check_unique_email(contacts: DataFrame, contact_imports: DataFrame) -> DataFrame:
    """Emails repeated in contacts, or within one contact import batch.

    Exact match (case and white space count); null emails are ignored.
    Output: scope ('contacts' or the batch id), email, copies.
    """
    stored = (contacts.where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
              .select(F.lit("contacts").alias("scope"), "email", "copies"))
    batches = (contact_imports.where(F.col("email").isNotNull()).groupBy("batch_id", "email")
               .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
               .select(F.col("batch_id").cast("string").alias("scope"), "email", "copies"))
    return stored.unionByName(batches)


def row_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """not_null, allowed_values and range violations, one pass over each table.

    Every row rule of a table is one flag in the same projection; the flags
    that fire are exploded into report rows. Output: table_name, rule,
    row_id, column_name, value (text; null for not_null).
    """
    parts = []
    for table in STORED_TABLES:
        flags = [("not_null", c, F.col(c).isNull(), F.lit(None).cast("string"))
                 for c in REQUIRED.get(table, ())]
        flags += [("allowed_values", c, F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)),
                   F.col(c).cast("string"))
                  for c, allowed in ALLOWED_VALUES.get(table, {}).items()]
        if table == "customer_orders":
            flags.append(("range", "amount", F.col("amount") < 0, F.col("amount").cast("string")))
        if not flags:
            continue
        hits = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                                               value.alias("value")))
                         for rule, col, cond, value in flags])
        exploded = (tables[table].select(F.col("id").alias("row_id"), hits.alias("_hits"))
                    .select("row_id", F.explode("_hits").alias("_hit"))
                    .where(F.col("_hit").isNotNull())
                    .select(F.lit(table).alias("table_name"), F.col("_hit.rule").alias("rule"),
                            "row_id", F.col("_hit.column_name").alias("column_name"),
                            F.col("_hit.value").alias("value")))
        parts.append(_once(exploded, table))
    return _union(parts)


def validate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every rule over the five stored tables, in one shape.

    Columns: table_name, rule, row_id, column_name, value (the offending value
    as text; null for not_null). Row rules take one pass per table; key and
    reference rules aggregate.
    """
    rows = row_rule_violations(tables)
    primary = check_primary_key(tables).select(
        "table_name", F.lit("primary_key").alias("rule"), "row_id",
        F.lit("id").alias("column_name"), F.col("row_id").cast("string").alias("value"))
    foreign = check_foreign_keys(tables).select(
        "table_name", F.lit("foreign_key").alias("rule"), "row_id", "column_name",
        F.col("missing_id").cast("string").alias("value"))
    customers = tables["customers"]
    repeated = check_one_customer_per_contact(customers).select("contact_id")
    one_to_one = (customers.join(repeated, "contact_id", "left_semi")
                  .select(F.lit("customers").alias("table_name"), F.lit("one_to_one").alias("rule"),
                          F.col("id").alias("row_id"), F.lit("contact_id").alias("column_name"),
                          F.col("contact_id").cast("string").alias("value")))
    return _union([rows, primary, foreign, one_to_one])


def violation_counts(violations: DataFrame) -> dict[str, int]:
    """Violations per rule; only this small summary reaches the driver."""
    return {r["rule"]: r["n"] for r in violations.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}


def enforce(violations: DataFrame) -> None:
    """Raise ``IntegrityError`` naming each broken rule when any violation exists."""
    counts = violation_counts(violations)
    if counts:
        raise IntegrityError(counts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
