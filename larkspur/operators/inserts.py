"""Inserts that keep a table's rules.

Rows are judged as if inserted one at a time in order of id: a row that breaks a
rule is refused with the first rule it breaks and blocks no later row. The work is
set-at-a-time: row rules in one projection, references by a join with the keys that no
accepted parent has, and unique keys by the smallest id per key among rows that are otherwise fine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.relational import missing_keys
from larkspur.schema import ALLOWED_VALUES, REFERENCES, REQUIRED, UNIQUE

BROKEN = "broken"


def _broken(rule: str, column: str, cond: Column) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def judged(rows: DataFrame, table: str, parents: Mapping[str, DataFrame],
           stored: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``broken``: the first rule each breaks (rule, column_name), null if accepted.

    Rules in order: not_null, allowed_values (null passes), range, foreign_key
    (``parents`` holds the referenced tables), unique. ``stored`` holds the rows the table
    has already; their unique keys are taken.
    """
    checks = [_broken("not_null", c, F.col(c).isNull()) for c in REQUIRED.get(table, ())]
    checks += [_broken("allowed_values", c, ~F.col(c).isin(list(allowed)))
               for c, allowed in ALLOWED_VALUES.get(table, {}).items()]
    if table == "customer_orders":
        checks.append(_broken("range", "amount", F.col("amount") < 0))
    out, joined = rows, []
    for child, column, parent in REFERENCES:
        if child == table:
            missing = missing_keys(rows, column, parents[parent]).withColumn(f"_no_{parent}", F.lit(True))
            out = out.join(missing, column, "left")
            joined.append(f"_no_{parent}")
            checks.append(_broken("foreign_key", column, F.col(column).isNull() | F.col(f"_no_{parent}")))
    out = out.withColumn(BROKEN, F.coalesce(*checks)).drop(*joined).select(*rows.columns, BROKEN)
    key = UNIQUE.get(table)
    if key is None:
        return out
    claims = out.where(F.col(BROKEN).isNull()).select(key, F.struct(F.lit(1).alias("new"), "id").alias("claim"))
    if stored is not None:
        claims = claims.unionByName(stored.where(F.col(key).isNotNull()).select(
            key, F.struct(F.lit(0).alias("new"), "id").alias("claim")))
    first = claims.groupBy(key).agg(F.min("claim").alias("_first"))
    late = (F.col("_first.new") == 0) | (F.col("_first.id") != F.col("id"))
    return (out.join(first, key, "left")
            .withColumn(BROKEN, F.coalesce(BROKEN, _broken("unique", key, late)))
            .select(*rows.columns, BROKEN))
