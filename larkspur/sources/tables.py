"""Reading and writing the CRM tables as Parquet.

Tables are read under their declared schema, so column pruning and filter
pushdown reach the Parquet scan and a renamed or retyped column is caught
before any row is read (``strict_scan``). Jobs write their results to new
locations (``larkspur.sources.commits``); stored tables are never updated in
place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larkspur.schema import SCHEMAS

# Footers read at the same time.
FOOTER_JOBS = 16


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under its declared schema (no footer inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def schema_problems(stored: StructType, declared: StructType) -> list[str]:
    """Differences that make a stored schema unreadable as the declared one."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored_types[field.name].simpleString()},"
                            f" declared {field.dataType.simpleString()}")
    return problems


def strict_scan(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Check a stored table's schema against the declared one, then read it.

    The footer of every file is checked, each by a Spark task of its own, since
    a column can be absent from some files only. It fails on a missing column or
    one of another type, before any row is read.
    """
    files = spark.read.schema(declared).parquet(path).inputFiles()
    with ThreadPoolExecutor(FOOTER_JOBS) as jobs:
        for file, schema in zip(files, jobs.map(lambda f: spark.read.parquet(f).schema, files)):
            problems = schema_problems(schema, declared)
            if problems:
                raise SchemaMismatch(f"{file}: " + "; ".join(problems))
    return spark.read.schema(declared).parquet(path)


@dataclass
class Crm:
    """The CRM tables of one data set, each a lazily read DataFrame."""

    contacts: DataFrame
    interactions: DataFrame
    leads: DataFrame
    customers: DataFrame
    customer_orders: DataFrame
    stage_moves: DataFrame
    contact_imports: DataFrame
    lead_imports: DataFrame
    order_imports: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Crm":
        return cls(**{f.name: read_table(spark, root, f.name) for f in fields(cls)})
