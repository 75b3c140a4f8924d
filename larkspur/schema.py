"""Declared schemas and rules of the CRM tables.

Parquet does not enforce NOT NULL, keys, references or CHECK rules, so every
rule lives here as data and the validation jobs in
``larkspur.operators.integrity`` apply it.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampType)

MONEY = DecimalType(10, 2)          # stored order amounts
TOTAL = DecimalType(20, 2)          # sums of amounts
MEAN = DecimalType(14, 2)           # rounded means of amounts
IMPORT_MONEY = DecimalType(14, 3)   # amounts as they arrive in order imports


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "contacts": _schema(("id", LongType()), ("name", StringType()), ("email", StringType()),
                        ("company", StringType()), ("phone", StringType()),
                        ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "interactions": _schema(("id", LongType()), ("contact_id", LongType()),
                            ("channel", StringType()), ("notes", StringType()),
                            ("received_at", TimestampType())),
    "leads": _schema(("id", LongType()), ("contact_id", LongType()), ("lead_score", StringType()),
                     ("stage", StringType()), ("source", StringType()),
                     ("created_at", TimestampType()), ("updated_at", TimestampType())),
    "stage_moves": _schema(("move_id", LongType()), ("contact_id", LongType()),
                           ("new_stage", StringType()), ("moved_at", TimestampType())),
    "customers": _schema(("id", LongType()), ("contact_id", LongType()), ("since", DateType()),
                         ("status", StringType()), ("created_at", TimestampType())),
    "customer_orders": _schema(("id", LongType()), ("customer_id", LongType()),
                               ("description", StringType()), ("amount", MONEY),
                               ("status", StringType()), ("created_at", TimestampType()),
                               ("updated_at", TimestampType())),
    "contact_imports": _schema(("row_id", LongType()), ("batch_id", LongType()),
                               ("name", StringType()), ("email", StringType()),
                               ("company", StringType()), ("phone", StringType()),
                               ("loaded_at", TimestampType())),
    "lead_imports": _schema(("row_id", LongType()), ("batch_id", LongType()),
                            ("email", StringType()), ("lead_score", StringType()),
                            ("stage", StringType()), ("source", StringType()),
                            ("loaded_at", TimestampType())),
    "order_imports": _schema(("row_id", LongType()), ("batch_id", LongType()),
                             ("email", StringType()), ("description", StringType()),
                             ("amount", IMPORT_MONEY), ("status", StringType()),
                             ("loaded_at", TimestampType())),
    "lead_stage_log": _schema(("change_id", LongType()), ("lead_id", LongType()),
                              ("old_stage", StringType()), ("new_stage", StringType()),
                              ("changed_at", TimestampType())),
    "order_status_reports": _schema(("report_id", LongType()), ("order_id", LongType()),
                                    ("status", StringType()), ("reported_at", TimestampType())),
}

# The five stored tables, parents before children.
STORED_TABLES = ("contacts", "interactions", "leads", "customers", "customer_orders")

# Allow-lists of the category columns, matched exactly and case-sensitively.
CHANNELS = ("Email", "Telegram", "Slack", "Phone", "Meeting")
LEAD_SCORES = ("Hot", "Warm", "Cold")
LEAD_STAGES = ("New", "Contacted", "Qualified", "Won", "Lost")
CUSTOMER_STATUSES = ("Active", "Paused", "Churned")
ORDER_STATUSES = ("Pending", "Paid", "Refunded")

ALLOWED_VALUES: dict[str, dict[str, tuple[str, ...]]] = {
    "interactions": {"channel": CHANNELS},
    "leads": {"lead_score": LEAD_SCORES, "stage": LEAD_STAGES},
    "customers": {"status": CUSTOMER_STATUSES},
    "customer_orders": {"status": ORDER_STATUSES},
}

# Columns that must hold a value (ids are checked by the primary-key rule).
REQUIRED: dict[str, tuple[str, ...]] = {
    "contacts": ("name", "email"),
    "interactions": ("contact_id",),
    "leads": ("contact_id", "lead_score", "stage"),
    "customers": ("contact_id", "status"),
    "customer_orders": ("customer_id", "amount", "status"),
}

# Columns in which no value may occur twice (besides ids).
UNIQUE: dict[str, str] = {"contacts": "email", "customers": "contact_id"}

# Foreign keys as (child table, column, parent table); parents are keyed by id.
REFERENCES: tuple[tuple[str, str, str], ...] = (
    ("interactions", "contact_id", "contacts"),
    ("leads", "contact_id", "contacts"),
    ("customers", "contact_id", "contacts"),
    ("customer_orders", "customer_id", "customers"),
)

# Largest value a NUMERIC(10,2) money column holds.
MAX_MONEY = "99999999.99"

# Defaults of columns an insert may leave out.
DEFAULT_LEAD_STAGE = "New"
DEFAULT_CUSTOMER_STATUS = "Active"
DEFAULT_ORDER_STATUS = "Pending"

# Column defaults of an insert that leaves the column out: a constant, or
# NOW (the batch's one timestamp) or TODAY (its UTC date). An explicit null
# in the batch is kept, not defaulted.
NOW = "now"
TODAY = "today"
DEFAULTS: dict[str, dict[str, str]] = {
    "contacts": {"created_at": NOW, "updated_at": NOW},
    "interactions": {"received_at": NOW},
    "leads": {"stage": DEFAULT_LEAD_STAGE, "created_at": NOW, "updated_at": NOW},
    "customers": {"since": TODAY, "status": DEFAULT_CUSTOMER_STATUS, "created_at": NOW},
    "customer_orders": {"status": DEFAULT_ORDER_STATUS, "created_at": NOW, "updated_at": NOW},
}
