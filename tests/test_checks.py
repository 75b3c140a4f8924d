"""Validation jobs against their reference SQL, and the write guard."""

import pytest
from pyspark.sql import functions as F

from larkspur.operators import integrity
from larkspur.plans import checks as C
from larkspur.plans.reference_sql import reference_sql
from tests.conftest import data_root, duck, rows_of, same_rows, sql_rows

CHECKS = {
    "check_not_null": C.run_check_not_null,
    "check_primary_key": C.run_check_primary_key,
    "check_foreign_keys": C.run_check_foreign_keys,
    "check_one_customer_per_contact": C.run_check_one_customer_per_contact,
    "check_allowed_values": C.run_check_allowed_values,
    "check_amount_range": C.run_check_amount_range,
    "check_unique_email": C.run_check_unique_email,
    "coerce_import_amounts": C.run_coerce_import_amounts,
    "validate_crm": C.run_validate_crm,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_check_matches_reference_sql(spark, name, folder):
    root = data_root(folder)
    df = CHECKS[name](spark, root)
    cols, expected = sql_rows(duck(root), reference_sql(name))
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)


def test_each_rule_finds_planted_faults(spark):
    # Made-up tables with one deliberate fault per rule.
    contacts = spark.createDataFrame(
        [(1, "A", "a@x"), (2, None, "b@x"), (2, "C", "c@x")], "id bigint, name string, email string")
    interactions = spark.createDataFrame(
        [(10, 1, "Email"), (10, 1, "Email"), (11, 9, "email"), (12, 1, None)],
        "id bigint, contact_id bigint, channel string")
    leads = spark.createDataFrame([(5, 1, "Hot", "Won")],
                                  "id bigint, contact_id bigint, lead_score string, stage string")
    customers = spark.createDataFrame([(7, 1, "Active"), (8, 1, "Gone")],
                                      "id bigint, contact_id bigint, status string")
    orders = spark.createDataFrame(
        [(20, 7, "0.00", "Paid"), (21, 99, "-0.01", "Paid")],
        "id bigint, customer_id bigint, amount string, status string").withColumn(
        "amount", F.col("amount").cast("decimal(10,2)"))
    tables = {"contacts": contacts, "interactions": interactions, "leads": leads,
              "customers": customers, "customer_orders": orders}
    found = {(r.table_name, r.rule, r.row_id, r.column_name, r.value)
             for r in integrity.validate(tables).collect()}
    assert found == {
        ("contacts", "not_null", 2, "name", None),
        ("contacts", "primary_key", 2, "id", "2"),
        ("interactions", "primary_key", 10, "id", "10"),
        ("interactions", "foreign_key", 11, "contact_id", "9"),
        ("customer_orders", "foreign_key", 21, "customer_id", "99"),
        ("customers", "one_to_one", 7, "contact_id", "1"),
        ("customers", "one_to_one", 8, "contact_id", "1"),
        ("interactions", "allowed_values", 11, "channel", "email"),
        ("customers", "allowed_values", 8, "status", "Gone"),
        ("customer_orders", "range", 21, "amount", "-0.01"),
    }
    with pytest.raises(integrity.IntegrityError, match="one_to_one"):
        integrity.enforce(integrity.validate(tables))


def test_write_guard_writes_nothing_on_a_violation(spark, tmp_path):
    # Made-up clean tables; the broken copy gets an off-list stage.
    contacts = spark.createDataFrame([(1, "A", "a@x"), (2, "B", "b@x")],
                                     "id bigint, name string, email string")
    interactions = spark.createDataFrame([(10, 1, "Email"), (11, 2, None)],
                                         "id bigint, contact_id bigint, channel string")
    leads = spark.createDataFrame([(5, 1, "Hot", "Won")],
                                  "id bigint, contact_id bigint, lead_score string, stage string")
    customers = spark.createDataFrame([(7, 1, "Active")], "id bigint, contact_id bigint, status string")
    orders = spark.createDataFrame([(20, 7, "0.00", "Paid")],
                                   "id bigint, customer_id bigint, amount string, status string"
                                   ).withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    clean = {"contacts": contacts, "interactions": interactions, "leads": leads,
             "customers": customers, "customer_orders": orders}
    C.validate_and_write(spark, clean, str(tmp_path / "ok"), str(tmp_path / "ok_report"))
    assert (tmp_path / "ok" / "customer_orders").exists()
    broken = dict(clean, leads=leads.withColumn("stage", F.lit("won")))
    with pytest.raises(integrity.IntegrityError, match="allowed_values"):
        C.validate_and_write(spark, broken, str(tmp_path / "bad"), str(tmp_path / "bad_report"))
    assert not (tmp_path / "bad").exists() and (tmp_path / "bad_report").exists()
