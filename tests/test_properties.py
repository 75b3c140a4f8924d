"""Laws the reports keep with each other, and exact money rounding against Python's decimal."""

import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larkspur.functions.money import exceeds_mean, rounded_mean
from larkspur.plans import reports as R
from larkspur.sources.tables import Crm
from tests.conftest import data_root, rows_of, same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_engaged_and_unengaged_split_the_contacts(spark, folder):
    crm = Crm.load(spark, data_root(folder))
    engaged = {r.id for r in R.engaged_contacts(crm.contacts, crm.interactions).collect()}
    unengaged = {r.id for r in R.unengaged_contacts(crm.contacts, crm.interactions).collect()}
    everyone = {r.id for r in crm.contacts.select("id").collect()}
    assert engaged | unengaged == everyone and not engaged & unengaged


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlated_and_joined_order_counts_agree(spark, folder):
    crm = Crm.load(spark, data_root(folder))
    a = R.customer_order_counts(crm.customers, crm.customer_orders)
    b = R.customer_order_counts_joined(crm.customers, crm.customer_orders)
    assert same_rows(rows_of(a), rows_of(b.select("id", "contact_id", "order_count")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_high_average_forms_hold_the_same_rows(spark, folder):
    orders = Crm.load(spark, data_root(folder)).customer_orders
    assert same_rows(rows_of(R.high_average_customers(orders)),
                     rows_of(R.high_average_customers_cte(orders)))


def half_away(total: decimal.Decimal, n: int) -> decimal.Decimal:
    mean = total / decimal.Decimal(n)
    return mean.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


# Amounts in cents within the range of a decimal(10,2) money column.
cents = st.integers(min_value=-9_999_999_999, max_value=9_999_999_999)


@settings(max_examples=60, deadline=None)
@given(st.lists(cents, min_size=1, max_size=30))
def test_rounded_mean_is_exact(spark, values):
    decimal.getcontext().prec = 60
    amounts = [decimal.Decimal(v).scaleb(-2) for v in values]
    total, n = sum(amounts), len(amounts)
    df = spark.createDataFrame([(str(total), n)], "total string, n bigint").select(
        F.col("total").cast("decimal(20,2)").alias("total"), "n")
    got = df.select(rounded_mean(F.col("total"), F.col("n")).alias("m"),
                    exceeds_mean(F.lit(str(amounts[0])).cast("decimal(10,2)"),
                                 F.col("total"), F.col("n")).alias("above")).first()
    assert got.m == half_away(total, n)
    assert got.above == (amounts[0] * n > total)
