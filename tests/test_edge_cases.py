"""Money bounds, ties and null times on small made-up tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from larkspur.plans import reports as R

ORDER_SCHEMA = ("id bigint, customer_id bigint, description string, amount string, status string, "
                "created_at timestamp, updated_at timestamp")


def orders_of(spark, rows):
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    return df.withColumn("amount", F.col("amount").cast("decimal(10,2)"))


def test_mean_rounds_once_not_twice(spark):
    # 10,000 orders of 0.01 and 10,001 of 0.00: the mean is just below half a cent.
    df = (spark.range(0, 20001)
          .select(F.col("id"), F.lit(1).cast("bigint").alias("customer_id"),
                  F.lit(None).cast("string").alias("description"),
                  F.when(F.col("id") < 10000, F.lit("0.01")).otherwise(F.lit("0.00"))
                  .cast("decimal(10,2)").alias("amount"),
                  F.lit("Paid").alias("status"), F.lit(None).cast("timestamp").alias("created_at"),
                  F.lit(None).cast("timestamp").alias("updated_at")))
    first = R.order_vs_average(df).first()
    assert first.avg_amount == Decimal("0.00")


def test_tier_bounds_are_inclusive(spark):
    rows = [(i, i, None, amount, "Paid", None, None)
            for i, amount in enumerate(["199.99", "200.00", "499.99", "500.00"], start=1)]
    tiers = {r.customer_id: r.tier for r in R.customer_tiers(orders_of(spark, rows)).collect()}
    assert tiers == {1: "Bronze", 2: "Silver", 3: "Silver", 4: "Gold"}


def test_mean_threshold_is_strict(spark):
    rows = [(1, 1, None, "100.00", "Paid", None, None), (2, 1, None, "100.00", "Paid", None, None),
            (3, 2, None, "100.00", "Paid", None, None), (4, 2, None, "100.00", "Paid", None, None),
            (5, 2, None, "100.01", "Paid", None, None)]
    kept = [(r.customer_id, r.avg_total)
            for r in R.high_average_customers(orders_of(spark, rows)).collect()]
    assert kept == [(2, Decimal("100.00"))]


def test_null_time_counts_as_newest_and_ties_go_to_the_higher_id(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, 1, "a", "1.00", "Paid", t, t), (2, 1, "b", "1.00", "Paid", t, t),
            (3, 2, "c", "1.00", "Paid", None, t), (4, 2, "d", "1.00", "Paid", t, t)]
    orders = orders_of(spark, rows)
    customers = spark.createDataFrame([(1, 10), (2, 20)], "id bigint, contact_id bigint")
    contacts = spark.createDataFrame([(10, "X"), (20, "Y")], "id bigint, name string")
    latest = {r.customer_id: r.description
              for r in R.latest_order_per_customer(orders, customers, contacts).collect()}
    assert latest == {1: "b", 2: "c"}


def test_no_orders_gives_empty_reports_without_errors(spark):
    empty = orders_of(spark, [])
    assert R.above_average_orders_ranked(empty).count() == 0
    assert R.order_vs_average(empty).count() == 0
    assert R.above_average_orders(empty).count() == 0


def test_mean_of_a_text_column_is_refused_up_front(spark):
    import pytest
    from larkspur.operators.relational import exact_means
    leads = spark.createDataFrame([(1, "Hot")], "contact_id bigint, lead_score string")
    with pytest.raises(TypeError, match="lead_score"):
        exact_means(leads, ["contact_id"], "lead_score")
    orders = orders_of(spark, [(1, 1, None, "1.00", "Paid", None, None),
                               (2, 1, None, "2.01", "Paid", None, None),
                               (3, 1, None, None, "Paid", None, None)])
    row = exact_means(orders, ["customer_id"], "amount").first()
    assert (row.n, row.total, row.mean) == (2, Decimal("3.01"), Decimal("1.51"))


def test_update_where_stamps_every_matched_row(spark):
    from larkspur.operators import maintenance as M
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    now = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    leads = spark.createDataFrame([(1, 3, "New", t), (2, 3, "Won", t), (3, 4, "New", t)],
                                  "id bigint, contact_id bigint, stage string, updated_at timestamp")
    moved = M.update_where(leads, F.col("contact_id") == 3, {"stage": F.lit("Won")}, now)
    out = {r.id: (r.stage, r.updated_at.replace(tzinfo=dt.timezone.utc)) for r in moved.collect()}
    assert out == {1: ("Won", now), 2: ("Won", now), 3: ("New", t)}
    unchanged = M.update_where(leads, F.col("contact_id") == 5, {"stage": F.lit("Lost")}, now)
    assert sorted(rows_of_leads(unchanged)) == sorted(rows_of_leads(leads))


def rows_of_leads(df):
    return [tuple(r) for r in df.collect()]
