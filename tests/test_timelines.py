"""Timeline reports against their reference SQL, and on small made-up histories."""

import random

import pytest
from pyspark.sql import functions as F

from larkspur.operators.relational import last_known_in_order
from larkspur.plans import timelines as T
from larkspur.plans.reference_sql import reference_sql
from tests.conftest import data_root, duck, rows_of, same_rows, sql_rows

REPORTS = {
    "paid_order_attribution": T.run_paid_order_attribution,
    "lead_stage_durations": T.run_lead_stage_durations,
    "order_status_changes": T.run_order_status_changes,
    "revenue_by_payment_month": T.run_revenue_by_payment_month,
    "contact_lifecycle": T.run_contact_lifecycle,
    "monthly_pipeline": T.run_monthly_pipeline,
    "interaction_response_gaps": T.run_interaction_response_gaps,
    "lead_response_times": T.run_lead_response_times,
    "contact_versions": T.run_contact_versions,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, name, folder):
    root = data_root(folder)
    df = REPORTS[name](spark, root)
    cols, expected = sql_rows(duck(root), reference_sql(name))
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)


def test_last_known_value_crosses_partitions(spark):
    # Key 1 holds most rows and only few values, so some partitions know none of their own.
    rnd = random.Random(3)
    rows = [(1, t, t if t % 97 == 5 else None) for t in range(600)]
    rows += [(k, t, rnd.choice([None, t])) for k in range(2, 30) for t in range(6)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint").repartition(5)
    got = last_known_in_order(df, "k", ["t"], "v", "known", partitions=7)
    expected, known = {}, {}
    for k, t, v in sorted(rows, key=lambda r: r[:2]):
        known[k] = v if v is not None else known.get(k)
        expected[(k, t)] = known[k]
    assert {(r.k, r.t): r.known for r in got.collect()} == expected


def test_attribution_of_ties_and_missing_times(spark):
    def at(day):
        return f"CAST({f'TIMESTAMP' + repr(f'2024-01-{day:02} 00:00:00') if day else 'NULL'} AS TIMESTAMP)"

    # Made-up contact 1: two interactions at the same time, one off the list, one without a time.
    touches = spark.sql("SELECT * FROM VALUES " + ", ".join(
        f"({i}L, 1L, '{channel}', {at(day)})" for i, channel, day in
        [(1, "Email", 2), (2, "Phone", 5), (3, "Slack", 5), (3, "Slack", 5), (4, "sms", 6), (5, "Email", 0)])
        + " AS t(id, contact_id, channel, received_at)")
    orders = spark.sql("SELECT id, 9L AS customer_id, 'Paid' AS status, CAST(1 AS DECIMAL(10,2)) AS amount, created_at FROM VALUES "
                       + ", ".join(f"({i}L, {at(day)})" for i, day in [(1, 1), (2, 2), (3, 5), (4, 9), (5, 0)])
                       + " AS t(id, created_at)")
    customers = spark.createDataFrame([(9, 1)], "id bigint, contact_id bigint")
    got = T.paid_order_attribution(orders, customers, touches)
    assert {r.order_id: r.interaction_id for r in got.collect()} == {1: None, 2: 1, 3: 3, 4: 3, 5: None}


def test_refused_reports_name_their_reason(spark):
    orders = spark.createDataFrame([(1,)], "id bigint")
    reports = spark.createDataFrame([(1, 1, "Paid"), (2, 1, None), (3, 1, "PAID"), (4, 2, "Paid")],
                                    "report_id bigint, order_id bigint, status string").withColumn("reported_at", F.lit(None))
    assert {r.report_id: r.reason for r in T.refused_reports(orders, reports).collect()} == {
        2: "null_status", 3: "off_list_status", 4: "unknown_order"}
