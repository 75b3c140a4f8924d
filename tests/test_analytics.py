"""Breakdown reports against their reference SQL, and the skew-safe previous-row helper."""

import pytest

from larkspur.operators.relational import previous_in_order
from larkspur.plans import analytics as A
from larkspur.plans.reference_sql import reference_sql
from tests.conftest import data_root, duck, rows_of, same_rows, sql_rows

REPORTS = {
    "won_leads_not_promoted": A.run_won_leads_not_promoted,
    "customers_without_paid_orders": A.run_customers_without_paid_orders,
    "dormant_customers": A.run_dormant_customers,
    "top_contacts_by_interactions": A.run_top_contacts_by_interactions,
    "top_customers_by_lifetime_value": A.run_top_customers_by_lifetime_value,
    "monthly_revenue_by_status": A.run_monthly_revenue_by_status,
    "channel_mix_by_month": A.run_channel_mix_by_month,
    "lead_funnel_by_source": A.run_lead_funnel_by_source,
    "conversion_by_source": A.run_conversion_by_source,
    "revenue_by_customer_status": A.run_revenue_by_customer_status,
    "customer_cohorts": A.run_customer_cohorts,
    "stage_transition_counts": A.run_stage_transition_counts,
    "stage_dwell_times": A.run_stage_dwell_times,
    "namesake_contacts": A.run_namesake_contacts,
    "email_case_collisions": A.run_email_case_collisions,
    "import_batch_verdicts": A.run_import_batch_verdicts,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, name, folder):
    root = data_root(folder)
    df = REPORTS[name](spark, root)
    cols, expected = sql_rows(duck(root), reference_sql(name))
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)


def test_top_k_reports_keep_their_order(spark):
    root = data_root("sf0.01")
    rows = A.run_top_contacts_by_interactions(spark, root).collect()
    keys = [(-r.interactions, r.contact_id) for r in rows]
    assert keys == sorted(keys) and len(rows) == 10


def test_previous_in_order_splits_a_hot_key(spark):
    # Key 1 holds most rows, so it spans several range partitions.
    data = [(1, t, f"s{t % 3}") for t in range(300)]
    data += [(k, t, f"s{(k + t) % 2}") for k in range(2, 40) for t in range(5)]
    df = spark.createDataFrame(data, "k bigint, t bigint, v string").repartition(7)
    got = previous_in_order(df, "k", ["t"], "v", "prev", partitions=6)
    expected = {}
    for k in {d[0] for d in data}:
        seq = sorted((t, v) for kk, t, v in data if kk == k)
        for i, (t, v) in enumerate(seq):
            expected[(k, t)] = seq[i - 1][1] if i else None
    assert {(r.k, r.t): r.prev for r in got.collect()} == expected
