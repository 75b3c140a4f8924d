"""Plan shape of the batch reports: no Python UDFs and no nested-loop or cartesian joins."""

import contextlib
import io

import pytest

from larkspur.plans import analytics, checks, identity, reports, sketches
from tests.conftest import data_root

MODULES = (reports, analytics, checks, identity, sketches)
JOBS = {f"{m.__name__.rsplit('.', 1)[-1]}.{name}": getattr(m, name)
        for m in MODULES for name in dir(m)
        if name.startswith("run_") and getattr(m, name).__module__ == m.__name__}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin",
             "CartesianProduct")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, name):
    text = plan_text(JOBS[name](spark, data_root("sf0.001")))
    assert not [word for word in FORBIDDEN if word in text]


def test_filters_reach_the_scan(spark):
    text = plan_text(reports.run_orders_for_customer(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,42)]" in text
    text = plan_text(reports.run_orders_by_status(spark, data_root("sf0.001")))
    assert "EqualTo(status,Paid)" in text


def test_latest_row_per_key_is_limited_before_the_shuffle(spark):
    text = plan_text(reports.run_latest_order_per_customer(spark, data_root("sf0.001")))
    assert text.count("WindowGroupLimit") >= 2


def test_scans_read_only_the_needed_columns(spark):
    text = plan_text(reports.run_customer_order_counts(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<customer_id:bigint>" in text
