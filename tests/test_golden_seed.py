"""A small made-up CRM and the answers of its reports, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from larkspur.plans import reports as R
from larkspur.schema import SCHEMAS


def day(n):
    return dt.datetime(2025, 3, n, tzinfo=dt.timezone.utc)


# Made up for this test: two people called Ravi, one log row delivered twice, one of an unknown contact.
CONTACTS = [(i, name, f"{i}@mail", None, None, day(1), None)
            for i, name in ((1, "Ines"), (2, "Ravi"), (3, "Ravi"), (4, "Oda"))]
INTERACTIONS = [(1, 1, "Email", "hello", day(1)), (2, 1, "Phone", None, day(5)), (3, 2, "Slack", None, day(2)),
                (3, 2, "Slack", None, day(2)), (4, 9, "Email", None, day(9))]
LEADS = [(1, 1, "Cold", "Qualified", None, day(1), day(3)), (2, 1, "Hot", "Lost", "Fair", day(1), day(8)),
         (3, 4, "Warm", "New", None, day(1), day(3)), (4, 3, "Hot", "Contacted", None, day(1), day(1))]
CUSTOMERS = [(11, 1, None, "Active", day(1)), (12, 3, None, "Paused", day(1)), (13, 4, None, "Active", day(1))]
ORDERS = [(i, customer, what, Decimal(amount), status, day(at), day(at)) for i, customer, what, amount, status, at in (
    (101, 11, "lamp", "40.10", "Paid", 1), (102, 11, "desk", "700.00", "Pending", 2),
    (103, 12, "chair", "199.99", "Paid", 2), (104, 12, "rug", "0.01", "Paid", 3))]


@pytest.fixture(scope="module")
def crm(spark):
    rows = {"contacts": CONTACTS, "interactions": INTERACTIONS, "leads": LEADS, "customers": CUSTOMERS,
            "customer_orders": ORDERS}
    return {name: spark.createDataFrame(values, SCHEMAS[name]) for name, values in rows.items()}


def listed(df, *columns):
    return [tuple(str(v) if isinstance(v, Decimal) else v for v in row)
            for row in df.select(*(columns or df.columns)).collect()]


def test_engagement(crm):
    c, i = crm["contacts"], crm["interactions"]
    assert listed(R.interactions_per_contact(c, i)) == [("Ines", 2), ("Ravi", 1), ("Oda", 0)]
    assert listed(R.silent_contacts(c, i)) == [("Oda", 0)]
    assert listed(R.recent_activity(i, c, 2), "name", "channel") == [("Ines", "Phone"), ("Ravi", "Slack")]


def test_leads(crm):
    c, i, leads = crm["contacts"], crm["interactions"], crm["leads"]
    overview = listed(R.lead_overview(leads, c, i))
    assert [row[3] for row in overview] == [0, 0, 2, 2]
    assert sorted(overview[:2]) == [("Oda", "Warm", "New", 0), ("Ravi", "Hot", "Contacted", 0)]
    assert sorted(listed(R.neglected_leads(leads, c, i))) == sorted(overview[:2])
    assert listed(R.recently_touched_leads(leads, c), "name", "stage") == [
        ("Ines", "Lost"), ("Oda", "New"), ("Ines", "Qualified"), ("Ravi", "Contacted")]


def test_orders(crm):
    c, customers, orders = crm["contacts"], crm["customers"], crm["customer_orders"]
    assert listed(R.customer_order_counts(customers, orders)) == [(11, 1, 2), (12, 3, 2), (13, 4, 0)]
    assert sorted(listed(R.customer_order_counts_joined(customers, orders))) == [(11, 1, 2), (12, 3, 2), (13, 4, 0)]
    assert listed(R.customer_tiers(orders)) == [(11, "740.10", "Gold"), (12, "200.00", "Silver")]
    assert listed(R.order_history(orders, customers, c), "description") == [("rug",), ("chair",), ("desk",), ("lamp",)]
    # The mean order is 235.025, shown as 235.03.
    assert listed(R.order_vs_average(orders), "id", "diff_from_avg") == [
        (102, "464.97"), (103, "-35.04"), (101, "-194.93"), (104, "-235.02")]
    assert sorted(listed(R.customer_summary(customers, c, orders), "name", "order_count", "total_amount",
                         "paid_total", "pending_total")) == [
        ("Ines", 2, "740.10", "40.10", "700.00"), ("Oda", 0, None, None, None), ("Ravi", 2, "200.00", "200.00", None)]
    assert listed(R.big_spenders(customers, c, orders), "name", "paid_total") == [("Ravi", "200.00")]


def test_contact_view(crm):
    view = listed(R.contact_360(crm["contacts"], crm["leads"], crm["customers"], crm["customer_orders"],
                                crm["interactions"]),
                  "name", "lead_stage", "is_customer", "lifetime_value", "last_channel")
    assert sorted(view[:2]) == [("Ines", "Lost", True, "740.10", "Phone"), ("Ines", "Qualified", True, "740.10", "Phone")]
    assert view[2:] == [("Ravi", "Contacted", True, "200.00", None), ("Oda", "New", True, "0.00", None),
                        ("Ravi", None, False, "0.00", "Slack")]
