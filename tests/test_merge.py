"""Merging duplicate contacts, against the same merge done row by row in plain Python."""

import pytest

from larkspur.operators import integrity
from larkspur.plans.checks import stored_tables
from larkspur.plans.merge import merge_duplicate_contacts
from larkspur.schema import STORED_TABLES
from larkspur.session import DEFAULT_NOW
from larkspur.sources.commits import read_table_once
from larkspur.sources.tables import Crm
from tests.conftest import data_root, norm


def records(df):
    return [{k: norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def survivors(contacts):
    """Contact id -> smallest id of its group, for contacts that share an email key or phone."""
    root = {c["id"]: c["id"] for c in contacts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = {}
    for c in contacts:
        for key in (("email", c["email"].strip().lower()), ("phone", c["phone"])):
            if key[1] is not None:
                a, b = find(seen.setdefault(key, c["id"])), find(c["id"])
                root[max(a, b)] = min(a, b)
    groups = {}
    for i in root:
        groups.setdefault(find(i), []).append(i)
    return {i: low for low, members in groups.items() if len(members) > 1 for i in members}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_plain_python(spark, tmp_path, folder):
    tables, target = stored_tables(Crm.load(spark, data_root(folder))), str(tmp_path)
    got = {r["contact_id"]: r for r in records(merge_duplicate_contacts(spark, tables, target))}
    before = {name: records(tables[name]) for name in STORED_TABLES}
    after = {name: records(read_table_once(spark, f"{target}/{name}")) for name in STORED_TABLES}
    group, now = survivors(before["contacts"]), norm(DEFAULT_NOW)

    account = {}
    for k in sorted(before["customers"], key=lambda k: k["id"]):
        if k["contact_id"] in group:
            account.setdefault(group[k["contact_id"]], k["id"])
    replaced = {k["id"]: account[group[k["contact_id"]]] for k in before["customers"] if k["contact_id"] in group}
    expected = {name: [] for name in STORED_TABLES}
    for c in before["contacts"]:
        if group.get(c["id"], c["id"]) == c["id"]:
            mates = sorted((m for m in before["contacts"] if group.get(m["id"]) == c["id"]), key=lambda m: m["id"])
            new = {k: c[k] if c[k] is not None else next((m[k] for m in mates if m[k] is not None), None)
                   for k in ("company", "phone")}
            changed = any(new[k] != c[k] for k in new)
            expected["contacts"].append({**c, **new, "updated_at": now if changed else c["updated_at"]})
    for name, column, ids in (("interactions", "contact_id", group), ("leads", "contact_id", group),
                              ("customers", "contact_id", group), ("customer_orders", "customer_id", replaced)):
        for r in before[name]:
            new = ids.get(r[column], r[column])
            if name == "customers" and replaced.get(r["id"], r["id"]) != r["id"]:
                continue
            stamp = {"updated_at": now} if new != r[column] and "updated_at" in r else {}
            expected[name].append({**r, column: new, **stamp})
    for name in STORED_TABLES:
        assert sorted(map(repr, after[name])) == sorted(map(repr, expected[name])), name

    assert set(got) == set(group.values())
    for low, row in got.items():
        assert row["merged"] == sum(g == low for g in group.values()) - 1
        assert row["interactions"] == len({i["id"] for i in after["interactions"] if i["contact_id"] == low})
        assert row["leads"] == sum(r["contact_id"] == low for r in after["leads"])
        assert row["customer_id"] == account.get(low)
        assert row["orders"] == sum(o["customer_id"] == account.get(low, -1) for o in after["customer_orders"])


def test_merge_breaks_no_reference(spark, tmp_path):
    tables, target = stored_tables(Crm.load(spark, data_root("odd"))), str(tmp_path)
    merge_duplicate_contacts(spark, tables, target)
    after = {name: read_table_once(spark, f"{target}/{name}") for name in STORED_TABLES}

    def dangling(found):
        return sorted((r.table_name, r.row_id) for r in integrity.check_foreign_keys(found).collect())

    assert dangling(after) == dangling(tables)
