"""Duplicate contact groups against a brute-force union-find."""

import pytest
from pyspark.sql import functions as F

from larkspur.operators.graph import connected_components
from larkspur.plans.identity import contact_duplicate_groups
from larkspur.sources.tables import Crm
from tests.conftest import data_root

CONTACT_SCHEMA = ("id bigint, name string, email string, company string, phone string, "
                  "created_at timestamp, updated_at timestamp")


def brute_force_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for cid, email, phone in rows:
        if email is not None:
            by_key.setdefault(("e", email.strip().lower()), []).append(cid)
        if phone is not None:
            by_key.setdefault(("p", phone), []).append(cid)
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), []).append(cid)
    return {cid: (min(ids), len(ids)) for ids in comps.values() if len(ids) > 1 for cid in ids}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, folder):
    contacts = Crm.load(spark, data_root(folder)).contacts
    got = {r.contact_id: (r.group_id, r.group_size)
           for r in contact_duplicate_groups(contacts).collect()}
    rows = [(r.id, r.email, r.phone) for r in contacts.select("id", "email", "phone").collect()]
    assert got == brute_force_groups(rows)


def test_long_chain_and_hot_phone(spark):
    # Made-up contacts: a 60-link chain alternating shared phones and emails
    # that differ only in case, plus one phone held by many contacts.
    rows = []
    for i in range(60):
        email = f"chain{i // 2}@x" if i % 2 == 0 else f"CHAIN{i // 2}@X"
        phone = f"p{(i + 1) // 2}"
        rows.append((1000 - i, "Chain", email, None, phone, None, None))
    rows += [(2000 + i, "Hot", f"hot{i}@x", None, "shared", None, None) for i in range(300)]
    rows += [(5000, "Alone", "alone@x", None, None, None, None)]
    df = spark.createDataFrame(rows, CONTACT_SCHEMA)
    got = {r.contact_id: (r.group_id, r.group_size) for r in contact_duplicate_groups(df).collect()}
    assert got == brute_force_groups([(r[0], r[2], r[4]) for r in rows])
    shuffled = contact_duplicate_groups(df.orderBy(F.rand(7)).repartition(5))
    assert {r.contact_id: (r.group_id, r.group_size) for r in shuffled.collect()} == got


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)], "a bigint, b bigint")
    comps = connected_components(edges).collect()
    assert {r.node for r in comps} == set(range(1, 201))
    assert {(r.root, r.size) for r in comps} == {(1, 200)}
