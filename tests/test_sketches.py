"""Approximate reports checked against exact answers computed with DuckDB."""

import pytest

from larkspur.plans import sketches as S
from tests.conftest import data_root, duck, norm

FOLDERS = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_contacts_within_bound(spark, folder):
    root = data_root(folder)
    got = {(r.day, r.channel): r.contacts_estimate
           for r in S.run_approx_distinct_contacts_per_channel_day(spark, root).collect()}
    exact = dict(((d, c), n) for d, c, n in duck(root).execute(
        "SELECT CAST(received_at AS DATE), channel, COUNT(DISTINCT contact_id) "
        "FROM interactions GROUP BY 1, 2").fetchall())
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_bound(spark, folder):
    root = data_root(folder)
    con = duck(root)
    for row in S.run_approx_order_amount_quantiles(spark, root).collect():
        where = "status IS NULL" if row.status is None else "status = ?"
        args = [] if row.status is None else [row.status]
        amounts = sorted(norm(a[0]) for a in con.execute(
            f"SELECT amount FROM customer_orders WHERE {where}", args).fetchall())
        amounts = [float(a) for a in amounts]
        n = len(amounts)
        assert row.orders == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            v = float(value)
            assert v in amounts
            below = sum(a < v for a in amounts)
            upto = sum(a <= v for a in amounts)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_exact_enough(spark, folder):
    root = data_root(folder)
    share = 0.01
    got = {r.contact_id: r.interactions_estimate
           for r in S.run_approx_heavy_hitter_contacts(spark, root, share).collect()}
    con = duck(root)
    total = con.execute("SELECT COUNT(DISTINCT id) FROM interactions").fetchone()[0]
    counts = dict(con.execute(
        "SELECT contact_id, COUNT(DISTINCT id) FROM interactions GROUP BY 1").fetchall())
    for cid, c in counts.items():
        if c >= share * total:
            assert cid in got
        if c < 0.9 * share * total:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - counts[cid]) <= 0.1 * counts[cid]
    assert 1 in got


def test_heavy_hitters_on_spread_out_rows(spark):
    # Made-up log: 2,000 contacts with one interaction each, contact 7 with
    # 60 more spread over every partition, contact 9 with 20 more, each with
    # copies of every row; the share puts the bound between 9 and 7.
    rows = [(i, i) for i in range(2000)]
    rows += [(10_000 + j, 7) for j in range(60)] + [(20_000 + j, 9) for j in range(20)]
    log = spark.createDataFrame(rows + rows, "id bigint, contact_id bigint").repartition(8)
    got = {r.contact_id: r.interactions_estimate
           for r in S.approx_heavy_hitter_contacts(log, share=0.02).collect()}
    assert got == {7: 61.0}
