"""Maintenance jobs against reference SQL, plus the laws the jobs promise."""

import pytest
from pyspark.sql import functions as F

from larkspur.operators import maintenance as M
from larkspur.plans import load as L
from larkspur.plans.reference_sql import reference_sql
from larkspur.sources.commits import read_table_once
from larkspur.sources.tables import Crm
from tests.conftest import data_root, duck, rows_of, same_rows, sql_rows

JOBS = {
    "upsert_contacts": L.run_upsert_contacts,
    "insert_leads_by_email": L.run_insert_leads_by_email,
    "insert_orders_by_email": L.run_insert_orders_by_email,
    "apply_stage_moves": L.run_apply_stage_moves,
    "promote_won_leads": L.run_promote_won_leads,
    "add_column_with_default": L.run_add_column_with_default,
    "ingest_interactions": L.run_ingest_interactions,
    "scan_customer_orders": L.run_scan_customer_orders,
    "cluster_by_foreign_key": L.run_cluster_by_foreign_key,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_root(folder)
    df = JOBS[name](spark, root)
    cols, expected = sql_rows(duck(root), reference_sql(name))
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)


def test_upsert_twice_changes_nothing(spark, tmp_path):
    crm = Crm.load(spark, data_root("odd"))
    once, _, _ = M.upsert_contacts(crm.contacts, crm.contact_imports)
    once = L.materialize(spark, once, str(tmp_path / "once"))
    twice, _, added = M.upsert_contacts(once, crm.contact_imports)
    assert added.count() == 0
    assert same_rows(rows_of(once), rows_of(twice))


def test_upsert_rules_on_small_batches(spark):
    # Made-up contact and import batches: a match, a spaced email, a batch
    # with one email twice (rejected) and a later batch for the spaced email.
    contacts = spark.createDataFrame(
        [(1, "Ann", "ann@x", "Old Co", "01", None, None)],
        "id bigint, name string, email string, company string, phone string, "
        "created_at timestamp, updated_at timestamp")
    imports = spark.sql("""
        SELECT * FROM VALUES
          (1, 10, 'Renamed', 'ann@x', 'New Co', CAST(NULL AS STRING), TIMESTAMP'2024-01-01 00:00:00'),
          (2, 10, 'Bob', ' ann@x', NULL, '02', TIMESTAMP'2024-01-01 00:00:00'),
          (3, 11, 'Cid', 'cid@x', NULL, NULL, TIMESTAMP'2024-02-01 00:00:00'),
          (4, 11, 'Cid2', 'cid@x', NULL, NULL, TIMESTAMP'2024-02-01 00:00:00'),
          (5, 12, 'Bobby', ' ann@x', 'B Co', NULL, TIMESTAMP'2024-03-01 00:00:00')
        AS t(row_id, batch_id, name, email, company, phone, loaded_at)""").selectExpr(
        "CAST(row_id AS BIGINT) row_id", "CAST(batch_id AS BIGINT) batch_id", "name", "email",
        "company", "phone", "loaded_at")
    result, rejected, _ = M.upsert_contacts(contacts, imports)
    by_email = {r.email: r for r in result.collect()}
    assert by_email["ann@x"].name == "Ann" and by_email["ann@x"].company == "New Co"
    assert by_email["ann@x"].phone is None and by_email["ann@x"].id == 1
    spaced = by_email[" ann@x"]
    assert (spaced.id, spaced.name, spaced.company, spaced.phone) == (2, "Bob", "B Co", None)
    assert "cid@x" not in by_email
    assert [r.batch_id for r in rejected.collect()] == [11]


def test_load_crm_counts_obey_the_law(spark, tmp_path):
    # sf0.001 has a single contact batch, rejected for a repeated email.
    crm = Crm.load(spark, data_root("sf0.01"))
    summary = {r.table_name: r for r in L.load_crm(spark, crm, str(tmp_path / "run")).collect()}
    inputs = {"contacts": crm.contacts, "leads": crm.leads, "customers": crm.customers,
              "customer_orders": crm.customer_orders}
    for name, table in inputs.items():
        assert summary[name].row_count == table.count() + summary[name].rows_added
    assert summary["contacts"].rows_added > 0 and summary["customers"].rows_added > 0


def test_load_crm_resumes_without_repeating_rows(spark, tmp_path):
    crm = Crm.load(spark, data_root("sf0.001"))
    target = str(tmp_path / "run")
    first = sorted(rows_of(L.load_crm(spark, crm, target)))
    again = sorted(rows_of(L.load_crm(spark, crm, target)))
    assert first == again


def test_ingest_rerun_neither_loses_nor_repeats(spark, tmp_path):
    crm = Crm.load(spark, data_root("odd"))
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    half = crm.interactions.where(F.col("id") % 2 == 0)
    L.ingest_interactions(spark, half, crm.contacts, clean, quarantine)
    whole = L.ingest_interactions(spark, crm.interactions, crm.contacts, clean, quarantine)
    again = L.ingest_interactions(spark, crm.interactions, crm.contacts, clean, quarantine)
    assert whole.count() == whole.select("id").distinct().count() == again.count()
    held = L.quarantined_interactions(spark, quarantine)
    assert held.count() == held.select("id").distinct().count()
    assert set(r.reason for r in held.select("reason").distinct().collect()) == {
        "unknown_contact", "bad_channel"}


def test_assign_ids_do_not_depend_on_partitioning(spark):
    from larkspur.operators.ids import assign_ids
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    one = assign_ids(df.repartition(1), [F.col("k")], 100, partitions=1)
    many = assign_ids(df.repartition(7), [F.col("k")], 100, partitions=5)
    assert sorted(rows_of(one.select("k", "id"))) == sorted(rows_of(many.select("k", "id")))
    assert sorted(r.id for r in one.collect()) == list(range(101, 601))


def test_clustered_tables_keep_rows_and_narrow_lookups(spark, tmp_path):
    root = data_root("odd")
    L.cluster_by_foreign_key(spark, root, str(tmp_path), partitions={
        "customer_orders": 8, "interactions": 8, "leads": 8})
    crm = Crm.load(spark, root)
    for name, key, _ in L.CLUSTERED:
        written = read_table_once(spark, str(tmp_path / name))
        assert same_rows(rows_of(written), rows_of(getattr(crm, name)))
        files = written.select(F.input_file_name().alias("f"), key).groupBy("f").agg(
            F.min(key).alias("lo"), F.max(key).alias("hi")).collect()
        probe = written.where(F.col(key).isNotNull()).agg(F.max(key)).first()[0] // 2
        covering = [r for r in files if r.lo is not None and r.lo <= probe <= r.hi]
        assert len(files) > 1 and len(covering) <= 2


def people(spark, *ids):
    return {"contacts": spark.createDataFrame([(i,) for i in ids], "id bigint")}


def test_insert_rows_refuses_unknown_parents_and_taken_keys(spark):
    import datetime as dt
    now = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    customers = spark.createDataFrame([(7, 70)], "id bigint, contact_id bigint").transform(
        lambda t: M.apply_defaults(t, "customers", now))
    batch = spark.createDataFrame([(70,), (71,), (71,), (72,), (99,)], "contact_id bigint")
    with pytest.raises(M.RejectedInsert) as refused:
        M.insert_rows(customers, batch, "customers", now, people(spark, 70, 71, 72))
    assert str(refused.value) == "foreign_key:contact_id (1 rows), unique:contact_id (2 rows)"
    contacts = M.apply_defaults(spark.createDataFrame([(1, "A", "a@x")], "id bigint, name string, email string"),
                                "contacts", now)
    again = spark.createDataFrame([("B", "a@x")], "name string, email string")
    with pytest.raises(M.RejectedInsert, match="unique:email"):
        M.insert_rows(contacts, again, "contacts", now)
    assert M.insert_rows(contacts, again.withColumn("email", F.lit("A@x")), "contacts", now).count() == 2


def test_insert_rows_defaults_omitted_columns_only(spark):
    import datetime as dt
    now = dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    customers = spark.createDataFrame(
        [(7, 70, dt.date(2025, 1, 1), "Paused", now)],
        "id bigint, contact_id bigint, since date, status string, created_at timestamp")
    batch = spark.createDataFrame([(71, None), (72, dt.date(2024, 5, 5))],
                                  "contact_id bigint, since date")
    out = {r.contact_id: r for r in M.insert_rows(customers, batch, "customers", now, people(spark, 71, 72)).collect()}
    assert out[71].since is None and out[71].status == "Active"
    assert out[72].since == dt.date(2024, 5, 5) and out[72].id in (8, 9)
    assert {out[71].id, out[72].id} == {8, 9} and out[70].id == 7


def test_insert_rows_refuses_a_bad_batch_whole(spark):
    import datetime as dt
    now = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    leads = spark.createDataFrame([], "id bigint, contact_id bigint, lead_score string, "
                                      "stage string, source string, created_at timestamp, "
                                      "updated_at timestamp")
    batch = spark.createDataFrame([(1, "Hot"), (2, "hot")], "contact_id bigint, lead_score string")
    with pytest.raises(M.RejectedInsert, match="allowed_values:lead_score"):
        M.insert_rows(leads, batch, "leads", now, people(spark, 1, 2))
    fine = M.insert_rows(leads, batch.where("lead_score = 'Hot'"), "leads", now, people(spark, 1)).collect()
    assert [(r.id, r.stage, r.created_at is not None) for r in fine] == [(1, "New", True)]


def test_promotion_rerun_adds_nothing(spark, tmp_path):
    import datetime as dt
    crm = Crm.load(spark, data_root("odd"))
    now = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    added, _ = M.promote_won_leads(crm.leads, crm.customers, crm.contacts, now)
    added = L.materialize(spark, added, str(tmp_path / "added"))
    grown = crm.customers.unionByName(added.select(*M.CUSTOMER_COLUMNS))
    again, _ = M.promote_won_leads(crm.leads, grown, crm.contacts, now)
    assert added.count() > 0 and again.count() == 0


def test_insert_jobs_rerun_append_nothing_twice(spark, tmp_path):
    crm = Crm.load(spark, data_root("sf0.01"))
    target = str(tmp_path / "run")
    first = rows_of(L.insert_leads_job(spark, crm, target))
    again = rows_of(L.insert_leads_job(spark, crm, target))
    table = L.with_added(spark, crm.leads, target, "leads")
    assert first and sorted(first) == sorted(again)
    assert table.count() == table.select("id").distinct().count() == crm.leads.count() + len(first)
