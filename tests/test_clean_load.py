"""Checked inserts against their reference SQL, and what they promise about stops and reruns."""

import pytest
from pyspark.sql import functions as F

from larkspur.operators import integrity
from larkspur.operators.inserts import judged
from larkspur.plans import clean_load as L
from larkspur.plans.checks import stored_tables
from larkspur.plans.reference_sql import reference_sql
from larkspur.schema import STORED_TABLES
from larkspur.sources.commits import read_table_once
from larkspur.sources.tables import Crm
from tests.conftest import data_root, duck, rows_of, same_rows, sql_rows

JOBS = {"load_clean_crm": L.run_load_clean_crm, "insert_new_contacts": L.run_insert_new_contacts}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_root(folder)
    df = JOBS[name](spark, root)
    cols, expected = sql_rows(duck(root), reference_sql(name))
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)


def test_clean_load_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    tables, target = stored_tables(Crm.load(spark, data_root("odd"))), str(tmp_path)
    commit = L.commit

    def stopping(spark, df, folder, key, **options):
        if key == "customers":
            raise RuntimeError("stopped")
        return commit(spark, df, folder, key, **options)

    monkeypatch.setattr(L, "commit", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        L.load_clean_crm(spark, tables, target)
    monkeypatch.undo()
    refused = L.load_clean_crm(spark, tables, target)
    accepted = L.accepted_tables(spark, target)
    assert integrity.validate(accepted).count() == 0
    dropped = {r.table_name: r["count"] for r in refused.groupBy("table_name").count().collect()}
    for name in STORED_TABLES:
        kept = rows_of(accepted[name])
        before = rows_of(tables[name].distinct())
        assert set(kept) <= set(before) and len(kept) + dropped.get(name, 0) == len(before)


def test_new_contacts_are_inserted_once(spark, tmp_path):
    crm, target = Crm.load(spark, data_root("sf0.01")), str(tmp_path / "a")
    first = rows_of(L.insert_new_contacts(spark, crm.contacts, crm.contact_imports, target))
    assert same_rows(first, rows_of(L.insert_new_contacts(spark, crm.contacts, crm.contact_imports, target)))
    added = read_table_once(spark, f"{target}/contacts_added")
    grown = crm.contacts.unionByName(added.drop("row_id"))
    again = L.insert_new_contacts(spark, grown, crm.contact_imports, str(tmp_path / "b"))
    assert added.count() > 0 and again.where(F.col("id").isNotNull()).count() == 0


def test_rows_of_a_hot_contact_stay_where_they_are(spark, tmp_path):
    """References are judged without moving the rows by contact, which would put a hot one into one task."""
    spark.range(1, 100_001).write.parquet(str(tmp_path / "contacts"))
    contacts = spark.read.parquet(str(tmp_path / "contacts"))
    # Made-up rows: most belong to contact 1, one to a contact that does not exist, one to none.
    spark.range(1, 1001).selectExpr(
        "id", "CASE id WHEN 5 THEN 0L WHEN 6 THEN NULL ELSE 1L END contact_id", "'Email' channel", "'note' notes",
        "TIMESTAMP'2024-01-01 00:00:00' received_at").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        out = judged(rows, "interactions", {"contacts": contacts})
        assert "Exchange hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
        broken = {r.id: r.broken.rule for r in out.where("broken IS NOT NULL").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broken == {5: "foreign_key", 6: "not_null"}
