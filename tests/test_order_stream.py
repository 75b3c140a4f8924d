"""The order-import stream against the batch job, with split, late and spoiled batches."""

import pytest
from pyspark.sql import functions as F

from larkspur.operators import maintenance as M
from larkspur.plans.reference_sql import reference_sql
from larkspur.sources.tables import Crm
from larkspur.streaming import orders as O
from tests.conftest import data_root, duck, rows_of, same_rows, sql_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stream_matches_reference_sql(spark, folder):
    root = data_root(folder)
    df = O.run_stream_insert_orders(spark, root)
    cols, expected = sql_rows(duck(root), reference_sql("stream_insert_orders"))
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)


def stored(crm):
    return {"customer_orders": crm.customer_orders, "contacts": crm.contacts, "customers": crm.customers}


def test_split_batches_and_a_stop_end_as_the_batch_job(spark, tmp_path, monkeypatch):
    crm = Crm.load(spark, data_root("sf0.1"))
    expected, rejected = M.insert_orders_by_email(crm.customer_orders, crm.order_imports, crm.contacts, crm.customers)
    landing, target = str(tmp_path / "landing"), str(tmp_path / "t")
    # Pieces by row number cut every batch; the first run stops after its orders are logged, before its last id is.
    write = O.write_changes

    def stopping(rows, path, batch_id):
        if path.endswith("last_id") and batch_id == 1:
            raise RuntimeError("stopped")
        write(rows, path, batch_id)

    for run in (0, 1):
        for piece in (run, run + 2):
            crm.order_imports.where(F.col("row_id") % 4 == piece).coalesce(1).write.mode("append").parquet(landing)
        if run == 0:
            monkeypatch.setattr(O, "write_changes", stopping)
            with pytest.raises(Exception, match="stopped"):
                O.stream_insert_orders(spark, stored(crm), landing, target, 1)
            monkeypatch.undo()
        got = O.stream_insert_orders(spark, stored(crm), landing, target, 1)
    assert expected.count() and rejected.count()
    assert same_rows(rows_of(got.drop("id")), rows_of(expected.drop("id", "batch_id")))
    assert {r.batch_id: set(r.reason.split(",")) for r in O.rejected_batches(spark, target).collect()} == {
        r.batch_id: set(r.reason.split(",")) for r in rejected.collect()}
    table = O.current_orders(spark, crm.customer_orders, target)
    assert table.select("id").distinct().count() == table.count() == crm.customer_orders.count() + expected.count()


def test_a_late_bad_row_withdraws_its_batch(spark, tmp_path):
    # Made-up import rows of one known customer; the third one has no amount.
    crm = {"contacts": spark.createDataFrame([(1, "uma@x")], "id bigint, email string"),
           "customers": spark.createDataFrame([(5, 1)], "id bigint, contact_id bigint"),
           "customer_orders": spark.createDataFrame([(40,)], "id bigint")}
    landing, target, ids = str(tmp_path / "landing"), str(tmp_path / "t"), []
    for row_id, batch_id, amount in ((1, 1, "1.005"), (2, 2, "2"), (3, 1, "NULL")):
        spark.sql(f"""SELECT {row_id}L row_id, {batch_id}L batch_id, 'uma@x' email, 'Tea' description,
                      CAST({amount} AS DECIMAL(14,3)) amount, 'Paid' status, TIMESTAMP'2024-01-01 00:00:00' loaded_at"""
                  ).write.mode("append").parquet(landing)
        ids.append(sorted(r.id for r in O.stream_insert_orders(spark, crm, landing, target).collect()))
    assert ids == [[41], [41, 42], [42]]
