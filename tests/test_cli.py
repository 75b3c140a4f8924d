"""The command-line runner finds every job and writes a result to a new folder."""

import pytest

from larkspur.__main__ import find_job, job_names, main
from tests.conftest import data_root


def test_every_listed_job_resolves():
    names = job_names()
    assert "contact_360" in names and "stream_upsert_contacts" in names
    assert all(find_job(name) is not None for name in names)
    assert find_job("no_such_job") is None


def test_run_writes_a_new_folder_and_never_overwrites(spark, tmp_path):
    out = str(tmp_path / "summary")
    main(["customer_summary", data_root("sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception, match="already exists"):
        main(["customer_summary", data_root("sf0.001"), out])


def test_parameters_reach_the_job(spark, tmp_path):
    tables = data_root("sf0.001")
    some = spark.read.parquet(f"{tables}/customer_orders.parquet").first()["customer_id"]
    main(["orders_for_customer", tables, str(tmp_path / "one"), "--set", f"customer_id={some}"])
    assert {r.customer_id for r in spark.read.parquet(str(tmp_path / "one")).collect()} == {some}
    with pytest.raises(SystemExit):
        main(["orders_for_customer", tables, str(tmp_path / "two"), "--set", "colour=red"])


def test_a_job_goes_on_with_its_target(spark, tmp_path):
    target = str(tmp_path / "load")
    for out in ("first", "second"):
        main(["insert_orders_by_email", data_root("sf0.001"), str(tmp_path / out), "--set", f"target={target}"])
    assert len(list((tmp_path / "load" / "customer_orders_added" / "_commits").glob("[!.]*"))) == 1
    first, second = (sorted(map(tuple, spark.read.parquet(str(tmp_path / out)).collect())) for out in ("first", "second"))
    assert first and first == second
