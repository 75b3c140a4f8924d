"""The strict scan looks at every file; the clustered layout lets a lookup skip most files."""

import pytest
from pyspark.sql import functions as F

from larkspur.plans import load as L
from larkspur.schema import SCHEMAS
from larkspur.sources.tables import SchemaMismatch, read_table, strict_scan
from tests.conftest import data_root


@pytest.mark.parametrize("change", [lambda df: df.drop("status"),
                                    lambda df: df.withColumn("amount", F.col("amount").cast("double"))])
def test_one_differing_file_fails_the_scan(spark, tmp_path, change):
    orders = read_table(spark, data_root("sf0.001"), "customer_orders")
    path = str(tmp_path / "orders")
    orders.coalesce(1).write.parquet(path)
    assert strict_scan(spark, path, SCHEMAS["customer_orders"]).count() == orders.count()
    change(orders).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        strict_scan(spark, path, SCHEMAS["customer_orders"])


def test_clustering_gives_small_tables_several_key_ranges(spark, tmp_path):
    L.cluster_by_foreign_key(spark, data_root("sf0.01"), str(tmp_path))
    files = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "customer_orders"))
    ranges = files.groupBy(F.input_file_name()).agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi"))
    one = files.where("customer_id is not null").first()["customer_id"]
    assert ranges.count() >= 8
    assert ranges.where((F.col("lo") <= one) & (F.col("hi") >= one)).count() <= 2
