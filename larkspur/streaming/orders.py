"""Streaming insert of the order-import feed.

An import batch is accepted or rejected whole, but its rows may arrive in any
number of micro-batches. One bad row rejects a batch for good and good rows never
save one, so a micro-batch has to judge its own rows only: it logs the orders of
batches in which it found nothing wrong, and the batches in which it did. The orders
added so far are the logged ones whose batch no micro-batch has rejected, so an order
disappears again when a later row spoils its batch. No micro-batch reads what earlier
ones logged, except for one row that says how far ids have been given out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larkspur.operators import maintenance as M
from larkspur.operators.ids import assign_ids, next_id_base
from larkspur.schema import MONEY, SCHEMAS
from larkspur.session import checkpoint, run_dir
from larkspur.sources.commits import committed
from larkspur.sources.tables import read_table, table_path
from larkspur.streaming.changelog import BATCH, read_changes, stream_table, write_changes

ADDED = StructType([StructField("row_id", LongType()), *SCHEMAS["customer_orders"].fields,
                    StructField("batch_id", LongType())])
REJECTED = StructType([StructField("batch_id", LongType()), StructField("reason", StringType())])


def insert_order_imports(spark: SparkSession, crm: dict[str, DataFrame], rows: DataFrame, target: str,
                         batch_id: int) -> None:
    """Log what one micro-batch of import rows adds and rejects. Running it again changes nothing."""
    previous = committed(spark, f"{target}/last_id", f"{batch_id - 1:012d}")
    base = spark.read.parquet(previous).first()["id"] if previous else next_id_base(crm["customer_orders"])
    if not committed(spark, f"{target}/orders_added", f"{batch_id:012d}"):
        found, verdicts = M.order_batch_verdicts(rows, crm["contacts"], crm["customers"])
        verdicts = checkpoint(verdicts)
        write_changes(verdicts.where(F.col("reason").isNotNull()).select("batch_id", "reason"),
                      f"{target}/rejected_batches", batch_id)
        good = found.join(verdicts.where(F.col("reason").isNull()).select("batch_id"), "batch_id", "left_semi")
        added = assign_ids(good, [F.col(c) for c in M.BATCH_ORDER], base).select(
            "row_id", "id", "customer_id", "description", F.col("rounded").cast(MONEY).alias("amount"), "status",
            F.col("loaded_at").alias("created_at"), F.col("loaded_at").alias("updated_at"), "batch_id")
        write_changes(added, f"{target}/orders_added", batch_id)
    written = spark.read.schema(ADDED).parquet(committed(spark, f"{target}/orders_added", f"{batch_id:012d}"))
    write_changes(written.agg(F.coalesce(F.max("id"), F.lit(base)).alias("id")), f"{target}/last_id", batch_id)


def stream_insert_orders(spark: SparkSession, crm: dict[str, DataFrame], imports_path: str, target: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Insert the order-import feed as it arrives; returns the orders added so far.

    ``crm`` holds the stored customer_orders, contacts and customers. Progress is kept in a
    checkpoint under ``target``, so a later call with the same target goes on from there.
    """
    feed = stream_table(spark, imports_path, SCHEMAS["order_imports"], files_per_trigger)
    query = (feed.writeStream.foreachBatch(lambda rows, n: insert_order_imports(spark, crm, rows, target, n))
             .option("checkpointLocation", f"{target}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return added_orders(spark, target)


def added_orders(spark: SparkSession, target: str) -> DataFrame:
    """The orders of all batches in which nothing is wrong so far, with their import row_id."""
    rejected = read_changes(spark, f"{target}/rejected_batches", REJECTED).select("batch_id")
    return (read_changes(spark, f"{target}/orders_added", ADDED)
            .join(rejected, "batch_id", "left_anti").drop("batch_id", BATCH))


def current_orders(spark: SparkSession, orders: DataFrame, target: str) -> DataFrame:
    """The stored orders with those added by the stream."""
    return orders.unionByName(added_orders(spark, target).drop("row_id"))


def rejected_batches(spark: SparkSession, target: str) -> DataFrame:
    """Every rejected import batch with all reasons found in its rows: batch_id, reason."""
    pieces = read_changes(spark, f"{target}/rejected_batches", REJECTED)
    reasons = pieces.select("batch_id", F.explode(F.split("reason", ",")).alias("reason"))
    return reasons.groupBy("batch_id").agg(F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reason"))


def run_stream_insert_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    crm = {name: read_table(spark, root, name) for name in ("customer_orders", "contacts", "customers")}
    return stream_insert_orders(spark, crm, table_path(root, "order_imports"),
                                target or run_dir(spark, "stream_insert_orders"))
