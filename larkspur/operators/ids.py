"""Generated ids for new rows, distributed.

Parquet tables have no identity column, ``monotonically_increasing_id``
depends on the partitioning, and a global ``row_number`` runs in one task.
``assign_ids`` range-partitions the new rows on a total order, checkpoints
them so the layout is fixed, counts rows per partition (one small row per
partition reaches the driver) and adds each partition's offset: ids are
dense, follow the order, and do not change if a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.session import checkpoint


def next_id_base(table: DataFrame, column: str = "id") -> int:
    """The largest existing id (0 for an empty table); new ids go above it."""
    top = table.agg(F.max(column)).first()[0]
    return int(top) if top is not None else 0


def assign_ids(df: DataFrame, order: Sequence[Column], base: int, column: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Number the rows base+1, base+2, ... following ``order`` (which must be total)."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = checkpoint(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_pos", F.monotonically_increasing_id()))
    # One row per partition; they are put in partition order on the driver.
    sizes = sorted(laid_out.groupBy("_part")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first")).collect(),
                   key=lambda row: row["_part"])
    offsets, running = [], base
    for row in sizes:
        offsets.append((row["_part"], running - row["first"]))
        running += row["n"]
    if not offsets:
        return laid_out.drop("_part", "_pos").withColumn(column, F.lit(None).cast("bigint"))
    # One row per partition: a broadcast of proven, tiny size.
    shift = spark.createDataFrame(offsets, "_part int, _shift bigint")
    return (laid_out.join(F.broadcast(shift), "_part")
            .withColumn(column, F.col("_pos") + F.col("_shift") + F.lit(1))
            .drop("_part", "_pos", "_shift"))
