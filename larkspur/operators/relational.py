"""Relational building blocks shared by the reports.

Everything here is a plain DataFrame transformation. The shapes are chosen
for skewed keys (one contact may own a large share of the interaction log):
per-key counts and "latest row per key" aggregate or group-limit on the map
side before the shuffle, so a hot key sends one row per partition, not all
of its rows, to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from larkspur.functions.money import rounded_mean
from larkspur.session import checkpoint, run_dir


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per id; rows equal in id are exact copies."""
    return df.dropDuplicates([key])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first whole row per key under ``order`` (the DISTINCT ON idiom of SQL).

    Planned as a row_number window with a group limit of 1, which Spark runs on
    both sides of the shuffle, so each map task forwards at most one row per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def newest_first(ts: str, key: str = "id") -> list[Column]:
    """Newest first, a null time counting as newest, ties to the highest key."""
    return [F.col(ts).desc_nulls_first(), F.col(key).desc()]


def interaction_counts(interactions: DataFrame, alias: str = "n_interactions") -> DataFrame:
    """Distinct interaction ids per contact_id, unknown contacts included.

    Spark runs the distinct count as two aggregations: first on
    (contact_id, id), which spreads a hot contact over all reducers, then a
    partial count per contact before the shuffle on contact_id.
    """
    return (interactions.where(F.col("contact_id").isNotNull())
            .groupBy("contact_id").agg(F.countDistinct("id").alias(alias)))


def order_stats(orders: DataFrame) -> DataFrame:
    """Per customer_id: order count, total, paid total and pending total.

    Partial aggregation before the shuffle keeps a customer with many orders
    from loading one task. Sums over no matching orders are null.
    """
    amount = F.col("amount")
    status = F.col("status")
    return orders.groupBy("customer_id").agg(
        F.count("id").alias("order_count"),
        F.sum(amount).alias("total_amount"),
        F.sum(F.when(status == "Paid", amount)).alias("paid_total"),
        F.sum(F.when(status == "Pending", amount)).alias("pending_total"),
    )


def distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of one column, deduplicated on the map side first."""
    out = df.select(F.col(column).alias(alias or column)).where(F.col(alias or column).isNotNull())
    return out.distinct()


def missing_keys(children: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """The non-null values of ``column`` that are no parent's id, each once.

    Joining rows with these few keys tells which references dangle. Joining them with
    the parents would bring all rows of a hot key into one task. The keys are written to the
    work folder first: Spark then knows how few they are, and need not shuffle the rows.
    """
    spark = children.sparkSession
    keys = distinct_keys(children, column).join(parents.select(F.col("id").alias(column)), column, "left_anti")
    folder = run_dir(spark, "missing_keys")
    keys.write.parquet(folder)
    return spark.read.schema(keys.schema).parquet(folder)


def top_k_distinct(df: DataFrame, order: Sequence[Column], k: int, key: str = "id",
                   refine=None) -> DataFrame:
    """The first ``k`` rows in ``order`` after removing copies (rows equal in ``key``).

    Copies share their sort values, so the top rows are found with Spark's
    top-k operator (a bounded heap per partition) over ``m`` rows. When copies
    or rows dropped by ``refine`` leave fewer than ``k`` distinct keys among
    them, ``m`` doubles; the loop ends as soon as ``k`` are found or the input
    is exhausted, so the answer is exact without deduplicating the whole input.
    ``refine`` (e.g. a join that drops orphans) runs only on the candidates.
    """
    if k <= 0:
        return df.limit(0)
    refine = refine or (lambda frame: frame)
    m = max(2 * k, 16)
    while True:
        head = df.orderBy(*order).limit(m)
        candidates = refine(head).dropDuplicates([key])
        found = candidates.count()
        if found >= k or head.count() < m:
            return candidates.orderBy(*order).limit(k)
        m *= 4


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], value: str,
                      alias: str, partitions: int | None = None) -> DataFrame:
    """Each row with ``value`` of the previous row of the same ``key`` under ``order``.

    ``alias`` is null for a key's first row. ``order`` must be total within a
    key. A window partitioned by the key alone would send all rows of a hot
    key to one task, so the rows are range-partitioned on (key, order) instead,
    which splits a long key over several partitions. A window per (partition,
    key) finds the previous row inside a partition; the first row of a key in
    a partition takes the last row of the nearest earlier non-empty partition
    when that row has the same key. That lookup table has one row per
    partition, so its broadcast is bounded by the partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [key, *order]
    laid = checkpoint(df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in ordered])
                      .withColumn("_part", F.spark_partition_id()))
    inner = Window.partitionBy("_part", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    within = (laid.withColumn("_prev_inner", F.lag(value).over(inner))
              .withColumn("_first", F.row_number().over(inner) == 1))
    tails = laid.groupBy("_part").agg(F.max(F.struct(*ordered, value)).alias("_tail"))
    carried = tails.select("_part", F.lag("_tail").over(Window.orderBy("_part")).alias("_carry"))
    carry = F.when(F.col("_carry").getField(key) == F.col(key), F.col("_carry").getField(value))
    return (within.join(F.broadcast(carried), "_part", "left")
            .withColumn(alias, F.when(F.col("_first"), carry).otherwise(F.col("_prev_inner")))
            .drop("_part", "_prev_inner", "_first", "_carry"))


def last_known_in_order(df: DataFrame, key: str, order: Sequence[str], value: str, alias: str,
                        partitions: int | None = None) -> DataFrame:
    """Each row with the last non-null ``value`` at or before it among the rows of its ``key``.

    This is an as-of join once both sides are in one table: events carry a value,
    the rows that ask for one carry null, and no pair of them is ever formed.
    ``order`` must be total within a key. Rows are range-partitioned on (key, order), as
    in ``previous_in_order``, so a hot key is spread over several tasks; what earlier
    partitions know reaches later ones as one row per partition.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = [key, *order]
    laid = checkpoint(df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in ordered])
                      .withColumn("_part", F.spark_partition_id()))
    sofar = (Window.partitionBy("_part", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tails = laid.groupBy("_part").agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(*ordered, value))).alias("_tail"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select("_part", F.max("_tail").over(earlier).alias("_carry"))
    carry = F.when(F.col("_carry").getField(key) == F.col(key), F.col("_carry").getField(value))
    return (laid.withColumn("_within", F.last(value, ignorenulls=True).over(sofar))
            .join(F.broadcast(carried), "_part", "left")
            .withColumn(alias, F.coalesce("_within", carry)).drop("_part", "_within", "_carry"))


def exact_means(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Per group: total, count and mean of a numeric column, the mean rounded to cents exactly.

    Nulls are skipped. A text column is refused before any job runs, rather
    than cast row by row and failing (or silently nulling) at run time.
    """
    kind = df.schema[column].dataType
    if not isinstance(kind, (DecimalType, IntegralType)):
        raise TypeError(f"cannot average {column} of type {kind.simpleString()}")
    value = F.col(column).cast("decimal(20,2)") if isinstance(kind, IntegralType) else F.col(column)
    return (df.groupBy(*keys).agg(F.sum(value).alias("total"), F.count(value).alias("n"))
            .withColumn("mean", rounded_mean(F.col("total"), F.col("n"))))
