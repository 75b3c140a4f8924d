"""Approximate reports with stated error bounds, built on mergeable sketches.

Each report aggregates a sketch per group on the map side, so what crosses
the shuffle is a few kilobytes per group and task, not the rows:

* distinct contacts per day and channel use HyperLogLog sketches
  (``hll_sketch_agg``); groups the sketch finds small are recounted exactly,
  so small groups are exact and large ones are within the sketch's error;
* order amount quantiles use Spark's ``percentile_approx`` (a
  Greenwald-Khanna summary) whose answers are amounts that occur;
* heavy-hitter contacts are found by their number of rows, which bounds the
  distinct count from above, and then counted exactly for the few
  candidates that can reach the share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.timeparts import utc_date
from larkspur.schema import MONEY
from larkspur.sources.tables import Crm

# HLL with 2^14 registers: relative standard error about 0.8%, so a 5% bound
# is more than six standard errors. Groups estimated at or below
# EXACT_BELOW distinct values are recounted exactly.
HLL_LG_K = 14
EXACT_BELOW = 1000

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# HLL for the number of distinct interaction ids in the heavy-hitter report:
# 2^18 registers, relative standard error about 0.2%; thresholds allow 2%.
TOTAL_LG_K = 18
TOTAL_MARGIN = 0.02


def approx_distinct_contacts_per_channel_day(interactions: DataFrame) -> DataFrame:
    """Estimated distinct contact_ids per UTC day and stored channel.

    Copies cannot change a distinct-value sketch. Groups whose estimate is
    at most EXACT_BELOW are recounted exactly over their rows only (a semi
    join on the small-group keys, then a distinct count), so any group with
    up to 100 distinct contacts gets its exact count.
    """
    # One struct per group: within it, unlike in a join on columns, null equals null.
    group = F.struct(utc_date(F.col("received_at")).alias("day"), "channel")
    keyed = interactions.select(group.alias("group"), "contact_id")
    sketched = (keyed.groupBy("group")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("contact_id", HLL_LG_K)).alias("_est")))
    small = sketched.where(F.col("_est") <= EXACT_BELOW).select("group")
    exact = (keyed.join(small, "group", "left_semi")
             .groupBy("group").agg(F.countDistinct("contact_id").alias("_exact")))
    return (sketched.join(exact, "group", "left")
            .select("group.day", "group.channel",
                    F.coalesce(F.col("_exact"), F.col("_est")).cast("double")
                    .alias("contacts_estimate")))


def approx_order_amount_quantiles(orders: DataFrame) -> DataFrame:
    """Per stored status: order count and approximate p50, p90 and p99 amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("status", "orders",
                    *[F.col("_q")[i].cast(MONEY).alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_heavy_hitter_contacts(interactions: DataFrame, share: float = 0.01) -> DataFrame:
    """contact_ids holding at least ``share`` of all distinct interactions.

    N, the number of distinct ids, comes from one HLL sketch. A contact's
    rows (copies included) bound its distinct count from above, so only
    contacts with at least (1 - margin) * share * N rows are counted exactly.
    Rows are counted with partial aggregation, which combines a hot contact
    within each task and spills where contacts are many. Every contact at or
    above share * N is listed, and none below (1 - margin)^2 * share * N.
    """
    ids = interactions.select("contact_id", "id")
    distinct = ids.agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", TOTAL_LG_K))).first()[0] or 0
    threshold = (1.0 - TOTAL_MARGIN) * share * distinct
    candidates = (ids.groupBy("contact_id").agg(F.count(F.lit(1)).alias("_rows"))
                  .where(F.col("_rows") >= F.lit(threshold)).select("contact_id"))
    exact = (ids.join(candidates, "contact_id", "left_semi")
             .groupBy("contact_id").agg(F.countDistinct("id").alias("_c")))
    return (exact.where(F.col("_c") >= F.lit(threshold))
            .select("contact_id", F.col("_c").cast("double").alias("interactions_estimate")))


# --- entry points taking (spark, root) -----------------------------------------------------

def run_approx_distinct_contacts_per_channel_day(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_contacts_per_channel_day(Crm.load(spark, root).interactions)


def run_approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_order_amount_quantiles(Crm.load(spark, root).customer_orders)


def run_approx_heavy_hitter_contacts(spark: SparkSession, root: str,
                                     share: float = 0.01) -> DataFrame:
    return approx_heavy_hitter_contacts(Crm.load(spark, root).interactions, share)
