"""Win propensity of open leads, learned from closed ones.

Closed leads (stage Won or Lost) train a logistic regression with Spark ML;
open leads (New, Contacted or Qualified) are scored with the chance of
ending as Won. Features are facts known when the lead was created:

* the lead's score and its source, trimmed and lower-cased, as categories;
* the contact's distinct interactions and channels, and its earlier leads;
* whether the contact was a customer already, its orders and their total.

Categories are hashed (``FeatureHasher``), so no vocabulary of free-text
sources is gathered on the driver. The held-out split is by a hash of the
lead id, so it does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import strip_edges
from larkspur.operators.relational import distinct_by_id
from larkspur.session import checkpoint
from larkspur.sources.tables import Crm

CLOSED = ("Won", "Lost")
OPEN = ("New", "Contacted", "Qualified")
CATEGORIES = ["lead_score", "source_key"]
NUMBERS = ["log_interactions", "channels", "earlier_leads", "was_customer", "log_orders", "log_ordered"]
HASH_FEATURES = 1 << 18
HOLDOUT_BUCKETS = 5   # one bucket of five is held out


@dataclass
class Propensity:
    """A model fitted on all closed leads, and the area under the ROC curve of a trial fit on held-out ones."""

    model: PipelineModel
    holdout_auc: float
    train_rows: int
    holdout_rows: int


def _before(leads: DataFrame, events: DataFrame, at: str, *measures: Column) -> DataFrame:
    """Aggregates, per lead, over its contact's events dated before the lead was created."""
    dated = events.withColumnRenamed("id", "event_id").withColumnRenamed(at, "_at")
    return (leads.select("id", "contact_id", F.col("created_at").alias("_created"))
            .join(dated, "contact_id").where(F.col("_at") < F.col("_created"))
            .groupBy("id").agg(*measures))


def lead_features(leads: DataFrame, interactions: DataFrame, customers: DataFrame,
                  orders: DataFrame) -> DataFrame:
    """One row per lead with its id, contact_id, stage, label (Won = 1) and features.

    Only what was known when the lead was created counts: winning a lead makes its
    contact a customer, so anything later would give away the outcome.
    """
    touch = _before(leads, distinct_by_id(interactions).select("id", "contact_id", "channel", "received_at"),
                    "received_at", F.count(F.lit(1)).alias("interactions"),
                    F.countDistinct("channel").alias("channels"))
    others = _before(leads, leads.select("id", "contact_id", "created_at"), "created_at",
                     F.count(F.lit(1)).alias("earlier_leads"))
    buyer = _before(leads, customers.select("id", "contact_id", "created_at"), "created_at",
                    F.lit(1.0).alias("was_customer"))
    owned = orders.select("id", "customer_id", "created_at", "amount").join(
        customers.select(F.col("id").alias("customer_id"), "contact_id"), "customer_id")
    bought = _before(leads, owned, "created_at", F.count(F.lit(1)).alias("orders"),
                     F.sum("amount").alias("ordered"))
    features = leads
    for facts in (touch, others, buyer, bought):
        features = features.join(facts, "id", "left")
    number = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return features.select(
        "id", "contact_id", "stage", F.coalesce("lead_score", F.lit("(none)")).alias("lead_score"),
        F.coalesce(F.lower(strip_edges(F.col("source"))), F.lit("(none)")).alias("source_key"),
        F.log1p(number("interactions")).alias("log_interactions"), number("channels").alias("channels"),
        number("earlier_leads").alias("earlier_leads"), number("was_customer").alias("was_customer"),
        F.log1p(number("orders")).alias("log_orders"),
        F.log1p(F.greatest(number("ordered"), F.lit(0.0))).alias("log_ordered"),
        (F.col("stage") == "Won").cast("double").alias("label"))


def _holdout() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_BUCKETS)) == 0


def fit_propensity(features: DataFrame) -> Propensity:
    """Fit on all closed leads; report the AUC of a trial fit on a held-out bucket."""
    closed = features.where(F.col("stage").isin(list(CLOSED)))
    train, test = closed.where(~_holdout()), closed.where(_holdout())
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=CATEGORIES + NUMBERS, categoricalCols=CATEGORIES,
                      outputCol="features", numFeatures=HASH_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    trial = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        trial.transform(test))
    return Propensity(pipeline.fit(closed), float(auc), train.count(), test.count())


def score_open_leads(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Open leads with the modelled chance of being Won."""
    open_leads = features.where(F.col("stage").isin(list(OPEN)))
    return (model.transform(open_leads)
            .select("id", "contact_id", "lead_score", "stage",
                    vector_to_array("probability")[1].alias("win_probability")))


def run_lead_win_propensity(spark: SparkSession, root: str) -> DataFrame:
    crm = Crm.load(spark, root)
    features = lead_features(crm.leads, crm.interactions, crm.customers, crm.customer_orders)
    features = checkpoint(features)
    fitted = fit_propensity(features)
    return score_open_leads(fitted.model, features)
