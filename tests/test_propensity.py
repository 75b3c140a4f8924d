"""Win propensity: facts it may learn from and the shape of the scores."""

from pyspark.sql import functions as F

from larkspur.plans import propensity as P
from larkspur.sources.tables import Crm
from tests.conftest import data_root, rows_of, same_rows


def test_features_do_not_change_with_what_follows_a_lead(spark):
    crm = Crm.load(spark, data_root("sf0.01"))
    before = P.lead_features(crm.leads, crm.interactions, crm.customers, crm.customer_orders)
    # Made-up promotion: every contact with a lead becomes a customer after all leads were created.
    promoted = crm.leads.select((F.col("id") + 10_000_000).alias("id"), "contact_id",
                                F.lit(None).cast("date").alias("since"), F.lit("Active").alias("status"),
                                F.to_timestamp(F.lit("2030-01-01")).alias("created_at"))
    after = P.lead_features(crm.leads, crm.interactions, crm.customers.unionByName(promoted), crm.customer_orders)
    assert same_rows(rows_of(before), rows_of(after))


def test_model_is_fitted_on_all_closed_leads(spark):
    crm = Crm.load(spark, data_root("sf0.01"))
    features = P.lead_features(crm.leads, crm.interactions, crm.customers, crm.customer_orders)
    fitted = P.fit_propensity(features)
    closed = features.where(F.col("stage").isin(list(P.CLOSED))).count()
    assert fitted.train_rows + fitted.holdout_rows == closed and fitted.holdout_rows > 50
    assert 0.0 <= fitted.holdout_auc <= 1.0


def test_every_open_lead_is_scored_once(spark):
    root = data_root("odd")
    scores = P.run_lead_win_propensity(spark, root)
    leads = Crm.load(spark, root).leads
    open_ids = leads.where(F.col("stage").isin(list(P.OPEN))).select("id")
    assert scores.count() == scores.select("id").distinct().count() == open_ids.count()
    bad = scores.where(~F.col("win_probability").between(0.0, 1.0)).count()
    assert bad == 0
