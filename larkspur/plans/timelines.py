"""Reports over what happened when: interactions, stage changes and status reports.

Histories are put in order by range partitioning (``operators.relational``), so a
lead, order or contact with a very long history is spread over several tasks, and
sums over intervals are written as sums over their ends, which need no grouping by history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.money import zero_total
from larkspur.functions.timeparts import utc_month
from larkspur.operators.maintenance import contact_batch_verdicts
from larkspur.operators.relational import last_known_in_order, previous_in_order
from larkspur.schema import CHANNELS, ORDER_STATUSES, TOTAL
from larkspur.session import DEFAULT_NOW, as_utc, run_dir
from larkspur.sources.commits import write_table_once
from larkspur.sources.tables import read_table


def paid_order_attribution(orders: DataFrame, customers: DataFrame, interactions: DataFrame) -> DataFrame:
    """Each paid order of a known customer, credited to the contact's last interaction up to its time.

    Only interactions on an allowed channel with a time take part; ties go to the
    highest id. Orders and interactions of the same contacts share one ordered table, in
    which each order takes the last interaction before it. Returns order_id, contact_id,
    amount, interaction_id and channel (the last two null without an interaction).
    """
    owners = customers.select(F.col("id").alias("customer_id"), "contact_id")
    paid = orders.where(F.col("status") == "Paid").join(owners, "customer_id").select(
        "contact_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"), "id", "amount",
        F.lit(None).cast("struct<interaction_id:bigint,channel:string>").alias("touch"))
    touches = (interactions.where(F.col("channel").isin(list(CHANNELS)) & F.col("received_at").isNotNull())
               .join(paid.select("contact_id").distinct(), "contact_id", "left_semi")
               .select("contact_id", F.col("received_at").alias("at"), F.lit(0).alias("kind"), "id",
                       F.lit(None).cast("decimal(10,2)").alias("amount"),
                       F.struct(F.col("id").alias("interaction_id"), "channel").alias("touch")))
    credited = last_known_in_order(paid.unionByName(touches), "contact_id", ["at", "kind", "id"], "touch", "last")
    return credited.where("kind = 1").select(F.col("id").alias("order_id"), "contact_id", "amount",
                                             "last.interaction_id", "last.channel")


def _stage_steps(leads: DataFrame, changes: DataFrame) -> DataFrame:
    """The logged changes of known leads: created_at of the lead, first (of its changes) and was, the stage it left."""
    born = leads.select(F.col("id").alias("lead_id"), "created_at")
    steps = previous_in_order(changes.withColumn("state", F.struct("new_stage")).join(born, "lead_id"),
                              "lead_id", ["changed_at", "change_id"], "state", "before")
    first = F.col("before").isNull()
    return steps.withColumns({"first": first, "was": F.when(first, F.col("old_stage")).otherwise(F.col("before.new_stage"))})


def _unchanged_leads(leads: DataFrame, changes: DataFrame) -> DataFrame:
    return leads.withColumnRenamed("id", "lead_id").join(changes.select("lead_id"), "lead_id", "left_anti")


def lead_stage_durations(leads: DataFrame, changes: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Seconds each lead spent in each stage between its creation and ``now``.

    A lead is in the old_stage of its first change until then, and in a change's
    new_stage from then on; without changes it is in its stage all along. Every change adds the time
    left until ``now`` to the stage it enters and takes it from the one it leaves, so the
    stays add up without pairing their ends. Returns lead_id, stage, seconds.
    """
    end = F.unix_micros(F.lit(as_utc(now)))

    def left(at: Column) -> Column:
        return F.greatest(end - F.greatest(F.unix_micros(at), F.unix_micros("created_at")), F.lit(0))

    def share(stage: Column, micros: Column) -> Column:
        return F.struct(stage.alias("stage"), micros.alias("micros"))

    steps = _stage_steps(leads, changes)
    first, was = F.col("first"), F.col("was")
    moved = steps.select("lead_id", F.explode(F.array(
        share(F.col("new_stage"), left(F.col("changed_at"))), share(was, -left(F.col("changed_at"))),
        share(was, F.when(first, left(F.col("created_at"))).otherwise(0)))).alias("part"))
    still = _unchanged_leads(leads, changes)
    parts = moved.unionByName(still.select("lead_id", share(F.col("stage"), left(F.col("created_at"))).alias("part")))
    return (parts.groupBy("lead_id", F.col("part.stage").alias("stage")).agg(F.sum("part.micros").alias("micros"))
            .where("micros > 0").select("lead_id", "stage", (F.col("micros") / 1e6).alias("seconds")))


def monthly_pipeline(leads: DataFrame, changes: DataFrame, until: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Leads per stage at the first instant of every UTC month up to ``until``: month, stage, leads.

    A lead enters the count in its first stage at the first month start after its
    creation; each change takes it out of one stage and puts it into the next from the
    month start after it. Only these entries and exits, summed per month and stage, are
    carried forward to later months.
    """
    def month_from(at: Column) -> Column:
        """The first month that starts at or after an instant."""
        return F.add_months(utc_month(F.timestamp_micros(F.unix_micros(at) - 1)), 1)

    def entry(stage: Column, at: Column, n: int) -> Column:
        return F.struct(stage.alias("stage"), month_from(at).alias("since"), F.lit(n).alias("n"))

    changed = F.greatest("changed_at", "created_at")
    moved = _stage_steps(leads, changes).select(F.explode(F.filter(F.array(
        F.when(F.col("first"), entry(F.col("was"), F.col("created_at"), 1)),
        entry(F.col("was"), changed, -1), entry(F.col("new_stage"), changed, 1)), lambda e: e.isNotNull())).alias("entry"))
    still = _unchanged_leads(leads, changes).select(entry(F.col("stage"), F.col("created_at"), 1).alias("entry"))
    last = utc_month(F.lit(as_utc(until)))
    net = (moved.unionByName(still).select("entry.*").where(F.col("since") <= last)
           .groupBy("since", "stage").agg(F.sum("n").alias("n")).where("n != 0"))
    months = F.explode(F.sequence("since", last, F.expr("interval 1 month")))
    return (net.select(months.alias("month"), "stage", "n").groupBy("month", "stage")
            .agg(F.sum("n").alias("leads")).where("leads > 0"))


def interaction_response_gaps(interactions: DataFrame) -> DataFrame:
    """Seconds between each interaction and the one before it of the same contact on the same channel.

    Channels count as stored, null as one of its own; copies of a row are one
    interaction, and rows without a time are left out. Returns one row per interaction that has
    an earlier one: id, contact_id, channel, received_at, previous_id, gap_seconds.
    """
    dated = interactions.where(F.col("received_at").isNotNull()).dropDuplicates(["id"]).select(
        "id", "contact_id", "channel", "received_at", F.struct("contact_id", "channel").alias("line"),
        F.struct("id", "received_at").alias("touch"))
    gap = (F.unix_micros("received_at") - F.unix_micros("before.received_at")) / 1e6
    return (previous_in_order(dated, "line", ["received_at", "id"], "touch", "before").where(F.col("before").isNotNull())
            .select("id", "contact_id", "channel", "received_at", F.col("before.id").alias("previous_id"),
                    gap.alias("gap_seconds")))


def lead_response_times(leads: DataFrame, interactions: DataFrame) -> DataFrame:
    """How long each lead waited for its contact's first interaction at or after its creation.

    Leads and interactions of the same contacts share one table that runs backwards in
    time, in which each lead takes the last interaction before it. Returns
    lead_id, contact_id, interaction_id, channel and wait_seconds, the last three null without a response.
    """
    def backwards(at: str) -> Column:
        return (-F.unix_micros(at)).alias("back")

    asked = leads.select("contact_id", backwards("created_at"), F.lit(1).alias("kind"), F.col("id").alias("lead_id"),
                         F.col("id").alias("rank"),
                         F.lit(None).cast("struct<interaction_id:bigint,channel:string,back:bigint>").alias("touch"))
    touches = (interactions.where(F.col("received_at").isNotNull())
               .join(leads.select("contact_id").distinct(), "contact_id", "left_semi")
               .select("contact_id", backwards("received_at"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("lead_id"),
                       (-F.col("id")).alias("rank"),
                       F.struct(F.col("id").alias("interaction_id"), "channel", backwards("received_at")).alias("touch")))
    answered = last_known_in_order(asked.unionByName(touches), "contact_id", ["back", "kind", "rank"], "touch", "answer")
    return answered.where("kind = 1").select("lead_id", "contact_id", "answer.interaction_id", "answer.channel",
                                             ((F.col("back") - F.col("answer.back")) / 1e6).alias("wait_seconds"))


def contact_versions(contacts: DataFrame, imports: DataFrame) -> DataFrame:
    """Every company and phone a contact's email has had, with the import batch that brought them.

    Rejected batches are left out. The stored contact (the smallest id of an email) comes first;
    an import row that changes neither value adds no version. An email occurs at most once
    in a batch, so its history is no longer than the number of batches. Returns email,
    version, company, phone, batch_id, valid_from and valid_to (null for the last one).
    """
    values = F.struct("company", "phone").alias("known")
    stored = contacts.groupBy("email").agg(F.min_by(F.struct("company", "phone"), "id").alias("known")).select(
        "email", "known", F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("timestamp").alias("valid_from"))
    good = contact_batch_verdicts(imports).where(F.col("reason").isNull()).select("batch_id")
    brought = imports.join(good, "batch_id", "left_semi").select(
        "email", values, "batch_id", F.col("loaded_at").alias("valid_from"))
    in_order = Window.partitionBy("email").orderBy(F.col("valid_from").asc_nulls_first(), F.col("batch_id").asc_nulls_first())
    return (stored.unionByName(brought)
            .withColumns({"before": F.lag("known").over(in_order), "place": F.row_number().over(in_order)})
            .where((F.col("place") == 1) | ~F.col("known").eqNullSafe(F.col("before")))
            .select("email", F.row_number().over(in_order).cast("bigint").alias("version"), "known.company", "known.phone",
                    "batch_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to")))


def refused_reports(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """Status reports that change nothing, with the reason: null_status, off_list_status or unknown_order."""
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("known"))
    reason = (F.when(F.col("status").isNull(), "null_status")
              .when(~F.col("status").isin(list(ORDER_STATUSES)), "off_list_status")
              .when(F.col("known").isNull(), "unknown_order"))
    return reports.join(known, "order_id", "left").select(*reports.columns, reason.alias("reason")).where(
        F.col("reason").isNotNull())


def order_status_changes(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """The changes of every order's status: report_id, order_id, from_status, to_status, changed_at, ended_at.

    Valid reports (an allowed status of a known order) go by (reported_at,
    report_id); one that repeats the status before it changes nothing. A change ends when
    the order's next one begins.
    """
    valid = reports.where(F.col("status").isin(list(ORDER_STATUSES))).join(
        orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    seen = previous_in_order(valid, "order_id", ["reported_at", "report_id"], "status", "from_status")
    changes = seen.where(~F.col("from_status").eqNullSafe(F.col("status"))).withColumns(
        {"back": -F.unix_micros("reported_at"), "back_id": -F.col("report_id")})
    ended = previous_in_order(changes, "order_id", ["back", "back_id"], "reported_at", "ended_at")
    return ended.select("report_id", "order_id", "from_status", F.col("status").alias("to_status"),
                        F.col("reported_at").alias("changed_at"), "ended_at")


def revenue_by_payment_month(orders: DataFrame, reports: DataFrame) -> DataFrame:
    """Money received and refunded per UTC month in which it happened.

    An order is paid at its first Paid report and refunded at its first Refunded
    report after that one, in order of (reported_at, report_id). Reports are reduced to
    one row per order before they meet the orders.
    """
    when = F.struct("reported_at", "report_id")
    paid = reports.where("status = 'Paid'").groupBy("order_id").agg(F.min(when).alias("paid"))
    refunded = (reports.where("status = 'Refunded'").join(paid, "order_id").where(when > F.col("paid"))
                .groupBy("order_id").agg(F.min(when).alias("refunded")))
    amounts = orders.select(F.col("id").alias("order_id"), "amount")

    def monthly(events: DataFrame, column: str) -> DataFrame:
        money = F.col("amount").cast(TOTAL)
        mine = {name: (F.lit(1).cast("bigint"), money) if name == column else (F.lit(0).cast("bigint"), zero_total())
                for name in ("paid", "refunded")}
        return events.join(amounts, "order_id").select(
            utc_month(F.col(f"{column}.reported_at")).alias("month"),
            *[value.alias(f"{name}_{what}") for name, pair in mine.items()
              for what, value in zip(("orders", "amount"), pair)])

    both = monthly(paid, "paid").unionByName(monthly(refunded, "refunded"))
    totals = both.groupBy("month").agg(*[F.sum(c).cast(both.schema[c].dataType).alias(c) for c in both.columns[1:]])
    return totals.withColumn("net_amount", (F.col("paid_amount") - F.col("refunded_amount")).cast(TOTAL))


STEPS = {"first_interaction_at": "timestamp", "first_lead_at": "timestamp", "first_won_at": "timestamp",
         "customer_since": "date", "first_order_at": "timestamp", "first_paid_at": "timestamp"}


def contact_lifecycle(contacts: DataFrame, interactions: DataFrame, leads: DataFrame, changes: DataFrame,
                      customers: DataFrame, orders: DataFrame, reports: DataFrame) -> DataFrame:
    """When each contact first did each step, from an interaction to a payment (null: never).

    Every source is reduced to one row per contact before one last aggregation
    folds them; no raw event is shuffled.
    """
    def steps(source: DataFrame, **found: str) -> DataFrame:
        """The earliest times of some steps per contact, the other steps null."""
        return source.groupBy("contact_id").agg(*[
            (F.min(found[step]) if step in found else F.lit(None)).cast(kind).alias(step)
            for step, kind in STEPS.items()])

    log = changes.groupBy(F.col("lead_id").alias("id")).agg(
        F.min(F.struct("changed_at", "change_id", "old_stage")).alias("first"),
        F.min(F.when(F.col("new_stage") == "Won", F.col("changed_at"))).alias("won_at"))
    began = F.when(F.col("first").isNull(), F.col("stage")).otherwise(F.col("first.old_stage"))
    won = leads.join(log, "id", "left").withColumn(
        "won_at", F.least("won_at", F.when(began == "Won", F.col("created_at"))))
    payments = reports.where("status = 'Paid'").groupBy(F.col("order_id").alias("id")).agg(
        F.min("reported_at").alias("paid_at"))
    bought = (orders.join(payments, "id", "left").groupBy(F.col("customer_id").alias("id"))
              .agg(F.min("created_at").alias("ordered_at"), F.min("paid_at").alias("paid_at")))
    found = [steps(interactions, first_interaction_at="received_at"),
             steps(won, first_lead_at="created_at", first_won_at="won_at"),
             steps(customers.join(bought, "id", "left"), customer_since="since", first_order_at="ordered_at",
                   first_paid_at="paid_at")]
    folded = reduce(DataFrame.unionByName, found).groupBy("contact_id").agg(*[F.min(s).alias(s) for s in STEPS])
    return contacts.select(F.col("id").alias("contact_id")).join(folded, "contact_id", "left")


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def run_paid_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    return paid_order_attribution(*_tables(spark, root, "customer_orders", "customers", "interactions"))


def run_lead_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    return lead_stage_durations(*_tables(spark, root, "leads", "lead_stage_log"))


def run_order_status_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Status changes of all orders; refused reports are written with their reason."""
    orders, reports = _tables(spark, root, "customer_orders", "order_status_reports")
    target = target or run_dir(spark, "order_status_changes")
    write_table_once(spark, refused_reports(orders, reports), f"{target}/refused_reports")
    return order_status_changes(orders, reports)


def run_revenue_by_payment_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_payment_month(*_tables(spark, root, "customer_orders", "order_status_reports"))


def run_contact_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return contact_lifecycle(*_tables(spark, root, "contacts", "interactions", "leads", "lead_stage_log", "customers",
                                      "customer_orders", "order_status_reports"))


def run_monthly_pipeline(spark: SparkSession, root: str, until: str | dt.datetime = DEFAULT_NOW) -> DataFrame:
    return monthly_pipeline(*_tables(spark, root, "leads", "lead_stage_log"), as_utc(until))


def run_interaction_response_gaps(spark: SparkSession, root: str) -> DataFrame:
    return interaction_response_gaps(*_tables(spark, root, "interactions"))


def run_lead_response_times(spark: SparkSession, root: str) -> DataFrame:
    return lead_response_times(*_tables(spark, root, "leads", "interactions"))


def run_contact_versions(spark: SparkSession, root: str) -> DataFrame:
    return contact_versions(*_tables(spark, root, "contacts", "contact_imports"))
