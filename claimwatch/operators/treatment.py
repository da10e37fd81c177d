"""What patients take at the same time, for how long and from whom, and what their drugs usually cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.functions import hl7
from claimwatch.functions.joins import bounded_broadcast
from claimwatch.operators.duplicates import time_bucket, window_seconds, with_drug_group
from claimwatch.operators.messages import parsed
from claimwatch.operators.synonyms import accepted_synonyms
from claimwatch.session import materialize


def concurrent_prescriptions(orders: DataFrame, synonyms: DataFrame, supply="30 days") -> DataFrame:
    """The most different drugs that each patient had at once: ``patient_id, max_drugs, reached_at``.

    A patient has a drug from ``ordered_at`` until ``supply`` later, the end not included. All
    accepted names of a group are one drug; any other name is a drug of its own.
    ``reached_at`` is the earliest moment with that many. Orders without a drug, patient or
    time are ignored, and repeated rows change nothing.

    Within a time slice as long as one supply, a patient has a drug from the first order to the
    last without a pause. So each patient, drug and slice is reduced to two times before
    anything is put in order, however many orders there are.
    """
    supply_us = round(window_seconds(supply) * 1_000_000)
    names = bounded_broadcast(accepted_synonyms(synonyms).withColumnRenamed("drug", "name"), bound=synonyms)
    at = F.unix_micros("ordered_at")
    slices = (orders.where("drug is not null and patient_id is not null and ordered_at is not null")
              .join(names, F.col("drug") == F.col("name"), "left")
              .select("patient_id", "drug_group", F.when(F.col("drug_group").isNull(), F.col("drug")).alias("other"),
                      at.alias("at"), time_bucket(at, supply_us).alias("slice"))
              .groupBy("patient_id", "drug_group", "other", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    of_drug = Window.partitionBy("patient_id", "drug_group", "other").orderBy("slice")
    ends = F.col("last") + supply_us
    pauses = slices.withColumns({
        "begun": F.coalesce(F.lag(ends).over(of_drug) < F.col("first"), F.lit(True)),
        "ended": F.coalesce(F.lead("first").over(of_drug) > ends, F.lit(True))})
    changes = pauses.select("patient_id", F.explode(F.array(
        F.struct(F.col("first").alias("at"), F.col("begun").cast("long").alias("change")),
        F.struct(ends.alias("at"), (-F.col("ended").cast("long")).alias("change")))).alias("edge")).groupBy(
        "patient_id", "edge.at").agg(F.sum("edge.change").alias("change"))
    in_time = Window.partitionBy("patient_id").orderBy("at")
    most = changes.withColumn("drugs", F.sum("change").over(in_time)).groupBy("patient_id").agg(
        F.max(F.struct("drugs", -F.col("at"))).alias("most"))
    return most.select("patient_id", F.col("most.drugs").alias("max_drugs"),
                       F.timestamp_micros(-F.col("most.col2")).alias("reached_at"))


def price_outliers(orders: DataFrame, synonyms: DataFrame, times: float = 10) -> DataFrame:
    """Orders that cost more than ``times`` the median price of their drug under any name.

    Columns: ``order_id, patient_id, drug, drug_group, amount, usual_amount``. The median is
    exact, over the finite amounts of all orders of the group; repeated rows are one order.
    Names that are not accepted, and groups with a median of 0 or less, give no rows.

    Equal prices are counted first, so the median is taken of the distinct prices of a group
    with their counts, not of its orders.
    """
    finite = F.col("amount").isNotNull() & ~F.isnan("amount") & (F.abs("amount") < float("inf"))
    known = with_drug_group(orders.where(finite).select("order_id", "patient_id", "drug", "amount").distinct(), synonyms)
    prices = known.groupBy("drug_group", F.col("amount").cast("double").alias("price")).agg(F.count("*").alias("orders"))
    usual = prices.groupBy("drug_group").agg(F.percentile("price", F.lit(0.5), F.col("orders")).alias("usual_amount"))
    return known.join(bounded_broadcast(usual, bound=synonyms), "drug_group").where(
        (F.col("usual_amount") > 0) & (F.col("amount").cast("double") > times * F.col("usual_amount"))).select(
        "order_id", "patient_id", "drug", "drug_group", "amount", "usual_amount")


def doctor_shopping(messages: DataFrame, synonyms: DataFrame, within="30 days") -> DataFrame:
    """Patients who got one drug, under any of its names, from several doctors within a period.

    Columns: ``patient_id, drug_group, doctors, period_start, messages``. A period starts with a
    message and lasts for ``within``, both ends included. ``doctors`` is the most in any period,
    ``period_start`` the earliest with that many, and ``messages`` counts those in it. Copies of
    a message count once. Messages that cannot be parsed, or lack a time, an accepted drug
    name or a doctor, are ignored.

    Time is cut into slices as long as a period. Of a doctor's messages in a slice, only the last
    matters to periods that start there, and only the first to those that start in the slice
    before. So each slice is counted by itself, from two times a doctor, and a patient with
    very many messages is spread over many small groups.
    """
    within_us = round(window_seconds(within) * 1_000_000)
    slice_us = within_us + 1
    patient = ["patient_id", "drug_group"]

    def slice_of(at):
        return at - F.pmod(at, F.lit(slice_us))

    prescribed = parsed(messages.where("event_ts is not null")).where("error is null").withColumn(
        "doctor", hl7.doctor(hl7.normalized_text(F.col("value")))).where("doctor is not null")
    at = F.unix_micros("event_ts")
    visits = materialize(with_drug_group(prescribed, synonyms).select(
        "msg_id", *patient, "doctor", at.alias("at"), slice_of(at).alias("slice")).distinct())

    # A doctor counts for periods that start in a slice until their last message there, and
    # again since one period before their first message in the next slice.
    never = F.lit(None).cast("long")
    spans = visits.groupBy(*patient, "slice", "doctor").agg(F.min("at").alias("first"), F.max("at").alias("last")).select(
        *patient, "doctor", F.inline(F.array(
            F.struct("slice", F.col("last").alias("until"), never.alias("since")),
            F.struct((F.col("slice") - slice_us).alias("slice"), never.alias("until"),
                     (F.col("first") - within_us).alias("since")))))
    spans = spans.groupBy(*patient, "slice", "doctor").agg(F.max("until").alias("until"), F.min("since").alias("since"))
    after = F.col("until") + 1
    changes = spans.select(*patient, "slice", F.inline(F.array(
        F.struct(F.when(after.isNotNull(), F.col("slice")).alias("at"), F.lit(1).alias("change")),
        F.struct(after.alias("at"), F.lit(-1).alias("change")),
        F.struct(F.when(F.col("since").isNotNull(), F.greatest("since", after)).alias("at"), F.lit(1).alias("change")))))
    changes = changes.where("at is not null").groupBy(*patient, "slice", "at").agg(F.sum("change").alias("change"))
    in_time = Window.partitionBy(*patient, "slice").orderBy("at")
    most = (changes.withColumn("doctors", F.sum("change").over(in_time)).groupBy(*patient)
            .agg(F.max(F.struct("doctors", (-F.col("at")).alias("before"))).alias("most"))
            .where("most.doctors > 1").select(*patient, "most.doctors", (-F.col("most.before")).alias("start")))

    def visits_from(starts: DataFrame) -> DataFrame:
        first = slice_of(F.col("start"))
        return starts.withColumn("slice", F.explode(F.array(first, first + slice_us))).join(
            visits, [*patient, "slice"]).where(F.col("at").between(F.col("start"), F.col("start") + within_us))

    periods = visits_from(most).groupBy(*patient, "doctors").agg(F.min("at").alias("start"))
    return visits_from(periods).groupBy(*patient, "doctors", "start").agg(F.count("*").alias("messages")).select(
        *patient, "doctors", F.timestamp_micros("start").alias("period_start"), "messages")


def order_spells(orders: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Each order with an accepted drug name as an episode of its own, for :func:`merge_episodes`."""
    known = with_drug_group(orders.where("patient_id is not null and ordered_at is not null"), synonyms)
    return known.select("patient_id", "drug_group", F.col("ordered_at").alias("first_at"), F.col("ordered_at").alias("last_at"),
                        F.lit(1).cast("long").alias("order_count"), F.array("drug").alias("drugs"))


def merge_episodes(parts: DataFrame, pause="30 days") -> DataFrame:
    """Join episodes of one patient and drug that lie at most ``pause`` apart, or overlap.

    Columns, as in ``parts``: ``patient_id, drug_group, first_at, last_at, order_count, drugs``.
    Episodes of any subsets of the orders merge into those of all of them, in any order, as
    long as no order is in two subsets.

    Parts that begin in the same time slice, one pause long, always belong together. They are
    merged first, so that only a row for each slice is put in order, however many orders there are.
    """
    pause_us = round(window_seconds(pause) * 1_000_000)
    drug = ["patient_id", "drug_group"]

    def merged(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy(*drug, *key).agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("order_count").alias("order_count"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("drugs")))).alias("drugs")).drop(*key)

    slices = merged(parts.withColumn("slice", time_bucket(F.unix_micros("first_at"), pause_us)), "slice")
    in_time = Window.partitionBy(*drug).orderBy("first_at")
    reached = F.max(F.unix_micros("last_at")).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = slices.withColumn("begins", F.coalesce(F.unix_micros("first_at") - reached > pause_us, F.lit(True)))
    return merged(begins.withColumn("episode", F.count_if("begins").over(in_time)), "episode")


def weekly_patients(orders: DataFrame, synonyms: DataFrame, precision: int = 14) -> DataFrame:
    """Sketches of who got a drug in a week: ``drug_group, week, patients``; ``week`` is a Monday in UTC.

    A sketch holds at most ``2 ** precision`` small counters, however many patients it has seen,
    and sketches of several weeks merge into that of all their patients, with none counted
    twice. So the orders are read once, and any span of weeks is counted from this table.
    """
    week = F.floor((F.unix_seconds("ordered_at") + 3 * 86_400) / F.lit(7 * 86_400)).cast("int")
    monday = F.date_add(F.lit("1969-12-29").cast("date"), 7 * week)
    return with_drug_group(orders.where("patient_id is not null and ordered_at is not null"), synonyms).groupBy(
        "drug_group", monday.alias("week")).agg(F.hll_sketch_agg("patient_id", precision).alias("patients"))


def recent_patients(sketches: DataFrame, weeks: int = 4) -> DataFrame:
    """Different patients of each drug per week, and in the ``weeks`` weeks that end with it.

    Columns: ``drug_group, week, patients, recent_patients``, for weeks with an order. The counts
    are estimates, with a standard error of about 1% by default.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    spread = sketches.withColumn("later", later).withColumn("week", F.date_add("week", 7 * F.col("later")))
    own = F.when(F.col("later") == 0, F.hll_sketch_estimate("patients"))
    return spread.groupBy("drug_group", "week").agg(
        F.max(own).alias("own"), F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("recent_patients")).where(
        "own is not null").select("drug_group", "week", F.col("own").alias("patients"), "recent_patients")
