"""A drug prescribed twice to one patient under different names of one group.

A pair ``(a, b)``: same patient, same synonym group, different drug names, and
``0 <= b.ts - a.ts <= within`` (inclusive), with equal times ordered by a tie-break
column so each pair appears once. The same name twice is a refill, never a pair;
names outside the accepted synonym table never pair.

Plan: the synonym table is broadcast after a size check. Time is cut into buckets
one window wide, and rows are joined on ``(patient, group, bucket, name)`` with each
earlier row sent only to the other names present in its bucket and the next. So a
patient with a large share of all orders is spread over many keys, the join never
compares rows more than two windows apart or rows of the same name, and its work
follows the number of pairs. Adaptive execution splits any partition still skewed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.functions.joins import bounded_broadcast
from claimwatch.operators.synonyms import accepted_synonyms
from claimwatch.session import materialize

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def window_seconds(within) -> float:
    """``within`` in seconds: a number of seconds, or text such as ``"1 hour"``."""
    if isinstance(within, (int, float)):
        return within
    match = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", str(within).lower())
    if not match:
        raise ValueError(f"unsupported window {within!r}; use e.g. '45 minutes' or '1 hour'")
    return int(match.group(1)) * _UNITS[match.group(2)]


def with_drug_group(rx: DataFrame, synonyms: DataFrame, drug_col: str = "drug") -> DataFrame:
    """Keep rows whose drug is an accepted name and add its ``drug_group``."""
    groups = bounded_broadcast(accepted_synonyms(synonyms).withColumnRenamed("drug", "_name"),
                               bound=synonyms)
    return rx.join(groups, F.col(drug_col) == F.col("_name"), "inner").drop("_name")


def time_bucket(micros: Column, window_us: int) -> Column:
    return F.floor(micros / F.lit(window_us)) if window_us > 0 else micros


def duplicate_pairs(rx: DataFrame, synonyms: DataFrame, *, id_col: str, ts_col: str,
                    within="1 hour", patient_col: str = "patient_id", drug_col: str = "drug",
                    tie_col: str | None = None, first: str = "first_", second: str = "second_",
                    id_name: str = "msg_id") -> DataFrame:
    """All qualifying pairs of ``rx`` rows, one output row per pair.

    Output: patient, drug_group, ``{first}{id_name}``, ``{first}drug``,
    ``{second}{id_name}``, ``{second}drug``, gap_seconds (whole seconds, floored).
    ``tie_col`` orders rows with equal times (``id_col`` by default). Rows that
    repeat an identity must be whole copies; they are merged here. Calling this runs
    one job, which writes the keyed rows to the shared checkpoint folder.

    Time is cut into buckets one window wide, so a later row lies in the earlier
    row's bucket or the next. The names present in each ``(patient, group, bucket)``
    are gathered first (a set bounded by the group's size, merged map-side). Each
    earlier row is then sent only to the ``(bucket, other name)`` keys that exist,
    and the later rows are keyed by ``(bucket, own name)``. The join compares only
    rows with different names that are close in time, so its work follows the pairs
    found: a patient with many refills of one name adds no comparisons.
    """
    window_us = round(window_seconds(within) * 1_000_000)
    tie = tie_col or id_col
    usable = rx.where(F.col(ts_col).isNotNull() & F.col(patient_col).isNotNull()
                      & F.col(drug_col).isNotNull())
    # Copies of a row are identical. They merge before they are shuffled, and the rows
    # are spread by all their columns, so a bulk import with one time fills no single
    # task. The rows are read three times below, so they are computed once into the
    # shared checkpoint folder.
    rows = materialize(with_drug_group(usable, synonyms, drug_col)
            .select(F.col(patient_col).alias("_patient"), "drug_group",
                    F.col(drug_col).alias("_drug"), F.col(id_col).alias("_id"),
                    F.unix_micros(F.col(ts_col)).alias("_us"), F.col(tie).alias("_tie"))
            .withColumn("_bucket", time_bucket(F.col("_us"), window_us))
            .distinct())
    present = rows.groupBy("_patient", "drug_group", "_bucket").agg(
        F.collect_set("_drug").alias("_names"))
    # Names in bucket k matter to earlier rows of bucket k and of bucket k - 1.
    reach = (F.array(F.col("_bucket"), F.col("_bucket") - 1) if window_us > 0
             else F.array(F.col("_bucket")))
    reachable = present.select("_patient", "drug_group", F.col("_bucket").alias("_target"),
                               "_names", F.explode(reach).alias("_bucket"))
    earlier = (rows.join(reachable, ["_patient", "drug_group", "_bucket"])
               .select("_patient", "drug_group", "_target",
                       F.explode(F.array_remove("_names", F.col("_drug"))).alias("_other"),
                       F.col("_id").alias("_a_id"), F.col("_drug").alias("_a_drug"),
                       F.col("_us").alias("_a_us"), F.col("_tie").alias("_a_tie")))
    later = rows.select("_patient", "drug_group", F.col("_bucket").alias("_target"),
                        F.col("_drug").alias("_other"), F.col("_id").alias("_b_id"),
                        F.col("_us").alias("_b_us"), F.col("_tie").alias("_b_tie"))
    gap = F.col("_b_us") - F.col("_a_us")
    pairs = earlier.join(later, ["_patient", "drug_group", "_target", "_other"]).where(
        (gap >= 0) & (gap <= window_us) & ((gap > 0) | (F.col("_a_tie") < F.col("_b_tie"))))
    return pairs.select(
        F.col("_patient").alias(patient_col), "drug_group",
        F.col("_a_id").alias(f"{first}{id_name}"), F.col("_a_drug").alias(f"{first}drug"),
        F.col("_b_id").alias(f"{second}{id_name}"), F.col("_other").alias(f"{second}drug"),
        F.floor(gap / F.lit(1_000_000)).cast("long").alias("gap_seconds"))


def duplicate_prescriptions(prescriptions: DataFrame, synonyms: DataFrame,
                            within="1 hour") -> DataFrame:
    """Pairs among parsed prescriptions (msg_id, event_ts, patient_id, drug, error).

    Only messages with a null error and a known event time take part. Copies of a
    message may be passed unmerged.
    """
    usable = prescriptions.where(F.col("error").isNull())
    return duplicate_pairs(usable, synonyms, id_col="msg_id", ts_col="event_ts", within=within)


def duplicate_orders(orders: DataFrame, synonyms: DataFrame, within="1 hour") -> DataFrame:
    """Pairs among pharmacy orders; repeated rows of one order_id count once."""
    return duplicate_pairs(orders.select("order_id", "ordered_at", "patient_id", "drug"),
                           synonyms, id_col="order_id", ts_col="ordered_at", within=within,
                           id_name="order_id")


def refill_pairs(orders: DataFrame, within="48 hours") -> DataFrame:
    """How often a patient's drug was ordered again under the same name within a window.

    One row per ``patient_id, drug`` with at least one pair; ``refill_pairs`` counts every
    two orders at most ``within`` apart (inclusive), not only neighbours. Repeated rows of
    one order_id count once. Orders without a drug, patient or time never pair.

    Orders of one time are counted before they are sorted. Each count goes to its own time
    bucket, one window wide, and to the next, so a patient with very many orders is spread
    over many small groups and no pair is ever written out.
    """
    window_us = round(window_seconds(within) * 1_000_000)
    at = F.unix_micros("ordered_at")
    times = (orders.where("drug is not null and patient_id is not null and ordered_at is not null")
             .select("order_id", "patient_id", "drug", at.alias("_us")).distinct()
             .groupBy("patient_id", "drug", "_us").agg(F.count("*").alias("_orders")))
    placed = times.select("*", F.posexplode(F.array(F.lit(0), F.lit(1))).alias("_copy", "_step")).withColumn(
        "_bucket", time_bucket(F.col("_us"), window_us) + F.col("_step"))
    recent = (Window.partitionBy("patient_id", "drug", "_bucket").orderBy("_us")
              .rangeBetween(-window_us, Window.currentRow))
    earlier = F.sum("_orders").over(recent) - F.col("_orders")
    same_time = F.expr("_orders * (_orders - 1) div 2")
    return (placed.withColumn("_pairs", F.col("_orders") * earlier + same_time).where("_copy = 0")
            .groupBy("patient_id", "drug").agg(F.sum("_pairs").alias("refill_pairs")).where("refill_pairs > 0"))
