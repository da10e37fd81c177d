"""Streaming duplicate-prescription alerts with bounded join state.

The parsed stream is joined with itself on ``(patient, group, time bucket, name)``
with the time-range condition ``a.ts <= b.ts <= a.ts + within``. Both sides carry a
watermark ``lateness`` behind the largest event time seen, so Spark drops join state
older than about ``within + lateness``. Copies of one record yield the same pair, so
pairs are merged within the watermark after the join, which keeps that state as
small as the number of pairs.

A record is dropped as late once its time is more than ``lateness`` behind the
watermark fixed by the batch before the previous one (Spark's rule for chained
stateful operators), so a pair is lost only when a record is at least that late;
read in one micro-batch, the result equals the batch pairs. Each pair is appended
once; the file sink's commit log makes that hold across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.joins import bounded_broadcast
from claimwatch.operators.duplicates import time_bucket, window_seconds
from claimwatch.operators.synonyms import synonym_sets


def duplicate_prescription_stream(rx: DataFrame, synonyms: DataFrame, *, id_col: str,
                                  tie_col: str, key: list[str], within="1 hour",
                                  lateness="10 minutes", ts_col: str = "event_ts",
                                  patient_col: str = "patient_id") -> DataFrame:
    """Pairs from a stream of parsed prescriptions (rows with a null error only).

    ``key`` identifies a record (copies share it), ``id_col`` is the id reported in
    the output and ``tie_col`` orders records with equal times.

    Join keys are ``(patient, group, bucket, name)``: an earlier record is held under
    each other name of its group, in its bucket and the next; a later record under
    its own name. A new record therefore meets only records of other names close in
    time, never a patient's same-name refills, however many there are.
    """
    within_s = window_seconds(within)
    window_us = within_s * 1_000_000
    usable = (rx.where(F.col("error").isNull() & F.col(ts_col).isNotNull()
                       & F.col(patient_col).isNotNull() & F.col("drug").isNotNull())
              .withWatermark(ts_col, lateness))
    sets = bounded_broadcast(synonym_sets(synonyms).select(
        F.col("drug").alias("_name"), "drug_group", F.col("synonyms").alias("_names")),
        bound=synonyms)
    grouped = (usable.join(sets, F.col("drug") == F.col("_name"), "inner").drop("_name")
               .withColumn("_bucket", time_bucket(F.unix_micros(F.col(ts_col)), window_us)))
    a = (grouped
         .withColumn("_other", F.explode(F.array_remove("_names", F.col("drug"))))
         .select(F.col(patient_col).alias("_a_patient"), F.col("drug_group").alias("_a_group"),
                 F.explode(F.array(F.col("_bucket"), F.col("_bucket") + 1)).alias("_a_bucket"),
                 F.col("_other").alias("_a_other"),
                 F.col(id_col).alias("_a_id"), F.col("drug").alias("_a_drug"),
                 F.col(ts_col).alias("_a_ts"), F.col(tie_col).alias("_a_tie")))
    b = grouped.select(F.col(patient_col).alias("_b_patient"), F.col("drug_group").alias("_b_group"),
                       F.col("_bucket").alias("_b_bucket"),
                       F.col(id_col).alias("_b_id"), F.col("drug").alias("_b_drug"),
                       F.col(ts_col).alias("_b_ts"), F.col(tie_col).alias("_b_tie"))
    condition = ((F.col("_a_patient") == F.col("_b_patient"))
                 & (F.col("_a_group") == F.col("_b_group"))
                 & (F.col("_a_bucket") == F.col("_b_bucket"))
                 & (F.col("_a_other") == F.col("_b_drug"))
                 & (F.col("_b_ts") >= F.col("_a_ts"))
                 & (F.col("_b_ts") <= F.col("_a_ts") + F.expr(f"INTERVAL {within_s} SECONDS"))
                 & ((F.col("_b_ts") > F.col("_a_ts")) | (F.col("_a_tie") < F.col("_b_tie"))))
    # Copies of a record pair identically, so repeated pairs are merged here, on the
    # few pairs rather than on every record of both join sides. Only the later
    # record's time is kept as the pair's event time.
    gap = F.unix_micros(F.col("_b_ts")) - F.unix_micros(F.col("_a_ts"))
    pairs = a.join(b, condition, "inner").select(
        F.col("_a_patient").alias(patient_col), F.col("_a_group").alias("drug_group"),
        F.col("_a_id").alias("first_msg_id"), F.col("_a_drug").alias("first_drug"),
        F.col("_b_id").alias("second_msg_id"), F.col("_b_drug").alias("second_drug"),
        F.floor(gap / F.lit(1_000_000)).cast("long").alias("gap_seconds"), "_b_ts")
    return (pairs.dropDuplicatesWithinWatermark(["first_msg_id", "second_msg_id"])
            .drop("_b_ts"))
