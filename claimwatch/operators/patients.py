"""Findings about claims and prescriptions, brought together per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.amounts import patient_key
from claimwatch.operators.claims import above_threshold, claim_threshold
from claimwatch.schemas import AMOUNT


def reconcile_claims(claims: DataFrame, orders: DataFrame) -> DataFrame:
    """Billed claims beside pharmacy orders, one row per patient found in either.

    Columns: ``patient_id, claim_count, claimed_amount, order_count, ordered_amount``. A
    patient billed without an order has ``order_count`` 0, and one never billed has
    ``claim_count`` 0. All rows of ``claims`` count; repeated rows of one order_id are one
    order. Rows without a patient form one row with a null ``patient_id``. Sums without
    amounts are 0.

    Both tables are stacked and summed together, which merges each patient's rows before
    the shuffle, so a patient with very many rows costs no task more than others.
    """
    orders = orders.select("order_id", "patient_id", "amount").distinct()
    billed = claims.select("patient_id", F.lit(1).alias("claim"), F.col("amount").alias("claimed"),
                           F.lit(0).alias("ordered"), F.lit(None).cast("double").alias("order_amount"))
    ordered = orders.select("patient_id", F.lit(0).alias("claim"), F.lit(None).cast(AMOUNT).alias("claimed"),
                            F.lit(1).alias("ordered"), F.col("amount").cast("double").alias("order_amount"))
    return billed.unionByName(ordered).groupBy("patient_id").agg(
        F.sum("claim").alias("claim_count"),
        F.coalesce(F.sum("claimed"), F.lit(0).cast("decimal(28,2)")).alias("claimed_amount"),
        F.sum("ordered").alias("order_count"),
        F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("ordered_amount"))


def suspicious_patients(claims: DataFrame, duplicates: DataFrame, k: float = 1.0) -> DataFrame:
    """Patients with an unusually expensive claim or a drug prescribed twice.

    ``duplicates`` has one row per pair of prescriptions, with the text ``patient_id`` of
    messages; claims get the same padded id. Columns: ``patient_id, expensive_claims,
    expensive_amount, duplicate_pairs``, each 0 where there are none. Claims without a
    patient count towards the threshold but name nobody.
    """
    expensive = above_threshold(claims, claim_threshold(claims, k)).where("patient_id is not null").select(
        patient_key(F.col("patient_id")).alias("patient_id"), F.lit(1).alias("expensive"), "amount", F.lit(0).alias("pair"))
    pairs = duplicates.select("patient_id", F.lit(0).alias("expensive"), F.lit(0).cast(AMOUNT).alias("amount"),
                              F.lit(1).alias("pair"))
    return expensive.unionByName(pairs).groupBy("patient_id").agg(
        F.sum("expensive").alias("expensive_claims"), F.sum("amount").alias("expensive_amount"),
        F.sum("pair").alias("duplicate_pairs"))
