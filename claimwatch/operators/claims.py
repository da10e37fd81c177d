"""Expensive-claim detection and claim-table hygiene.

A claim is suspicious when its amount is strictly above ``mean + k * stddev_pop`` of all
non-null amounts. The mean is an exact decimal average, and amounts are compared with the
threshold in whole cents, so a table of equal amounts flags nothing (a double can land
just below the common value and flag all).
Outliers count towards their own threshold, and repeated rows count each time.

Plan shape: a partial+final hash aggregate over the amount column alone gives the
threshold as a scalar subquery; the claims scan filters against it, and only the
flagged rows are sorted. Nothing is collected to the driver and nothing is joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.amounts import format_amount
from claimwatch.functions.joins import bounded_broadcast
from claimwatch.schemas import AMOUNT
from claimwatch.session import materialize

CLAIM_COLUMNS = ("id", "patient_id", "amount", "created_at")
REPORT_COLUMNS = ("id", "patient_id", "amt", "flagged")
VIOLATIONS = ("null_id", "null_patient_id", "null_amount", "duplicate_id")


def to_claims(df: DataFrame, column_map: Mapping[str, str] | None = None) -> DataFrame:
    """Project a raw source onto the four typed claim columns.

    ``column_map`` maps each claim column to a source column (identity by default).
    Values that do not convert become null instead of failing the job; a null
    ``created_at`` becomes the job's start time, one value per query.
    """
    names = {c: c for c in CLAIM_COLUMNS}
    names.update(column_map or {})
    return df.select(
        F.col(names["id"]).try_cast("long").alias("id"),
        F.col(names["patient_id"]).try_cast("long").alias("patient_id"),
        F.col(names["amount"]).try_cast(AMOUNT).alias("amount"),
        F.coalesce(F.col(names["created_at"]).try_cast("timestamp"),
                   F.current_timestamp()).alias("created_at"),
    )


def claim_stats(claims: DataFrame) -> DataFrame:
    """One row: claim_count, amount_count, mean_amount, stddev_pop_amount."""
    return claims.agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count("amount").alias("amount_count"),
        _mean().alias("mean_amount"),
        F.stddev_pop("amount").alias("stddev_pop_amount"),
    )


def _mean() -> Column:
    # Divided as decimals and only then rounded to a double, so equal amounts give a
    # mean equal to each of them.
    return (F.sum("amount").cast("decimal(38,18)") / F.count("amount")).cast("double")


def _threshold_expr(k: float) -> Column:
    return _mean() + F.lit(float(k)) * F.stddev_pop("amount")


def claim_threshold(claims: DataFrame, k: float = 1.0) -> DataFrame:
    """One row: ``threshold = mean + k * stddev_pop`` of non-null amounts, or null."""
    return claims.agg(_threshold_expr(k).alias("threshold"))


def is_above(threshold: DataFrame | float) -> Column:
    """Whether ``amount`` is strictly above the threshold; null for a null amount.

    ``threshold`` is a number or a one-row DataFrame with a ``threshold`` column. A
    frame becomes a scalar subquery: it is computed once, before the claims scan.
    Amounts are whole cents, so the threshold is cut to cents and compared as a decimal,
    which lets the filter reach the scan. The rounding before the cut removes the last
    digits of a double, which would put 0.78 at 0.7799999999999999.
    """
    limit = threshold.select("threshold").scalar() if isinstance(threshold, DataFrame) \
        else F.lit(threshold)
    return F.col("amount") > F.floor(limit.cast("decimal(30,8)"), F.lit(2)).cast(AMOUNT)


def above_threshold(claims: DataFrame, threshold: DataFrame | float) -> DataFrame:
    """Rows whose amount is strictly above the threshold; null amounts are dropped."""
    return claims.where(is_above(threshold))


def order_by_amount(claims: DataFrame) -> DataFrame:
    """Amount descending, then id ascending with nulls last, so ties are deterministic."""
    return claims.orderBy(F.col("amount").desc(), F.col("id").asc_nulls_last())


def claim_report(flagged: DataFrame) -> DataFrame:
    """Report rows: id, patient_id, amt (formatted amount) and the text ``true``."""
    return flagged.select("id", "patient_id", format_amount(F.col("amount")).alias("amt"),
                          F.lit("true").alias("flagged"))


def suspicious_claims(claims: DataFrame, k: float = 1.0) -> DataFrame:
    """Claims above ``mean + k * stddev_pop`` as ordered report rows."""
    flagged = above_threshold(claims, claim_threshold(claims, k))
    return claim_report(order_by_amount(flagged))


def _repeated_ids(claims: DataFrame) -> DataFrame:
    """The ids that more than one row has."""
    return materialize(claims.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
                       .where(F.col("_rows") > 1).select("id"))


def claim_violations(claims: DataFrame) -> DataFrame:
    """Add ``violation``: the first broken constraint, or null for a valid row.

    Constraints are NOT NULL on id, patient_id and amount, then the primary key:
    every row of an id that occurs more than once gets ``duplicate_id``. A null
    created_at is fine, since the table supplies a default.

    Repeated ids are found with a partially aggregated count per id over the id
    column alone, computed once into the shared checkpoint folder (calling this runs
    that job). When they are few, as in a table that mostly keeps its key, they are
    broadcast and the claims are labelled where they are read, without a shuffle;
    otherwise the join shuffles on id and adaptive skew handling splits a hot id on
    the preserved side. Rows with a null id skip the join, so they never gather in
    one task.
    """
    keyed = claims.where(F.col("id").isNotNull())
    repeated = _repeated_ids(claims).withColumn("_repeated", F.lit(True))
    labelled = (keyed.join(bounded_broadcast(repeated), "id", "left")
                .unionByName(claims.where(F.col("id").isNull())
                             .withColumn("_repeated", F.lit(None).cast("boolean"))))
    violation = (F.when(F.col("id").isNull(), "null_id")
                 .when(F.col("patient_id").isNull(), "null_patient_id")
                 .when(F.col("amount").isNull(), "null_amount")
                 .when(F.col("_repeated"), "duplicate_id"))
    return labelled.select(*CLAIM_COLUMNS, violation.alias("violation"))


def valid_claims(claims: DataFrame) -> DataFrame:
    """Rows that break no constraint, with the four claim columns."""
    complete = claims.where("id is not null and patient_id is not null and amount is not null")
    return complete.join(bounded_broadcast(_repeated_ids(claims)), "id", "left_anti").select(*CLAIM_COLUMNS)


def quarantined_claims(claims: DataFrame) -> DataFrame:
    """Rows that break a constraint, with the four claim columns and the violation."""
    return claim_violations(claims).where(F.col("violation").isNotNull())


def valid_suspicious_claims(claims: DataFrame, k: float = 1.0) -> DataFrame:
    """The expensive-claim report over the rows that satisfy the table's constraints."""
    return suspicious_claims(valid_claims(claims), k)


def claims_as_of(claims: DataFrame, cutoff) -> DataFrame:
    """Snapshot of a growing table: rows inserted at or before ``cutoff``.

    The filter is a literal, so it reaches the scan as a pushed-down predicate.
    """
    return claims.where(F.col("created_at") <= F.lit(cutoff).cast("timestamp"))


def suspicious_claims_as_of(claims: DataFrame, cutoff, k: float = 1.0) -> DataFrame:
    """Expensive-claim report with threshold and rows from the same snapshot."""
    return suspicious_claims(claims_as_of(claims, cutoff), k)


def report_changes(claims: DataFrame, earlier, later) -> DataFrame:
    """What entered or left the expensive-claim report between two points in time.

    Columns: ``id, patient_id, amt, change, copies``. Each report is that of
    ``suspicious_claims_as_of``, with the threshold of its own snapshot, so an old claim can
    enter or leave when the threshold moves. ``change`` is ``entered`` or ``left`` and ``copies``
    how many more or fewer equal rows the later report has.
    """
    signed = []
    for cutoff, sign in ((earlier, -1), (later, 1)):
        known = claims_as_of(claims, cutoff)
        flagged = claim_report(above_threshold(known, claim_threshold(known)))
        signed.append(flagged.select("id", "patient_id", "amt", F.lit(sign).alias("sign")))
    return signed[0].unionByName(signed[1]).groupBy("id", "patient_id", "amt").agg(F.sum("sign").alias("change")).where(
        "change != 0").select("id", "patient_id", "amt", F.when(F.col("change") > 0, "entered").otherwise("left").alias("change"),
                              F.abs("change").alias("copies"))
