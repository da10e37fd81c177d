"""Claim-table jobs: statistics, the expensive-claim report and constraint checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.operators import claims as ops
from claimwatch.schemas import CLAIM_REPORT, CLAIMS
from claimwatch.session import materialize, work_path
from claimwatch.sources.report import write_report
from claimwatch.sources.tables import read_table
from claimwatch.sources.versions import latest_version, write_version

# Default bound for the fixed-threshold filter, and the snapshot time of the
# as-of report: the first quarter of 2026, UTC.
DEFAULT_THRESHOLD = 1000.0
DEFAULT_CUTOFF = "2026-03-31T23:59:59Z"


def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "claims")


def claims_typed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.to_claims(_claims(spark, base_dir))


def claim_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.claim_stats(_claims(spark, base_dir))


def claim_threshold_job(spark: SparkSession, base_dir: str, k: float = 1.0) -> DataFrame:
    return ops.claim_threshold(_claims(spark, base_dir), k)


def claims_above_threshold_job(spark: SparkSession, base_dir: str,
                               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return ops.above_threshold(_claims(spark, base_dir), threshold)


def suspicious_claims_job(spark: SparkSession, base_dir: str, k: float = 1.0) -> DataFrame:
    return ops.suspicious_claims(_claims(spark, base_dir), k)


def suspicious_claims_report_job(spark: SparkSession, base_dir: str,
                                 report_path: str | None = None) -> DataFrame:
    """Write the k = 1 report as one CSV file with a header; return it read back."""
    path = report_path or work_path(spark, "suspicious-claims-report")
    claims = ops.to_claims(_claims(spark, base_dir))
    report = write_report(ops.suspicious_claims(claims), path)
    return spark.read.schema(CLAIM_REPORT).option("header", True).csv(report)


def claim_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.claim_violations(_claims(spark, base_dir))


def write_claims_quarantine(claims: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write new versions of the clean claims and the quarantine (with its violation).

    The labelled rows are computed once, into the shared checkpoint folder, for both
    writes; every input row lands in exactly one output.
    """
    labelled = materialize(ops.claim_violations(claims))
    write_version(labelled.where(F.col("violation").isNull()).select(*ops.CLAIM_COLUMNS), clean_path)
    write_version(labelled.where(F.col("violation").isNotNull()), quarantine_path)


def claims_quarantine_job(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Split the claims into clean and quarantined tables; return the clean one."""
    out = out_dir or work_path(spark, "claims-quarantine")
    write_claims_quarantine(_claims(spark, base_dir), f"{out}/clean", f"{out}/quarantine")
    return spark.read.schema(CLAIMS).parquet(latest_version(spark, f"{out}/clean"))


def valid_suspicious_claims_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.valid_suspicious_claims(_claims(spark, base_dir))


def suspicious_claims_as_of_job(spark: SparkSession, base_dir: str,
                                cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return ops.suspicious_claims_as_of(_claims(spark, base_dir), cutoff)


def report_changes_job(spark: SparkSession, base_dir: str, earlier=None, later=None) -> DataFrame:
    """Changes of the expensive-claim report between two times, by default over the last 7 days of claims."""
    claims = _claims(spark, base_dir)
    later = later or claims.agg(F.max("created_at")).first()[0]
    earlier = earlier or later and later - dt.timedelta(days=7)
    return ops.report_changes(claims, earlier, later)


CLAIM_STATS_SQL = """
SELECT count(*) AS claim_count, count(amount) AS amount_count,
       avg(amount)::DOUBLE AS mean_amount, stddev_pop(amount) AS stddev_pop_amount
FROM claims
"""

CLAIM_THRESHOLD_SQL = """
SELECT avg(amount)::DOUBLE + stddev_pop(amount) AS threshold FROM claims
"""

CLAIMS_ABOVE_THRESHOLD_SQL = f"""
SELECT id, patient_id, amount, created_at FROM claims WHERE amount > {DEFAULT_THRESHOLD}
"""

SUSPICIOUS_CLAIMS_SQL = """
WITH t AS (SELECT avg(amount)::DOUBLE + stddev_pop(amount) AS threshold FROM claims)
SELECT id, patient_id, format('{:,.2f}', amount) AS amt, 'true' AS flagged
FROM claims, t
WHERE amount > t.threshold
ORDER BY amount DESC, id ASC NULLS LAST
"""

CLAIM_VIOLATIONS_SQL = """
WITH ids AS (SELECT id, count(*) AS n FROM claims WHERE id IS NOT NULL GROUP BY id)
SELECT c.id, c.patient_id, c.amount, c.created_at,
       CASE WHEN c.id IS NULL THEN 'null_id'
            WHEN c.patient_id IS NULL THEN 'null_patient_id'
            WHEN c.amount IS NULL THEN 'null_amount'
            WHEN ids.n > 1 THEN 'duplicate_id' END AS violation
FROM claims c LEFT JOIN ids ON c.id = ids.id
"""

CLAIMS_QUARANTINE_SQL = f"""
SELECT id, patient_id, amount, created_at FROM ({CLAIM_VIOLATIONS_SQL}) WHERE violation IS NULL
"""

VALID_SUSPICIOUS_CLAIMS_SQL = f"""
WITH v AS ({CLAIMS_QUARANTINE_SQL}),
     t AS (SELECT avg(amount)::DOUBLE + stddev_pop(amount) AS threshold FROM v)
SELECT id, patient_id, format('{{:,.2f}}', amount) AS amt, 'true' AS flagged
FROM v, t WHERE amount > t.threshold
ORDER BY amount DESC, id ASC NULLS LAST
"""

SUSPICIOUS_CLAIMS_AS_OF_SQL = f"""
WITH s AS (SELECT * FROM claims WHERE created_at <= TIMESTAMPTZ '{DEFAULT_CUTOFF}'),
     t AS (SELECT avg(amount)::DOUBLE + stddev_pop(amount) AS threshold FROM s)
SELECT id, patient_id, format('{{:,.2f}}', amount) AS amt, 'true' AS flagged
FROM s, t WHERE amount > t.threshold
ORDER BY amount DESC, id ASC NULLS LAST
"""

SUSPICIOUS_CLAIMS_REPORT_SQL = SUSPICIOUS_CLAIMS_SQL

REPORT_CHANGES_SQL = """
WITH times AS (SELECT max(created_at) AS later, max(created_at) - INTERVAL 7 DAY AS earlier FROM claims),
     t AS (SELECT avg(amount) FILTER (created_at <= earlier)::DOUBLE
                  + stddev_pop(amount) FILTER (created_at <= earlier) AS before,
                  avg(amount) FILTER (created_at <= later)::DOUBLE
                  + stddev_pop(amount) FILTER (created_at <= later) AS after FROM claims, times),
     c AS (SELECT id, patient_id, format('{:,.2f}', amount) AS amt,
                  count(*) FILTER (created_at <= later AND amount > after)
                  - count(*) FILTER (created_at <= earlier AND amount > before) AS more
           FROM claims, times, t WHERE amount IS NOT NULL GROUP BY ALL)
SELECT id, patient_id, amt, CASE WHEN more > 0 THEN 'entered' ELSE 'left' END AS change, abs(more) AS copies
FROM c WHERE more <> 0
"""
