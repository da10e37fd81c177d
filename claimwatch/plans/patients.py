"""Per-patient jobs: billing against orders, and everything suspicious about a patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwatch.operators import patients as ops
from claimwatch.operators import treatment
from claimwatch.operators.billing import match_claims
from claimwatch.plans.detection import DUPLICATE_PRESCRIPTIONS_SQL, duplicate_prescriptions_job
from claimwatch.plans.messages import PARSE_PRESCRIPTIONS_SQL, first_segment_sql, segments_sql
from claimwatch.plans.synonyms import ACCEPTED_SYNONYMS_SQL
from claimwatch.session import work_path
from claimwatch.sources.tables import read_table
from claimwatch.sources.versions import write_version


def claims_orders_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find patients billed without any order, and orders that were never billed."""
    return ops.reconcile_claims(read_table(spark, base_dir, "claims"), read_table(spark, base_dir, "rx_orders"))


def suspicious_patients_job(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Write the list of suspicious patients as the new version of the report; return it read back."""
    found = ops.suspicious_patients(read_table(spark, base_dir, "claims"), duplicate_prescriptions_job(spark, base_dir))
    report = write_version(found, report_path or work_path(spark, "suspicious-patients"))
    return spark.read.schema(found.schema).parquet(report)


def claim_order_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each billed claim with the order it bills, claims without one, and orders never billed."""
    return match_claims(read_table(spark, base_dir, "claims"), read_table(spark, base_dir, "rx_orders"))


def concurrent_prescriptions_job(spark: SparkSession, base_dir: str, supply="30 days") -> DataFrame:
    """The most different drugs that each patient had at once."""
    return treatment.concurrent_prescriptions(read_table(spark, base_dir, "rx_orders"),
                                              read_table(spark, base_dir, "drug_synonyms"), supply)


def order_price_outliers_job(spark: SparkSession, base_dir: str, times: float = 10) -> DataFrame:
    """Orders priced far above the median of their drug."""
    return treatment.price_outliers(read_table(spark, base_dir, "rx_orders"),
                                    read_table(spark, base_dir, "drug_synonyms"), times)


def doctor_shopping_job(spark: SparkSession, base_dir: str, within="30 days") -> DataFrame:
    """Patients who got one drug, under any of its names, from several doctors within a period."""
    return treatment.doctor_shopping(read_table(spark, base_dir, "hl7_archive"),
                                     read_table(spark, base_dir, "drug_synonyms"), within)


def weekly_patient_counts_job(spark: SparkSession, base_dir: str, weeks: int = 4, store: str | None = None) -> DataFrame:
    """Store a sketch of each drug's patients per week, and count them by week and over several."""
    sketches = treatment.weekly_patients(read_table(spark, base_dir, "rx_orders"), read_table(spark, base_dir, "drug_synonyms"))
    stored = write_version(sketches, store or work_path(spark, "weekly-patients"))
    return treatment.recent_patients(spark.read.schema(sketches.schema).parquet(stored), weeks)


CLAIMS_ORDERS_RECONCILIATION_SQL = """
WITH c AS (SELECT patient_id, count(*) AS n, coalesce(sum(amount), 0) AS total FROM claims GROUP BY patient_id),
     o AS (SELECT patient_id, count(*) AS n, coalesce(sum(amount::DOUBLE), 0) AS total
           FROM (SELECT DISTINCT order_id, patient_id, amount FROM rx_orders) GROUP BY patient_id)
SELECT coalesce(c.patient_id, o.patient_id) AS patient_id, coalesce(c.n, 0) AS claim_count,
       coalesce(c.total, 0) AS claimed_amount, coalesce(o.n, 0) AS order_count,
       coalesce(o.total, 0) AS ordered_amount
FROM c FULL JOIN o ON c.patient_id = o.patient_id
"""

SUSPICIOUS_PATIENTS_SQL = f"""
WITH t AS (SELECT avg(amount)::DOUBLE + stddev_pop(amount) AS threshold FROM claims),
     e AS (SELECT printf('%07d', patient_id) AS patient_id, count(*) AS n, sum(amount) AS total
           FROM claims, t WHERE amount > threshold AND patient_id IS NOT NULL GROUP BY ALL),
     d AS (SELECT patient_id, count(*) AS n FROM ({DUPLICATE_PRESCRIPTIONS_SQL}) GROUP BY patient_id)
SELECT coalesce(e.patient_id, d.patient_id) AS patient_id, coalesce(e.n, 0) AS expensive_claims,
       coalesce(e.total, 0) AS expensive_amount, coalesce(d.n, 0) AS duplicate_pairs
FROM e FULL JOIN d ON e.patient_id = d.patient_id
"""

# A claim finds no order when orders so far less claims so far falls below its lowest point;
# otherwise the n-th claim with an order bills the n-th order.
CLAIM_ORDER_MATCHES_SQL = """
WITH o AS (SELECT DISTINCT order_id, ordered_at, patient_id, try_cast(amount::DOUBLE AS DECIMAL(18, 2)) AS amount
           FROM rx_orders),
     e AS (SELECT id AS claim_id, created_at, NULL::BIGINT AS order_id, NULL::TIMESTAMPTZ AS ordered_at,
                  patient_id, amount, 1 AS claim, coalesce(created_at, 'infinity'::TIMESTAMPTZ) AS moment FROM claims
           UNION ALL SELECT NULL, NULL, order_id, ordered_at, patient_id, amount, 0, ordered_at FROM o),
     s AS (SELECT *, sum(claim) OVER w AS claims, sum(1 - claim) OVER w AS orders, sum(1 - 2 * claim) OVER w AS balance,
                  row_number() OVER w AS place
           FROM e WHERE patient_id IS NOT NULL AND amount IS NOT NULL
           WINDOW w AS (PARTITION BY patient_id, amount ORDER BY moment, claim, order_id, claim_id NULLS LAST
                        ROWS UNBOUNDED PRECEDING)),
     l AS (SELECT *, least(0, min(balance) OVER (PARTITION BY patient_id, amount ORDER BY place
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS lowest FROM s),
     c AS (SELECT *, CASE WHEN balance >= lowest THEN claims + lowest END AS nth FROM l WHERE claim = 1),
     p AS (SELECT * FROM l WHERE claim = 0)
SELECT c.claim_id, c.created_at, p.order_id, p.ordered_at, coalesce(c.patient_id, p.patient_id) AS patient_id,
       coalesce(c.amount, p.amount) AS amount,
       CASE WHEN p.claim IS NULL THEN 'no_order' WHEN c.claim IS NULL THEN 'unbilled' ELSE 'matched' END AS status
FROM c FULL JOIN p ON c.patient_id = p.patient_id AND c.amount = p.amount AND c.nth = p.orders
UNION ALL
SELECT claim_id, created_at, order_id, ordered_at, patient_id, amount,
       CASE claim WHEN 1 THEN 'no_order' ELSE 'unbilled' END
FROM e WHERE patient_id IS NULL OR amount IS NULL
"""

CONCURRENT_PRESCRIPTIONS_SQL = f"""
WITH a AS ({ACCEPTED_SYNONYMS_SQL}),
     o AS (SELECT DISTINCT patient_id, ordered_at, drug_group, CASE WHEN drug_group IS NULL THEN o.drug END AS other
           FROM rx_orders o LEFT JOIN a ON o.drug = a.drug WHERE o.drug IS NOT NULL),
     t AS (SELECT DISTINCT patient_id, ordered_at AS moment FROM o),
     n AS (SELECT t.patient_id, t.moment, count(DISTINCT (o.drug_group, o.other)) AS drugs
           FROM t JOIN o ON o.patient_id = t.patient_id AND o.ordered_at <= t.moment AND o.ordered_at > t.moment - INTERVAL 720 HOUR
           GROUP BY ALL)
SELECT patient_id, max(drugs) AS max_drugs, arg_max(moment, (drugs, -epoch_us(moment))) AS reached_at FROM n GROUP BY patient_id
"""

ORDER_PRICE_OUTLIERS_SQL = f"""
WITH a AS ({ACCEPTED_SYNONYMS_SQL}),
     o AS (SELECT DISTINCT order_id, patient_id, o.drug, drug_group, amount
           FROM rx_orders o JOIN a ON o.drug = a.drug WHERE isfinite(amount)),
     u AS (SELECT drug_group, median(amount::DOUBLE) AS usual_amount FROM o GROUP BY drug_group)
SELECT order_id, patient_id, drug, o.drug_group, amount, usual_amount
FROM o JOIN u USING (drug_group) WHERE usual_amount > 0 AND amount::DOUBLE > 10 * usual_amount
"""

DOCTOR_SHOPPING_SQL = f"""
WITH m AS (SELECT DISTINCT msg_id, value FROM hl7_archive),
{segments_sql('m')},
pv1 AS ({first_segment_sql('PV1')}),
a AS ({ACCEPTED_SYNONYMS_SQL}),
r AS (SELECT p.msg_id, event_ts, patient_id, drug_group, split_part(split_part(pv1.seg, '|', 8), '^', 1) AS doctor
      FROM ({PARSE_PRESCRIPTIONS_SQL}) p JOIN pv1 ON p.msg_id = pv1.msg_id JOIN a ON p.drug = a.drug
      WHERE error IS NULL AND event_ts IS NOT NULL AND doctor <> ''),
t AS (SELECT s.patient_id, s.drug_group, s.event_ts AS period_start, count(DISTINCT doctor) AS doctors, count(*) AS messages
      FROM (SELECT DISTINCT patient_id, drug_group, event_ts FROM r) s
      JOIN r ON r.patient_id = s.patient_id AND r.drug_group = s.drug_group
            AND r.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 720 HOUR
      GROUP BY ALL)
SELECT patient_id, drug_group, doctors, period_start, messages FROM t WHERE doctors > 1
QUALIFY row_number() OVER (PARTITION BY patient_id, drug_group ORDER BY doctors DESC, period_start) = 1
"""
