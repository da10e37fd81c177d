"""Duplicate-prescription detection, anomaly injection and recall jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwatch.operators import duplicates, inject
from claimwatch.operators import messages as ops_messages
from claimwatch.operators.messages import parse_prescriptions
from claimwatch.plans.messages import _PARSED_SQL, segments_sql, first_segment_sql, _DRUG_SQL
from claimwatch.plans.synonyms import ACCEPTED_SYNONYMS_SQL, SYNONYM_SETS_SQL
from claimwatch.sources.tables import read_table


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def duplicate_prescriptions_job(spark: SparkSession, base_dir: str,
                                within: str = "1 hour") -> DataFrame:
    # Copies of a message are merged inside the pairing, so the parse is not merged
    # (and shuffled) on its own first.
    rx = ops_messages.parsed(_table(spark, base_dir, "hl7_archive")).select(
        "msg_id", "event_ts", "patient_id", "drug", "error")
    return duplicates.duplicate_prescriptions(rx, _table(spark, base_dir, "drug_synonyms"),
                                              within)


def duplicate_orders_job(spark: SparkSession, base_dir: str,
                         within: str = "1 hour") -> DataFrame:
    return duplicates.duplicate_orders(_table(spark, base_dir, "rx_orders"),
                                       _table(spark, base_dir, "drug_synonyms"), within)


def claim_refill_pairs_job(spark: SparkSession, base_dir: str, within: str = "48 hours") -> DataFrame:
    """Refills per patient and drug, to tell them from renamed duplicates."""
    return duplicates.refill_pairs(_table(spark, base_dir, "rx_orders"), within)


def marked_claims_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inject.mark_sample(_table(spark, base_dir, "claims"))


def inject_expensive_claims_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inject.inject_expensive_claims(_table(spark, base_dir, "claims"))


def expensive_claim_recall_job(spark: SparkSession, base_dir: str,
                               flat: bool = True) -> DataFrame:
    return inject.expensive_claim_recall(_table(spark, base_dir, "claims"), flat)


def inject_alias_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inject.inject_alias_duplicates(_table(spark, base_dir, "hl7_archive"),
                                          _table(spark, base_dir, "drug_synonyms"))


def alias_duplicate_recall_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inject.alias_duplicate_recall(_table(spark, base_dir, "hl7_archive"),
                                         _table(spark, base_dir, "drug_synonyms"))


def alias_rewritten_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops_messages.alias_rewritten_messages(_table(spark, base_dir, "hl7_archive"),
                                                 _table(spark, base_dir, "drug_synonyms"))


def _hash_sql(salt: str, key: str) -> str:
    return f"('0x' || substr(md5('{salt}:' || {key}::VARCHAR), 1, 8))::BIGINT"


def pairs_sql(rows: str, id_col: str, ts_col: str, id_name: str, tie: str | None = None) -> str:
    """All qualifying pairs of ``rows`` (patient_id, drug_group, drug, id, time)."""
    tie = tie or f"a.{id_col} < b.{id_col}"
    return f"""
SELECT a.patient_id, a.drug_group, a.{id_col} AS first_{id_name}, a.drug AS first_drug,
       b.{id_col} AS second_{id_name}, b.drug AS second_drug,
       (epoch_us(b.{ts_col}) - epoch_us(a.{ts_col})) // 1000000 AS gap_seconds
FROM {rows} a JOIN {rows} b
  ON a.patient_id = b.patient_id AND a.drug_group = b.drug_group AND a.drug <> b.drug
 AND b.{ts_col} >= a.{ts_col} AND b.{ts_col} <= a.{ts_col} + INTERVAL 1 HOUR
 AND (b.{ts_col} > a.{ts_col} OR {tie})
"""


DUPLICATE_PRESCRIPTIONS_SQL = f"""
WITH parsed AS ({_PARSED_SQL}),
     acc AS ({ACCEPTED_SYNONYMS_SQL}),
     r AS (SELECT p.msg_id, p.event_ts, p.patient_id, p.drug, acc.drug_group
           FROM parsed p JOIN acc ON p.drug = acc.drug
           WHERE p.error IS NULL AND p.event_ts IS NOT NULL)
{pairs_sql('r', 'msg_id', 'event_ts', 'msg_id')}
"""

DUPLICATE_ORDERS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, ordered_at, patient_id, drug FROM rx_orders),
     acc AS ({ACCEPTED_SYNONYMS_SQL}),
     r AS (SELECT o.*, acc.drug_group FROM o JOIN acc ON o.drug = acc.drug)
{pairs_sql('r', 'order_id', 'ordered_at', 'order_id')}
"""

CLAIM_REFILL_PAIRS_SQL = """
WITH o AS (SELECT DISTINCT order_id, ordered_at, patient_id, drug FROM rx_orders)
SELECT a.patient_id, a.drug, count(*) AS refill_pairs
FROM o a JOIN o b ON a.patient_id = b.patient_id AND a.drug = b.drug AND a.order_id < b.order_id
 AND abs(epoch_us(a.ordered_at) - epoch_us(b.ordered_at)) <= 48 * 3600 * 1000000::BIGINT
GROUP BY a.patient_id, a.drug
"""

MARKED_CLAIMS_SQL = f"""
SELECT id, patient_id, amount, created_at,
       coalesce({_hash_sql('42', 'id')} % 512 = 0, false) AS injected
FROM claims
"""

INJECT_EXPENSIVE_CLAIMS_SQL = f"""
SELECT id, patient_id,
       CASE WHEN injected THEN (amount * 32)::DECIMAL(18,2) ELSE amount END AS amount,
       created_at, injected
FROM ({MARKED_CLAIMS_SQL})
"""

EXPENSIVE_CLAIM_RECALL_SQL = f"""
WITH flat AS (SELECT id, patient_id, 42.00::DECIMAL(18,2) AS amount, created_at FROM claims),
     p AS (SELECT id, CASE WHEN coalesce({_hash_sql('42', 'id')} % 512 = 0, false)
                           THEN (amount * 32)::DECIMAL(18,2) ELSE amount END AS amount,
                  coalesce({_hash_sql('42', 'id')} % 512 = 0, false) AS injected
           FROM flat),
     t AS (SELECT avg(amount)::DOUBLE + stddev_pop(amount) AS threshold FROM p),
     c AS (SELECT count(*) AS claim_count,
                  count(*) FILTER (WHERE injected AND amount IS NOT NULL) AS injected,
                  count(*) FILTER (WHERE amount > threshold) AS flagged,
                  count(*) FILTER (WHERE amount > threshold AND injected
                                   AND amount IS NOT NULL) AS flagged_injected
           FROM p, t)
SELECT claim_count, injected, flagged, flagged_injected,
       CASE WHEN injected > 0 THEN flagged_injected / injected END AS recall,
       CASE WHEN flagged > 0 THEN flagged_injected / flagged END AS "precision"
FROM c
"""

# Raw-text rewrite of the first RXE's drug name, in RE2 syntax: a lazy prefix up to
# the earliest RXE line whose first two fields lead to a component separator.
_STANDARD_REWRITE = r"^((?s).*?(?:^|[\r\n])RXE[^|\r\n]*\|[^|\r\n]*\|[^|^\r\n]*\^)[A-Za-z]+"
_FEED_REWRITE = r"^((?s).*?(?:^|[\r\n])[ \t]*\|RXE\|[^|\r\n]*\|[^|^\r\n]*\^)[A-Za-z]+"

ALIAS_REWRITTEN_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT msg_id, value FROM hl7_archive),
{segments_sql('m')},
rxe AS ({first_segment_sql('RXE')}),
d AS (SELECT m.msg_id, m.value, {_DRUG_SQL} AS drug FROM m LEFT JOIN rxe USING (msg_id)),
s AS ({SYNONYM_SETS_SQL}),
a AS (SELECT d.*, list_filter(s.synonyms, lambda x: x <> d.drug) AS alts
      FROM d LEFT JOIN s ON d.drug = s.drug),
b AS (SELECT *, CASE WHEN len(alts) > 0
                     THEN alts[({_hash_sql('42:alias', 'msg_id')} % len(alts)) + 1] END AS alias
      FROM a)
SELECT msg_id, drug, alias,
       CASE WHEN alias IS NULL THEN value
            WHEN starts_with(value, '|')
            THEN regexp_replace(value, '{_FEED_REWRITE}', '\\1' || replace(alias, '\\', '\\\\'))
            ELSE regexp_replace(value, '{_STANDARD_REWRITE}', '\\1' || replace(alias, '\\', '\\\\'))
       END AS value
FROM b
"""

INJECT_ALIAS_DUPLICATES_SQL = f"""
WITH r AS ({ALIAS_REWRITTEN_MESSAGES_SQL}),
     m AS (SELECT DISTINCT msg_id, event_ts, value FROM hl7_archive)
SELECT msg_id, event_ts, value, false AS injected FROM m
UNION ALL
SELECT m.msg_id + 1000000000, m.event_ts + INTERVAL 1 SECOND, r.value, true
FROM m JOIN r USING (msg_id)
WHERE {_hash_sql('42', 'm.msg_id')} % 512 = 0 AND r.alias IS NOT NULL
"""
