"""Synonym-table jobs and lookups on the pharmacy order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.functions.amounts import patient_key
from claimwatch.operators import synonyms as ops
from claimwatch.sources.tables import read_table


def _synonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "drug_synonyms")


def synonym_sets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.synonym_sets(_synonyms(spark, base_dir))


def drug_vocabulary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.drug_vocabulary(_synonyms(spark, base_dir))


def synonym_table_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.synonym_table_validation(_synonyms(spark, base_dir))


def drug_alternatives_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct drug name ordered, with its group and other names."""
    drugs = (read_table(spark, base_dir, "rx_orders").select("drug")
             .where(F.col("drug").isNotNull()).distinct())
    return ops.with_alternatives(drugs, _synonyms(spark, base_dir)).select(
        "drug", "drug_group", "alternatives")


def order_synonyms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order (repeats merged) with its drug's group and synonym set."""
    orders = (read_table(spark, base_dir, "rx_orders").select("order_id", "drug")
              .distinct())
    return ops.with_synonyms(orders, _synonyms(spark, base_dir)).select(
        "order_id", "drug", "drug_group", "synonyms")


def synonym_coverage_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered drug names that the synonym table lacks, with the groups they may belong to."""
    return ops.coverage_gaps(read_table(spark, base_dir, "rx_orders"), _synonyms(spark, base_dir))


def misspelt_drug_names_job(spark: SparkSession, base_dir: str, edits: int = 2) -> DataFrame:
    """Accepted names within a few edits of an ordered name that the synonym table lacks."""
    return ops.misspelt_names(read_table(spark, base_dir, "rx_orders"), _synonyms(spark, base_dir), edits)


def patient_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct patient id of the orders with its zero-padded text key."""
    return (read_table(spark, base_dir, "rx_orders").select("patient_id").distinct()
            .select("patient_id", patient_key(F.col("patient_id")).alias("patient_key")))


ACCEPTED_SYNONYMS_SQL = """
SELECT drug, min(drug_group) AS drug_group
FROM (SELECT DISTINCT drug, drug_group FROM drug_synonyms WHERE drug_group IS NOT NULL)
GROUP BY drug HAVING count(*) = 1
"""

SYNONYM_SETS_SQL = f"""
WITH a AS ({ACCEPTED_SYNONYMS_SQL}),
     s AS (SELECT drug_group, list_sort(list(drug)) AS synonyms FROM a GROUP BY drug_group)
SELECT a.drug, a.drug_group, s.synonyms FROM a JOIN s USING (drug_group)
"""

DRUG_VOCABULARY_SQL = f"SELECT drug FROM ({ACCEPTED_SYNONYMS_SQL})"

SYNONYM_TABLE_VALIDATION_SQL = """
WITH e AS (SELECT DISTINCT drug, drug_group FROM drug_synonyms),
     c AS (SELECT drug FROM e WHERE drug_group IS NOT NULL GROUP BY drug HAVING count(*) > 1)
SELECT drug, drug_group, 'null_group' AS problem FROM e WHERE drug_group IS NULL
UNION ALL
SELECT drug, drug_group, 'conflicting_groups' FROM e
WHERE drug_group IS NOT NULL AND drug IN (SELECT drug FROM c)
"""

DRUG_ALTERNATIVES_SQL = f"""
WITH s AS ({SYNONYM_SETS_SQL}),
     d AS (SELECT DISTINCT drug FROM rx_orders WHERE drug IS NOT NULL)
SELECT d.drug, s.drug_group,
       coalesce(list_filter(s.synonyms, lambda x: x <> d.drug), []::VARCHAR[]) AS alternatives
FROM d LEFT JOIN s ON d.drug = s.drug
"""

ORDER_SYNONYMS_SQL = f"""
WITH s AS ({SYNONYM_SETS_SQL}),
     o AS (SELECT DISTINCT order_id, drug FROM rx_orders)
SELECT o.order_id, o.drug, s.drug_group,
       CASE WHEN o.drug IS NOT NULL THEN coalesce(s.synonyms, [o.drug]) END AS synonyms
FROM o LEFT JOIN s ON o.drug = s.drug
"""

SYNONYM_COVERAGE_GAPS_SQL = f"""
WITH a AS ({ACCEPTED_SYNONYMS_SQL}),
     g AS (SELECT drug, count(DISTINCT order_id) AS order_count FROM rx_orders
           WHERE drug IS NOT NULL AND drug NOT IN (SELECT drug FROM a) GROUP BY drug)
SELECT g.drug, any_value(order_count) AS order_count,
       coalesce(list_sort(list(DISTINCT a.drug_group) FILTER (a.drug_group IS NOT NULL)), []) AS candidate_groups
FROM g LEFT JOIN a ON lower(trim(g.drug, ' ')) = lower(trim(a.drug, ' '))
GROUP BY g.drug
"""

PATIENT_KEYS_SQL = """
SELECT DISTINCT patient_id, printf('%07d', patient_id) AS patient_key FROM rx_orders
"""

MISSPELT_DRUG_NAMES_SQL = f"""
WITH a AS ({ACCEPTED_SYNONYMS_SQL}),
     g AS (SELECT drug, count(DISTINCT order_id) AS order_count FROM rx_orders
           WHERE drug IS NOT NULL AND drug NOT IN (SELECT drug FROM a) GROUP BY drug)
SELECT g.drug, order_count, a.drug AS accepted_name, drug_group, levenshtein(g.drug, a.drug) AS edits
FROM g, a WHERE levenshtein(g.drug, a.drug) <= 2
"""
