"""Streaming jobs run over table folders.

Files in a folder stand in for the live sources: ``hl7_topic.parquet`` for the order
topic (broker record layout), and ``claims.parquet`` and ``rx_orders.parquet`` for rows
appended to these tables. Each job runs its stream until the available input is processed, with a
checkpoint under the session's shared folder, and returns its sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwatch.plans.claims import SUSPICIOUS_CLAIMS_SQL
from claimwatch.plans.detection import pairs_sql
from claimwatch.plans.messages import TOPIC_MESSAGES_SQL, parsed_sql
from claimwatch.plans.synonyms import ACCEPTED_SYNONYMS_SQL
from claimwatch.schemas import CLAIMS, RX_ORDERS, TOPIC_RECORDS
from claimwatch.session import work_path
from claimwatch.sources.tables import read_table, stream_source_path, stream_table
from claimwatch.sources.topic import read_message_stream
from claimwatch.sources.versions import latest_version
from claimwatch.streaming import jobs
from claimwatch.streaming.episodes import current_episodes, order_episodes_stream
from claimwatch.streaming.sinks import read_landed


RECORD_ID_DDL = "topic string, partition int, offset long"


def _topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_message_stream(spark, "parquet", {}, stream_source_path(base_dir, "hl7_topic"))


def message_stream_preview_job(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Print each micro-batch's first 10 values; return the decoded records landed."""
    out = out_dir or work_path(spark, "message-stream-preview")
    query = jobs.preview_stream(_topic_stream(spark, base_dir), f"{out}/checkpoint",
                                available_now=True, archive=f"{out}/records")
    jobs.run_to_end(query)
    return read_landed(spark, f"{out}/records", f"{RECORD_ID_DDL}, value string")


def prescription_stream_job(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_path(spark, "prescription-stream")
    rx = jobs.prescription_stream(_topic_stream(spark, base_dir))
    jobs.run_to_end(jobs.start_stream(rx, f"{out}/checkpoint", available_now=True,
                                      for_each_batch=jobs.record_sink(f"{out}/rx")))
    return read_landed(spark, f"{out}/rx", rx.schema)


def topic_archive_job(spark: SparkSession, base_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_path(spark, "topic-archive")
    jobs.run_to_end(jobs.start_stream(_topic_stream(spark, base_dir), f"{out}/checkpoint",
                                      available_now=True,
                                      for_each_batch=jobs.record_sink(f"{out}/archive")))
    return read_landed(spark, f"{out}/archive", TOPIC_RECORDS)


def duplicate_prescription_alerts_job(spark: SparkSession, base_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_path(spark, "duplicate-prescription-alerts")
    alerts = jobs.duplicate_prescription_alerts(_topic_stream(spark, base_dir),
                                                read_table(spark, base_dir, "drug_synonyms"))
    jobs.run_to_end(jobs.start_stream(alerts, f"{out}/checkpoint", path=f"{out}/alerts",
                                      available_now=True))
    return spark.read.schema(alerts.schema).parquet(f"{out}/alerts")


def suspicious_claims_stream_job(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_path(spark, "suspicious-claims-stream")
    claims = stream_table(spark, base_dir, "claims", CLAIMS)
    jobs.run_to_end(jobs.suspicious_claims_stream(claims, f"{out}/checkpoint", out,
                                                  available_now=True))
    return spark.read.parquet(latest_version(spark, f"{out}/report"))


def order_episodes_job(spark: SparkSession, base_dir: str, pause="30 days",
                       out_dir: str | None = None) -> DataFrame:
    """Each patient's spells of one drug, under any of its names, without a longer pause."""
    out = out_dir or work_path(spark, "order-episodes")
    jobs.run_to_end(order_episodes_stream(
        stream_table(spark, base_dir, "rx_orders", RX_ORDERS), read_table(spark, base_dir, "drug_synonyms"),
        f"{out}/checkpoint", out, pause, available_now=True))
    return current_episodes(spark, out, pause)


MESSAGE_STREAM_PREVIEW_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN value IS NOT NULL AND try(decode(value)) IS NOT NULL THEN decode(value) END AS value
FROM hl7_topic
"""

PRESCRIPTION_STREAM_SQL = f"""
SELECT topic, "partition", "offset", event_ts, patient_id, drug, brand, error
FROM ({parsed_sql(TOPIC_MESSAGES_SQL)})
"""

DUPLICATE_PRESCRIPTION_ALERTS_SQL = f"""
WITH parsed AS ({parsed_sql(TOPIC_MESSAGES_SQL)}),
     acc AS ({ACCEPTED_SYNONYMS_SQL}),
     r AS (SELECT p.*, acc.drug_group FROM parsed p JOIN acc ON p.drug = acc.drug
           WHERE p.error IS NULL AND p.event_ts IS NOT NULL)
{pairs_sql('r', 'msg_id', 'event_ts', 'msg_id',
           tie='(a.topic, a."partition", a."offset") < (b.topic, b."partition", b."offset")')}
"""

SUSPICIOUS_CLAIMS_STREAM_SQL = SUSPICIOUS_CLAIMS_SQL

TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM hl7_topic
"""

ORDER_EPISODES_SQL = f"""
WITH a AS ({ACCEPTED_SYNONYMS_SQL}),
     o AS (SELECT DISTINCT order_id, ordered_at, patient_id, o.drug, drug_group FROM rx_orders o JOIN a ON o.drug = a.drug),
     g AS (SELECT *, lag(ordered_at) OVER w + INTERVAL 720 HOUR >= ordered_at AS continues FROM o
           WINDOW w AS (PARTITION BY patient_id, drug_group ORDER BY ordered_at, order_id)),
     e AS (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (
                      PARTITION BY patient_id, drug_group ORDER BY ordered_at, order_id) AS episode FROM g)
SELECT patient_id, drug_group, min(ordered_at) AS first_at, max(ordered_at) AS last_at, count(*) AS order_count,
       list_sort(list(DISTINCT drug)) AS drugs
FROM e GROUP BY patient_id, drug_group, episode
"""
