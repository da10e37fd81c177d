"""Feed jobs: publishing rendered orders and fanning orders out to both sinks.

Offline, the topic is a folder of files in the broker record layout and the claims
table a parquet folder; the same writers take a broker or database sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwatch.operators.messages import render_orders
from claimwatch.plans.messages import DEFAULT_TEMPLATE, RENDER_MESSAGES_SQL
from claimwatch.schemas import RX_ORDERS
from claimwatch.session import work_path
from claimwatch.sources.tables import read_table, stream_table
from claimwatch.sources.topic import as_records, read_records_text, write_messages
from claimwatch.streaming.feed import fan_out, file_sink
from claimwatch.streaming.jobs import run_to_end, start_stream


def publish_messages_job(spark: SparkSession, base_dir: str, template: str = DEFAULT_TEMPLATE,
                         out_dir: str | None = None) -> DataFrame:
    """Publish rendered orders keyed by patient; return the records read back as text."""
    out = out_dir or work_path(spark, "publish-messages")
    rendered = render_orders(read_table(spark, base_dir, "rx_orders"), template)
    write_messages(as_records(rendered, "patient_key"), "parquet", {}, f"{out}/topic")
    return read_records_text(spark, f"{out}/topic")


def claims_feed_fan_out_job(spark: SparkSession, base_dir: str, mode: str = "kd",
                            template: str = DEFAULT_TEMPLATE,
                            out_dir: str | None = None) -> DataFrame:
    """Stream the orders to both sinks; return the claim sink read back."""
    out = out_dir or work_path(spark, "claims-feed")
    orders = stream_table(spark, base_dir, "rx_orders", RX_ORDERS)
    writer = fan_out(mode, read_table(spark, base_dir, "drug_synonyms"), template,
                     message_sink=file_sink(f"{out}/topic"),
                     claim_sink=file_sink(f"{out}/claims"), sent=f"{out}/sent")
    run_to_end(start_stream(orders, f"{out}/checkpoint", available_now=True,
                            for_each_batch=writer))
    return spark.read.parquet(f"{out}/claims").drop("batch_id")


PUBLISH_MESSAGES_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, patient_id FROM rx_orders)
SELECT printf('%07d', o.patient_id) AS key, r.value
FROM ({RENDER_MESSAGES_SQL}) r JOIN o ON r.msg_id = o.order_id
"""

CLAIMS_FEED_FAN_OUT_SQL = """
WITH o AS (SELECT DISTINCT order_id, patient_id, amount FROM rx_orders),
     m AS (SELECT *, ('0x' || substr(md5('42:' || order_id::VARCHAR), 1, 8))::BIGINT % 512 = 0
                     AS injected FROM o)
SELECT order_id AS id, patient_id,
       CASE WHEN injected THEN (amount::DECIMAL(18,2) * 32)::DECIMAL(18,2)
            ELSE amount::DECIMAL(18,2) END AS amount,
       injected
FROM m
"""
