"""Fan one order feed out to the message sink, the claim sink or both.

Modes: ``k`` (messages only), ``d`` (claims only) or ``kd`` (both). Each batch is
read once and kept for both sinks. File sinks write each batch into its own folder
and replace it on retry, so a retried or restarted batch writes nothing twice. For a
broker or database sink, a marker is stored per finished batch and a batch with a
marker is skipped; a crash between the write and its marker can still repeat that
one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from claimwatch.operators.feed import feed_claims, feed_messages
from claimwatch.sources.jdbc import write_claims_jdbc
from claimwatch.sources.topic import as_records, write_messages
from claimwatch.streaming.sinks import batch_folder, key_block, unseen, write_batch, write_blocks

Writer = Callable[[DataFrame, int], None]


def file_sink(path: str) -> Writer:
    """Batch writer into ``<path>/batch_id=<n>``, written once."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, path)
    return write


def once_per_batch(write: Writer, markers: str) -> Writer:
    """Wrap a non-idempotent writer so a batch with a stored marker is skipped."""
    def guarded(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        marker = batch_folder(markers, batch_id)
        try:
            spark.read.parquet(marker)
            return
        except AnalysisException:
            pass
        write(df, batch_id)
        write_batch(spark.range(1).selectExpr(f"{batch_id} AS done"), batch_id, markers)
    return guarded


def topic_sink(options: Mapping[str, str], markers: str) -> Writer:
    """Batch writer publishing key/value records to a broker topic, once per batch id.

    ``options`` go to the producer unchanged (``kafka.bootstrap.servers``, ``topic``).
    """
    return once_per_batch(lambda df, _: write_messages(df, "kafka", options), markers)


def claims_table_sink(url: str, table: str, props: Mapping[str, str], markers: str,
                      batch_size: int = 1000) -> Writer:
    """Batch writer appending claims to a database table over JDBC, once per batch id."""
    return once_per_batch(
        lambda df, _: write_claims_jdbc(df, url, table, props, batch_size), markers)


def fan_out(mode: str, synonyms: DataFrame, template: str,
            message_sink: Writer | None = None, claim_sink: Writer | None = None,
            one_in: int = 512, seed: str = "42", sent: str | None = None) -> Writer:
    """A ``foreachBatch`` writer sending each batch of orders to the chosen sinks.

    ``sent`` is a folder for the ids of orders already sent. With it, an order that comes
    again in a later batch is dropped; only the blocks of ids that the batch touches are looked up.
    """
    if mode not in ("k", "d", "kd"):
        raise ValueError(f"mode must be k, d or kd, not {mode!r}")
    if "k" in mode and message_sink is None or "d" in mode and claim_sink is None:
        raise ValueError(f"mode {mode!r} needs its sinks")

    def write(orders: DataFrame, batch_id: int) -> None:
        fresh = unseen(orders, ["order_id"], "order_id", sent, batch_id) if sent else orders
        kept = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if "k" in mode:
                messages = feed_messages(kept, synonyms, template, one_in, seed)
                message_sink(as_records(messages, "patient_key"), batch_id)
            if "d" in mode:
                claim_sink(feed_claims(kept, one_in=one_in, seed=seed), batch_id)
            if sent:
                write_blocks(kept.select("order_id").distinct(), key_block(F.col("order_id")), batch_id, sent)
        finally:
            kept.unpersist()
    return write
