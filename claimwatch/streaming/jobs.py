"""Streaming jobs: topic preview, parsing, archiving, alerts and the live claims report.

Every job reads from the earliest offset on its first run and from its checkpoint
after a restart. Sinks are exactly-once: the file sink's commit log, or a
``foreachBatch`` writer that writes each batch once.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimwatch.functions import hl7
from claimwatch.operators import claims as claim_ops
from claimwatch.operators.messages import RECORD_ID, parsed
from claimwatch.sources.versions import write_version
from claimwatch.streaming.duplicates import duplicate_prescription_stream
from claimwatch.streaming.sinks import (
    append_new_records,
    batch_folder,
    last_batch,
    read_blocks,
    write_batch,
    write_blocks,
)

DEFAULT_TRIGGER = "2 seconds"
# The band of the largest amount that a claim can have, 10^16.
HIGHEST_BAND = 54


def start_stream(df: DataFrame, checkpoint: str, *, path: str | None = None,
                 fmt: str = "parquet", trigger: str | None = DEFAULT_TRIGGER,
                 available_now: bool = False, output_mode: str = "append",
                 for_each_batch: Callable[[DataFrame, int], None] | None = None,
                 options: dict | None = None) -> StreamingQuery:
    """Start ``df`` towards a sink in micro-batches every ``trigger``, until stopped.

    ``available_now`` processes what has arrived and stops, for backfills and tests.
    With ``for_each_batch`` the function receives each micro-batch and its id.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger)
    if for_each_batch is not None:
        return writer.foreachBatch(for_each_batch).start()
    return writer.format(fmt).start(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def topic_values(records: DataFrame) -> DataFrame:
    """Record identity, record time and the payload decoded as UTF-8 (or null)."""
    return records.select(*RECORD_ID, F.col("timestamp").alias("event_ts"),
                          hl7.decode_payload(F.col("value")).alias("value"))


def preview_batch(rows: int = 10, archive: str | None = None,
                  show: Callable[[DataFrame], None] | None = None
                  ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that prints the first ``rows`` values, untruncated.

    With ``archive``, the decoded records are also appended there exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        values = topic_values(batch)
        (show or (lambda df: df.select("value").show(rows, truncate=False)))(values)
        if archive:
            append_new_records(values.drop("event_ts"), batch_id, archive)
    return write


def preview_stream(records: DataFrame, checkpoint: str, rows: int = 10,
                   trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
                   archive: str | None = None) -> StreamingQuery:
    """Show the decoded messages of every micro-batch on the console."""
    return start_stream(records, checkpoint, trigger=trigger, available_now=available_now,
                        for_each_batch=preview_batch(rows, archive))


def prescription_stream(records: DataFrame) -> DataFrame:
    """Topic records parsed into prescriptions, keyed by the record identity.

    A null, blank or undecodable payload gives ``empty_message``; a bad message
    never stops the stream. Late records are parsed like any other.
    """
    return parsed(topic_values(records)).select(
        *RECORD_ID, "event_ts", "patient_id", "drug", "brand", "error")


def record_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer landing rows keyed by topic position exactly once.

    Used for raw records (bytes as received) and for their parsed prescriptions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_records(batch, batch_id, path)
    return write


def record_msg_id() -> F.Column:
    """Text id ``topic:partition:offset`` of a record."""
    return F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"),
                       F.col("offset").cast("string"))


def duplicate_prescription_alerts(records: DataFrame, synonyms: DataFrame,
                                  within="1 hour", lateness="10 minutes") -> DataFrame:
    """Alerts on one patient's drug ordered twice under different names of a group.

    ``msg_id`` is the text ``topic:partition:offset``; equal times are ordered by
    ``(topic, partition, offset)``.
    """
    rx = (prescription_stream(records)
          .withColumn("msg_id", record_msg_id())
          .withColumn("_tie", F.struct(*RECORD_ID)))
    return duplicate_prescription_stream(rx, synonyms, id_col="msg_id", tie_col="_tie",
                                         key=list(RECORD_ID), within=within,
                                         lateness=lateness)


def archive_duplicate_alerts(messages: DataFrame, synonyms: DataFrame,
                             within="1 hour", lateness="10 minutes") -> DataFrame:
    """The same alerts over a stream of archived messages (msg_id, event_ts, value)."""
    rx = parsed(messages).select("msg_id", "event_ts", "patient_id", "drug", "error")
    return duplicate_prescription_stream(rx, synonyms, id_col="msg_id", tie_col="msg_id",
                                         key=["msg_id"], within=within, lateness=lateness)


def amount_band(amount: F.Column) -> F.Column:
    """Power-of-two band of an amount: 0 below 1, else ``floor(log2(amount)) + 1``."""
    return F.when(amount >= 1, F.floor(F.log2(amount.cast("double"))).cast("int") + 1
                  ).otherwise(F.lit(0))


def lowest_band(threshold: float) -> int:
    """Smallest band that can hold an amount above ``threshold``, less one band of
    slack against rounding in the logarithm."""
    return max(math.floor(math.log2(threshold)), 0) if threshold >= 1 else 0


def live_claims_report(received: str, stats: str, report: str, k: float = 1.0
                       ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer keeping the expensive-claim report current.

    Each micro-batch is stored under ``received``, divided by amount band, and the exact
    decimal count, sum and sum of squares of all claims so far under ``stats``, which continue
    those of the batch before; a retry writes neither again. The threshold comes from
    these totals, and the report is rebuilt from the received rows above it: bands below the
    threshold's are not opened, so each rebuild reads the high amounts only. Each rebuild
    is a new version under ``report``. The one before stays under a hidden name, so that a
    reader can finish it; older ones that this writer made are deleted.
    """
    versions: list[str] = []
    totals = "n long, s decimal(38,2), ss decimal(38,4)"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        amount = F.col("amount")
        claims = claim_ops.to_claims(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_blocks(claims, amount_band(amount), batch_id, received)
            before = last_batch(spark, stats, batch_id)
            counted = claims.agg(F.count(amount).alias("n"), F.sum(amount).alias("s"), F.sum(amount * amount).alias("ss"))
            if before:
                counted = counted.unionByName(spark.read.schema(totals).parquet(before))
            write_batch(counted.agg(*[F.sum(c).cast(kind).alias(c) for c, kind in (
                ("n", "long"), ("s", "decimal(38,2)"), ("ss", "decimal(38,4)"))]), batch_id, stats)
        finally:
            claims.unpersist()
        n, s, ss = spark.read.schema(totals).parquet(batch_folder(stats, batch_id)).first()
        if not n:
            flagged = claims.where(F.lit(False))
        else:
            # Exact decimal arithmetic, with room for the square of a large sum.
            with decimal.localcontext(prec=60):
                variance, mean = max((ss - s * s / n) / n, 0), s / n
            threshold = float(mean) + k * float(variance) ** 0.5
            high = read_blocks(spark, received, claims.schema, range(lowest_band(threshold), HIGHEST_BAND + 1))
            flagged = claim_ops.above_threshold(high.where(F.col("batch_id") <= batch_id), threshold)
        version = write_version(claim_ops.claim_report(claim_ops.order_by_amount(flagged)), report)
        versions.append(version)
        if len(versions) > 2:
            outdated = spark._jvm.org.apache.hadoop.fs.Path(versions.pop(0).replace("/version=", "/_old-"))
            outdated.getFileSystem(spark._jsc.hadoopConfiguration()).delete(outdated, True)
    return write


def suspicious_claims_stream(claims: DataFrame, checkpoint: str, work_dir: str,
                             trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
                             k: float = 1.0) -> StreamingQuery:
    """Keep the latest version in ``<work_dir>/report`` equal to the report over all claims so far."""
    sink = live_claims_report(f"{work_dir}/received", f"{work_dir}/stats",
                              f"{work_dir}/report", k)
    return start_stream(claims, checkpoint, trigger=trigger, available_now=available_now,
                        for_each_batch=sink)
