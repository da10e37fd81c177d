"""The pharmacy order topic: subscribing, publishing and its offline file layout.

Records have the broker layout ``key, value, topic, partition, offset, timestamp``.
Without a broker, files in the same layout stand in for the topic, so the jobs run
unchanged on either.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.schemas import TOPIC_RECORDS


def read_message_stream(spark: SparkSession, source: str, options: Mapping[str, str],
                        path: str | None = None) -> DataFrame:
    """Subscribe to the topic from the earliest offset; the checkpoint takes over later.

    ``source`` is ``"kafka"`` (``options`` are passed through, e.g.
    ``kafka.bootstrap.servers`` and ``subscribe``) or a file format such as
    ``"parquet"`` reading files of topic records under ``path``.
    """
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()
    reader = spark.readStream.schema(TOPIC_RECORDS).format(source)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def as_records(messages: DataFrame, key: str, value: str = "value") -> DataFrame:
    """String key and value columns as broker records (UTF-8 bytes)."""
    return messages.select(F.col(key).cast("string").cast("binary").alias("key"),
                           F.col(value).cast("binary").alias("value"))


def write_messages(records: DataFrame, sink: str, options: Mapping[str, str],
                   path: str | None = None) -> None:
    """Publish key/value records (batch). ``sink`` is ``"kafka"`` or a file format.

    For Kafka, ``options`` go to the producer unchanged (``kafka.*`` settings and
    ``topic``). For files, the records are appended under ``path``.
    """
    if sink == "kafka":
        writer = records.select("key", "value").write.format("kafka")
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    writer = records.write.mode("append").format(sink)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def publish_stream(records: DataFrame, sink: str, options: Mapping[str, str],
                   checkpoint: str, path: str | None = None, trigger: str = "2 seconds"):
    """Publish a stream of key/value records continuously; returns the running query.

    The broker sink is at-least-once (a retried batch may publish again); the file
    sink is exactly-once through its commit log.
    """
    writer = (records.select("key", "value").writeStream.format(sink)
              .option("checkpointLocation", checkpoint).trigger(processingTime=trigger))
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer.start(path) if path else writer.start()


def read_records_text(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Records written offline, with key and value as text."""
    return spark.read.format(fmt).load(path).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
