"""The relational claims table over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.schemas import AMOUNT, CLAIMS


def read_claims_jdbc(spark: SparkSession, url: str, table: str, props: Mapping[str, str],
                     fetch_size: int = 1024, partitioning: Mapping | None = None) -> DataFrame:
    """Scan the four claim columns of ``table`` as they are, optionally in parallel id ranges.

    ``partitioning`` holds ``num_partitions``, ``lower`` and ``upper``: Spark splits
    ``id`` into that many ranges, and the first and last ranges are open, so rows
    outside the bounds and rows with a null id are still read, exactly once. The
    table is named (``dbtable``), not given as query text, so it can be split.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    for key, value in props.items():
        reader = reader.option(key, value)
    if partitioning:
        reader = (reader.option("partitionColumn", "id")
                  .option("numPartitions", partitioning["num_partitions"])
                  .option("lowerBound", partitioning["lower"])
                  .option("upperBound", partitioning["upper"]))
    return reader.load().select(*[F.col(name).try_cast(CLAIMS[name].dataType).alias(name)
                                  for name in CLAIMS.fieldNames()])


def orders_as_claims(orders: DataFrame) -> DataFrame:
    """One claim per distinct order: id = order_id, patient_id, amount to 2 decimals."""
    return orders.select(F.col("order_id").alias("id"), "patient_id",
                         F.col("amount").cast(AMOUNT).alias("amount")
                         ).distinct()


def write_claims_jdbc(claims: DataFrame, url: str, table: str, props: Mapping[str, str],
                      batch_size: int = 1000) -> None:
    """Append ``id, patient_id, amount`` rows in batches of ``batch_size``.

    ``created_at`` is left to the table's default. Spark's writer flushes the last
    partial batch of every task before it commits.
    """
    writer = (claims.select("id", "patient_id", "amount").write.mode("append")
              .format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for key, value in props.items():
        writer = writer.option(key, value)
    writer.save()
