"""Audit of a message topic for lost records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.session import materialize

# Offsets of one topic partition that are put in order together.
BLOCK_OFFSETS = 1 << 16

_PARTITION = ["topic", "partition"]


def offset_ranges(records: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """The ranges of offsets that arrived and those that never did, per topic partition.

    Offsets count up by one, so a missing number is a lost record. Columns: ``topic,
    partition, first_offset, last_offset, arrived, first_ts, last_ts``; both ends belong to the
    range, and the times are those of the records there (null if missing). Nothing is said
    about offsets below the smallest or above the largest one seen. Records may repeat.

    One partition can hold most of the topic, so it is never put in order as a whole. Offsets
    are first joined to ranges within blocks. Only the outermost ranges of a block can
    continue in another, so a second pass over these, two a block, stitches them.
    """
    once = records.groupBy(*_PARTITION, F.col("offset").alias("at")).agg(F.min("timestamp").alias("ts"))
    block = [*_PARTITION, "block"]
    in_block = Window.partitionBy(*block).orderBy("at")
    ranges = materialize(
        once.withColumn("block", F.floor(F.col("at") / block_offsets))
        .withColumn("run", F.col("at") - F.row_number().over(in_block))
        .groupBy(*block, "run").agg(
            F.min("at").alias("first_offset"), F.max("at").alias("last_offset"),
            F.min_by("ts", "at").alias("first_ts"), F.max_by("ts", "at").alias("last_ts")))
    beside = Window.partitionBy(*block).orderBy("first_offset")
    ranges = ranges.drop("run").withColumns({"before": F.lag("last_offset").over(beside),
                                             "after": F.lead("first_offset").over(beside)})
    outermost = F.col("before").isNull() | F.col("after").isNull()

    across = Window.partitionBy(*_PARTITION).orderBy("first_offset")
    edges = ranges.where(outermost).withColumns({"edge": F.lag("last_offset").over(across)})
    begins = F.coalesce(F.col("edge") + 1 != F.col("first_offset"), F.lit(True))
    stitched = edges.withColumn("run", F.count_if(begins).over(across)).groupBy(*_PARTITION, "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.min_by("first_ts", "first_offset").alias("first_ts"), F.max_by("last_ts", "last_offset").alias("last_ts"))

    columns = [*_PARTITION, "first_offset", "last_offset", F.lit(True).alias("arrived"), "first_ts", "last_ts"]
    # What lies before a block's first range is missing from the last range of an earlier block on.
    lost = [rows.where(F.col(end) + 1 < F.col("first_offset")).select(
        *_PARTITION, (F.col(end) + 1).alias("first_offset"), (F.col("first_offset") - 1).alias("last_offset"),
        F.lit(False).alias("arrived"), *[F.lit(None).cast("timestamp").alias(c) for c in ("first_ts", "last_ts")])
        for rows, end in ((ranges, "before"), (edges.where("before is null"), "edge"))]
    return ranges.where(~outermost).select(columns).unionByName(stitched.select(columns)).unionByName(
        lost[0]).unionByName(lost[1])
