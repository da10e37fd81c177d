"""Token counts of the documents in flat token files.

A flat token file holds the token ids of many documents one after another, each followed
by an end-of-document id, with no index. The files are scanned in blocks, in parallel. A
document may begin in one block and end in a later one, so a running maximum over the
blocks' last separators tells each block where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4_000_000
# Blocks that one task reads, where there are enough to keep all cores busy.
TASK_BLOCKS = 64


def _separators(path: str, first: int, tokens: int, dtype: str, separator: int) -> np.ndarray:
    """Positions of the separator in one block, counted in tokens from the file's start."""
    size = np.dtype(dtype).itemsize
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as file:
        block = np.frombuffer(file.read_at(tokens * size, first * size), dtype)
    return np.flatnonzero(block == separator) + first


def count_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the files under ``path``: its place and token count.

    Columns: ``file``, ``document`` (from 0 within the file), ``first_token`` (position in
    the file) and ``n_tokens`` (without the separator). Tokens after the last separator
    are a document too. Two separators in a row enclose a document of no tokens. An empty
    file has no documents. A file that ends inside a token is damaged and fails the job.
    """
    size = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.col("path").alias("file"), F.col("length"))
    whole = F.when(F.col("length") % size == 0, F.floor(F.col("length") / size)).otherwise(
        F.raise_error(F.concat(F.lit("file ends inside a token: "), F.col("file")))).cast("long")
    blocks = files.where("length > 0").select("file", whole.alias("file_tokens")).select(
        "file", "file_tokens", F.explode(F.sequence(
            F.lit(0).cast("long"), F.col("file_tokens") - 1, F.lit(block_tokens).cast("long"))).alias("first")
    ).withColumn("tokens", F.least(F.lit(block_tokens), F.col("file_tokens") - F.col("first")))
    tasks = max(3 * spark.sparkContext.defaultParallelism, -(-blocks.count() // TASK_BLOCKS))
    blocks = blocks.repartition(tasks, "file", "first")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                found = _separators(row["file"], row["first"], row["tokens"], dtype, separator)
                row |= {"held": len(found), "last": int(found[-1]) if len(found) else None}
            yield pa.RecordBatch.from_pylist(rows, summary_schema)

    summary_schema = pa.schema([("file", pa.string()), ("file_tokens", pa.int64()), ("first", pa.int64()),
                                ("tokens", pa.int64()), ("held", pa.int64()), ("last", pa.int64())])
    summary = blocks.mapInArrow(summarize, "file string, file_tokens long, first long, tokens long, held long, last long")

    # The scan over blocks: where the block's first document began, and its number.
    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("file", "file_tokens", "first", "tokens",
                             (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begun"),
                             F.coalesce(F.sum("held").over(before), F.lit(0)).alias("document"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = _separators(row["file"], row["first"], row["tokens"], dtype, separator)
                if row["first"] + row["tokens"] == row["file_tokens"]:
                    # The file's last document may lack its separator.
                    last = ends[-1] + 1 if len(ends) else row["begun"]
                    ends = ends if last == row["file_tokens"] else np.append(ends, row["file_tokens"])
                begins = np.concatenate([[row["begun"]], ends[:-1] + 1])[:len(ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(ends), pa.string()),
                     pa.array(row["document"] + np.arange(len(ends)), pa.int64()),
                     pa.array(begins, pa.int64()), pa.array(ends - begins, pa.int64())],
                    ["file", "document", "first_token", "n_tokens"])

    return carried.repartition(tasks, "file", "first").mapInArrow(
        documents, "file string, document long, first_token long, n_tokens long")
