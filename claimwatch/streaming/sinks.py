"""Exactly-once table sinks for ``foreachBatch``.

Every micro-batch has its own ``batch_id=<n>`` folder, which appears only when it is
complete. A batch that is retried after a failure or a restart finds it there and writes
nothing. Since nothing is ever replaced, an output folder belongs to one stream: a stream
started afresh, with a new checkpoint, needs a new one.

A table that later batches look rows up in is divided by blocks of its key first, and by
batch within a block. A lookup then opens the blocks that its batch touches and no others,
however many batches came before.
"""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Keys that count up, such as offsets and order ids, are divided into blocks of this many.
BLOCK_KEYS = 1 << 20
BLOCK_COL = "block"
RECORD_KEY = ("topic", "partition", "offset")


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def key_block(key: Column) -> Column:
    return F.floor(key / F.lit(BLOCK_KEYS)).cast("long")


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def read_blocks(spark: SparkSession, path: str, schema: StructType | str, blocks: Iterable[int]) -> DataFrame:
    """The rows of some blocks of a table, with their ``batch_id``. Other blocks are not even listed."""
    empty = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    folders = [f"{path.rstrip('/')}/{BLOCK_COL}={block}" for block in blocks]
    found = [folder for folder in folders if (at := _path(spark, folder))[1].exists(at[0])]
    if not found:
        return empty
    return spark.read.schema(empty.schema).option("basePath", path).parquet(*found).select(empty.columns)


def unseen(rows: DataFrame, key: list[str], counted: str, path: str, batch_id: int) -> DataFrame:
    """The rows whose ``key`` no earlier batch wrote to the table at ``path``.

    ``counted`` is the column of the key by whose blocks the table is divided.
    """
    spark = rows.sparkSession
    blocks = [row[0] for row in rows.select(key_block(F.col(counted))).distinct().collect() if row[0] is not None]
    earlier = read_blocks(spark, path, rows.select(key).schema, blocks).where(F.col("batch_id") < batch_id)
    return rows.join(earlier, key, "left_anti")


def append_new_records(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append the batch's topic records whose identity is not yet in the table at ``path``.

    A record's identity is ``(topic, partition, offset)``, and repeats of a record are
    whole copies. Those within the batch are merged; those already written by an
    earlier batch are dropped with an anti join that reads only the identity columns
    of the offset blocks that the batch touches, so its cost follows the batch, not the
    table. The table gains two partition columns, ``block`` and ``batch_id``.
    """
    fresh = batch.distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_blocks(unseen(fresh, list(RECORD_KEY), "offset", path, batch_id), key_block(F.col("offset")), batch_id, path)
    finally:
        fresh.unpersist()


def read_batches(spark, path: str, schema: StructType | str) -> DataFrame:
    """All batches written to ``path``, with their ``batch_id``; no rows if there are none.

    The schema is given, since a batch without rows leaves no file to infer it from.
    """
    empty = spark.createDataFrame([], schema)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return empty.withColumn("batch_id", F.lit(0))
    return spark.read.schema(StructType([*empty.schema, StructField("batch_id", IntegerType())])).parquet(path)


def read_landed(spark, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A table written by these sinks, without its partition columns.

    Give the schema where no row may have landed yet.
    """
    table = read_batches(spark, path, schema) if schema else spark.read.parquet(path)
    return table.drop("batch_id", BLOCK_COL)


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write the batch into its own folder under ``path``, unless an earlier attempt did.

    The rows go to a folder of this attempt, whose name readers skip, and that folder is
    renamed when it is complete.
    """
    spark = batch.sparkSession
    finished, files = _path(spark, batch_folder(path, batch_id))
    if files.exists(finished):
        return
    attempt, _ = _path(spark, f"{path.rstrip('/')}/_attempt-{uuid4().hex}")
    batch.write.parquet(attempt.toString())
    if not files.rename(attempt, finished):
        raise OSError(f"could not rename {attempt} to {finished}")


def write_blocks(batch: DataFrame, block: Column, batch_id: int, path: str) -> None:
    """Write the batch's rows into a folder of its own in each ``block`` of the table at ``path``.

    Each folder appears whole. A retry of the batch, which brings the same rows, adds those that
    an earlier attempt did not get to.
    """
    spark = batch.sparkSession
    attempt, files = _path(spark, f"{path.rstrip('/')}/_attempt-{uuid4().hex}")
    batch.withColumn(BLOCK_COL, block).write.partitionBy(BLOCK_COL).parquet(attempt.toString())
    for status in files.listStatus(attempt):
        name = status.getPath().getName()
        finished, _ = _path(spark, batch_folder(f"{path.rstrip('/')}/{name}", batch_id))
        if name.startswith(f"{BLOCK_COL}=") and not files.exists(finished):
            files.mkdirs(finished.getParent())
            if not files.rename(status.getPath(), finished):
                raise OSError(f"could not rename {status.getPath()} to {finished}")
    files.delete(attempt, True)


def last_batch(spark: SparkSession, path: str, before: int) -> str | None:
    """The folder of the last batch before one: usually its neighbour, and the folders are listed only if not."""
    neighbour, files = _path(spark, batch_folder(path, before - 1))
    if files.exists(neighbour):
        return neighbour.toString()
    found, _ = _path(spark, f"{path.rstrip('/')}/batch_id=*")
    names = [status.getPath().getName() for status in files.globStatus(found) or []] if before else []
    earlier = [n for n in (int(name.removeprefix("batch_id=")) for name in names) if n < before]
    return batch_folder(path, max(earlier)) if earlier else None
