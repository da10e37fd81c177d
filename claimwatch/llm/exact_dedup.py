"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they match byte for byte after each run of white space is written
as one space. Every distinct text is one entry of the index. Entries lie in buckets,
each a range of hash keys; a bucket over its capacity is split by one more key bit until
all fit, so the bucket directory follows the data. Texts whose keys collide form a
chain in one bucket and are told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.llm.workspace import Workspace

# The directory never has more than 2^MAX_DEPTH cells, whatever the corpus size, so it
# can be sent to every task.
MAX_DEPTH = 12
BUCKET_ENTRIES = 1_000_000


def normalized_text(text: Column) -> Column:
    """The text with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH)


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Map each cell of the space of ``key`` to its bucket: ``cell``, ``depth``, ``bucket``.

    The directory starts as one bucket and doubles: at each depth, a bucket holding more
    than ``capacity`` keys is split in two by the next key bit. ``bucket`` is the first
    cell of the bucket's range. Only at the last depth may a bucket stay overfull.
    """
    cells = keys.groupBy(_cell(F.col("key")).alias("cell")).agg(F.count("*").alias("held"))
    depth = F.lit(MAX_DEPTH)
    for level in reversed(range(MAX_DEPTH)):
        held = F.sum("held").over(Window.partitionBy(F.shiftrightunsigned("cell", MAX_DEPTH - level)))
        depth = F.when(held <= capacity, F.lit(level)).otherwise(depth)
    return cells.select("cell", depth.alias("depth")).withColumn(
        "bucket", F.expr(f"shiftleft(shiftrightunsigned(cell, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)"))


def _placed(rows: DataFrame, directory: DataFrame) -> DataFrame:
    return rows.withColumn("cell", _cell(F.col("key"))).join(F.broadcast(directory), "cell").drop("cell", "depth")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: which copy of its text stays.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the row
    with the smallest id stays. A null text is an empty one. Ids are taken to be unique:
    repeated rows count as copies of each other and are marked alike. A row with a null
    id is never the one that stays, unless all copies have null ids; then ``keep_id`` is
    null and none stays. Other columns are ignored. No documents give no rows.

    The text is shuffled once, to compare the bytes of texts with the same key. Copies are
    merged before that shuffle, so a text that makes up a third of all rows costs each
    task one row. Everything after it handles keys and digests only.
    """
    work = Workspace(documents.sparkSession, "exact-dedup")
    contents = documents.select(F.col(id_col).alias("doc_id"),
                                normalized_text(F.col(text_col)).alias("content"))
    entries = work.save(
        contents.groupBy(F.xxhash64("content").alias("key"), "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"),
        "entries")
    directory = work.save(bucket_directory(entries, capacity), "directory")
    index = _placed(entries, directory)
    rows = _placed(contents.select("doc_id", F.xxhash64("content").alias("key"),
                                   F.sha2("content", 256).alias("text_sha256")), directory)
    return rows.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")
