"""Benchmark decontamination as a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document is contaminated
where it contains a whole window. Since a window must be contained whole, one of its
shingles suffices as the join prefix; the shingle that is rarest in the documents gives
the fewest candidates. A candidate's place in the document follows from the shingle's
place in the window, and the words there are then compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.llm.workspace import Workspace

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Windows sent to every task at once; a larger benchmark is matched in several blocks.
BLOCK_WINDOWS = 200_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingle(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(F.lit(width), *[F.get(words, start + i) for i in range(width)])


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct ``(item_id, words)`` windows; a shorter item is one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("item_words")).where(F.size("item_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("item_words") - (size - 1), F.lit(1)))
    return words.select("item_id", "item_words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("item_words", F.col("start"), F.lit(size)).alias("window")).distinct()


def _document_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """The documents once per word position ``at``, with the hash ``key`` of the shingle there."""
    placed = documents.select("*", F.posexplode("words").alias("at", "word")).drop("word")
    keys = [_shingle(F.col("words"), F.col("at"), width) for width in widths]
    return placed.withColumn("key", keys[0] if len(keys) == 1 else F.explode(F.array(*keys)))


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: how much of it repeats benchmark windows.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` (items with a window in the document), ``items_sha256`` (of those item ids
    as sorted, comma-joined strings) and ``contaminated``. A null text has no words. An
    item without words matches nothing; an item with a null id marks the words it covers
    but is not listed. Repeated documents and items change no other row. An empty
    benchmark leaves every document clean. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "decontaminate")
    docs = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_key"),
                            words_of(F.col(text_col)).alias("words"))
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    windows = work.save(_item_windows(items, window_words), "windows")
    distinct = windows.select("window").distinct()
    # One width unless the benchmark has items of one or two words.
    width_of = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    widths = sorted(row.width for row in distinct.select(width_of.alias("width")).distinct().collect())
    widths = widths or [SHINGLE_WORDS]
    placed = reduce(DataFrame.unionByName, [
        distinct.where(width_of == width)
        .select("window", F.explode(F.sequence(F.lit(0), F.size("window") - width)).alias("offset"))
        .select("window", "offset", _shingle(F.col("window"), F.col("offset"), width).alias("key"))
        for width in widths])
    placed = work.save(placed, "shingles")
    blocks = 1 + placed.count() // (BLOCK_WINDOWS * window_words)
    found = [_occurrences(docs, placed.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block),
                          widths, work, f"counts-{block}") for block in range(blocks)]
    return _summary(docs, work.save(reduce(DataFrame.unionByName, found), "hits"), windows)


def _occurrences(docs: DataFrame, shingles: DataFrame, widths: list[int], work: Workspace,
                 name: str) -> DataFrame:
    """Where the documents contain one block of windows: ``doc_id, text_key, start, end, window``."""
    counts = work.save(_document_shingles(docs, widths)
                       .join(F.broadcast(shingles.select("key").distinct()), "key")
                       .groupBy("key").agg(F.count("*").alias("seen")), name)
    # An unseen shingle rules its window out; otherwise the rarest one leads.
    seen = F.coalesce("seen", F.lit(0)).alias("seen")
    prefixes = (shingles.join(counts, "key", "left")
                .groupBy("window").agg(F.min(F.struct(seen, "key", "offset")).alias("rarest"))
                .where("rarest.seen > 0").select("window", "rarest.key", "rarest.offset"))
    start, end = F.col("at") - F.col("offset"), F.col("at") - F.col("offset") + F.size("window")
    return (_document_shingles(docs, widths).join(F.broadcast(prefixes), "key")
            .where((start >= 0) & (end <= F.size("words")))
            .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window"))
            .select("doc_id", "text_key", start.alias("start"), end.alias("end"), "window"))


def _summary(docs: DataFrame, hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document: covered words, and the items found."""
    key = ["doc_id", "text_key"]
    before = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("end").over(before), F.lit(0))
    covered = hits.select(*key, "start", "end").distinct().select(
        *key, F.greatest(F.col("end") - F.greatest("start", covered_to), F.lit(0)).alias("fresh")
    ).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    found = hits.select(*key, "window").distinct().join(windows, "window").where(
        F.col("item_id").isNotNull()).select(*key, F.col("item_id").cast("string").alias("item")).distinct()
    listed = found.groupBy(*key).agg(F.array_sort(F.collect_list("item")).alias("items"))
    results = covered.join(listed, key, "left").select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "items")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return docs.select(*key, F.size("words").cast("long").alias("n_words")).join(
        results, F.col("doc_id").eqNullSafe(F.col("hit_id")) & F.col("text_key").eqNullSafe(F.col("hit_key")), "left"
    ).select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
             F.size(items).cast("long").alias("n_items"),
             F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
             (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
