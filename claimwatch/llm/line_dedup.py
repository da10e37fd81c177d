"""Deduplication of repeated runs of lines, across and within documents.

The lines of all documents are one long sequence of line ids. In its suffix array, the
places where the same run of lines starts are neighbours; an interval whose common prefix
is long enough is one repeated run with all its copies. The array is refined by prefix
doubling: the rank of a run of 2n lines follows from the ranks of its two halves. A rank
here is the first place where the run occurs, which is also what decides which copy stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.llm.workspace import Workspace

# The shortest run of lines that counts as repeated whatever it says. One line of this many
# words counts too; that spares blank lines, rules and single words, which mean little alone.
RUN_LINES = 2
LINE_WORDS = 2
# A word has a letter or digit. Scripts without spaces count one for every two characters.
_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{2}|[\p{L}\p{N}]\S*"


def _ranked(starts: DataFrame, work: Workspace, length: int, *symbols: str) -> DataFrame:
    """Rank the runs that start at ``doc_id, at``: ``rank_doc, rank_at``, the first place with
    the same ``symbols``. Runs that occur once are dropped; no longer run there repeats.
    Other columns stay.

    The first places are written before the join, which then reads both its sides from
    shuffles of their own; only so can Spark split a run that makes up much of the corpus.
    """
    first = starts.groupBy(*symbols).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("copies"))
    first = work.save(first.where("copies > 1").drop("copies"), f"first-{length}")
    ranks = starts.join(first, list(symbols)).select(
        *[c for c in starts.columns if c not in symbols],
        F.col("first.doc_id").alias("rank_doc"), F.col("first.at").alias("rank_at"))
    return work.save(ranks, f"ranks-{length}")


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   run_lines: int = RUN_LINES, line_words: int = LINE_WORDS) -> DataFrame:
    """``doc_id, lines``: the places (from 0) of the lines that repeat an earlier run.

    A line is repeated when it lies in a run of ``run_lines`` lines that also starts at an
    earlier place, in a document with a smaller id or further up in the same one. Such runs
    may overlap, so together they cover each maximal repeated run. A line of at least
    ``line_words`` words is repeated by itself. Documents without repeated lines have
    no row.
    """
    work = Workspace(documents.sparkSession, "line-dedup")
    line = F.col("line")
    starts = (documents.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
              .select("doc_id", "at", F.xxhash64(line).alias("line_1"), F.xxhash64(F.lit(1), line).alias("line_2"),
                      (F.regexp_count(line, F.lit(_WORD)) >= line_words).alias("telling")))
    single = _ranked(starts, work, 1, "line_1", "line_2")
    ranks, length = single.drop("telling"), 1
    in_document = Window.partitionBy("doc_id").orderBy("at")
    while length < run_lines:
        # The two parts overlap in the last round unless run_lines is a power of two.
        step = min(length, run_lines - length)
        second = F.lead(F.struct("at", "rank_doc", "rank_at"), step).over(in_document)
        longer = ranks.withColumn("second", second).where(F.col("second.at") == F.col("at") + step).select(
            "doc_id", "at", "rank_doc", "rank_at", F.col("second.rank_doc").alias("next_doc"),
            F.col("second.rank_at").alias("next_at"))
        ranks = _ranked(longer, work, length + step, "rank_doc", "rank_at", "next_doc", "next_at")
        if length > 1:
            work.remove(f"ranks-{length}")
        length += step
    later = "rank_doc != doc_id or rank_at != at"
    runs = ranks.where(later).select("doc_id", F.explode(F.sequence(F.col("at"), F.col("at") + run_lines - 1)).alias("line"))
    covered = runs.unionByName(single.where(later).where("telling").select("doc_id", F.col("at").alias("line")))
    return covered.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          run_lines: int = RUN_LINES, line_words: int = LINE_WORDS) -> DataFrame:
    """The documents with later copies of repeated line runs and lines cut out of their text.

    All columns and rows stay; a document that is all copies is left with an empty text.
    Rows with a null id or text are returned as they are. Ids are taken to be unique. Of
    equal runs the one in the document with the smallest id stays, or the first in it.
    """
    repeated = repeated_lines(documents, id_col, text_col, run_lines, line_words)
    kept = documents.select(F.struct("*").alias("document")).join(
        repeated.withColumnRenamed("lines", "cut"), F.col(f"document.{id_col}") == F.col("doc_id"), "left")
    lines = F.split(F.col(f"document.{text_col}"), "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cut")
    text = F.when(F.col("cut").isNull(), F.col(f"document.{text_col}")).otherwise(
        F.array_join(F.transform(places, lambda place: F.get(lines, place)), "\n"))
    return kept.select(F.col("document").withField(text_col, text).alias("document")).select("document.*")
