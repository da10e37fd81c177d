"""Phrases whose words occur together far more often than apart, the best of each language.

A phrase of two or three words is scored by how often it occurs against how often its two
parts do, at the cut where that is weakest. Counting every sequence of three words would
cost most of the work, so phrases grow best first:

1. One pass counts words and pairs of words.
2. How often a pair occurs and how surely it follows from its first word bound the score
   and count of every longer phrase that begins with it. Only pairs whose bound reaches the
   score of the pair in some place of the ranking are extended, with all pairs that rank
   above that place, since a longer phrase may replace them.
3. A language with enough phrases above that place is settled, ties included: nothing
   unseen can rank among them. The others are extended further down.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.llm.shingles import mixed, slices
from claimwatch.llm.workspace import Workspace

TOP_PHRASES = 2_000
LEAST_COUNT = 10
# A phrase is dropped when a longer one occurs at least this often, in percent of it.
REPLACED_PERCENT = 50
# The first place down to which pairs are extended, in units of the phrases asked for, and
# how much further each later round goes.
FIRST_REACH, FURTHER = 4, 8
# Cells of the filters that tell each task which pairs to extend. Pairs that share a cell are
# counted together with those wanted, which costs time but changes no count.
FILTER_CELLS = 1 << 26
# Parts in which a language's phrases are ranked before the best of each part are compared.
SPREAD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# 0: part of a word, 1: between words, 2: ends a piece of text.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\x0A\x0B\x0C\x0D")] = 2


class _Words:
    """All words of some texts: a code each, whether the next one follows in the same piece, and its language."""

    def __init__(self, texts: pa.Array, langs: pa.Array) -> None:
        rows = texts.cast(pa.binary()).to_pylist()
        content = _LOWER[np.frombuffer(b"\n".join(rows), np.uint8)]
        kind = _KIND[content]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        coded = pa.Array.from_buffers(pa.string(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(content[inside[1:-1]])]).dictionary_encode()
        self.words, self.codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
        self.joined = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
        langs = langs.dictionary_encode()
        text_ends = np.cumsum([len(row) + 1 for row in rows])
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy().astype(np.int64)[np.searchsorted(text_ends, starts, "right")]

    def counted(self, places: np.ndarray, length: int) -> list[pa.Array]:
        """Distinct sequences of ``length`` words that start at ``places``: language, words and count."""
        keys, columns = self.lang[places], []
        for step in range(length):
            # Keys are numbered afresh for each word, so that they stay small.
            keys, numbers = np.unique(keys * len(self.words) + self.codes[places + step], return_inverse=True)
            columns.append(keys % len(self.words))
            if step:
                columns[:-1] = [column[keys // len(self.words)] for column in columns[:-1]]
                lang = lang[keys // len(self.words)]
            else:
                lang = keys // len(self.words)
            keys = numbers
        counts = np.bincount(keys, minlength=len(lang))
        return [self.langs.take(pa.array(lang)), *[self.words.take(pa.array(c)) for c in columns], pa.array(counts, pa.int64())]


def _count(texts: DataFrame, length: int, counts: Callable[[_Words], Iterator[list[pa.Array]]]) -> DataFrame:
    """``lang``, words ``w1`` to ``w<length>`` and ``n``: what ``counts`` finds, summed over all texts."""
    words = [f"w{i + 1}" for i in range(length)]
    schema = pa.schema([("lang", pa.string()), *[(w, pa.string()) for w in words], ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                for columns in counts(_Words(part, batch["lang"].slice(at, len(part)))):
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)
                at += len(part)

    found = texts.mapInArrow(count, "lang string, " + "".join(f"{w} string, " for w in words) + "n long")
    return found.groupBy("lang", *words).agg(F.sum("n").alias("n"))


def _words_and_pairs(words: _Words) -> Iterator[list[pa.Array]]:
    lang, word, n = words.counted(np.arange(len(words.codes)), 1)
    yield [lang, word, pa.nulls(len(word), pa.string()), n]
    yield words.counted(np.flatnonzero(words.joined), 2)


def _cells(lang: np.ndarray, first: np.ndarray, second: np.ndarray, cells: int) -> np.ndarray:
    """The filter cell of each pair, from 64-bit hashes of its language and words."""
    return (mixed(mixed(lang + first) + second) & np.uint64(cells - 1)).astype(np.int64)


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def _filter(pairs: DataFrame, cells: int) -> np.ndarray:
    """A table of so many bits, with those of ``pairs`` set. Its size doesn't grow with them."""
    @F.arrow_udf("long")
    def cell(lang: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(_cells(_hashes(lang), _hashes(first), _hashes(second), cells))

    set_bits = pairs.select(cell("lang", "w1", "w2").alias("cell")).groupBy(F.expr("cell div 64").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(cells // 64, np.int64)
    table[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy()
    return table


def _extended(texts: DataFrame, pairs: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """Counts of all phrases of three words that contain a wanted pair and occur ``least`` times."""
    shared = texts.sparkSession.sparkContext.broadcast([_filter(rows, FILTER_CELLS) for rows in (pairs, wanted)])

    def triples(words: _Words) -> Iterator[list[pa.Array]]:
        at, hashes = np.flatnonzero(words.joined), _hashes(words.words)
        cells = _cells(_hashes(words.langs)[words.lang[at]], hashes[words.codes[at]], hashes[words.codes[at + 1]],
                       64 * len(shared.value[0]))
        frequent, sought = (np.zeros(len(words.codes) + 1, bool) for _ in range(2))
        for marks, bits in zip((frequent, sought), shared.value, strict=True):
            marks[at] = bits[cells >> 6] >> (cells & 63) & 1
        # A phrase can't occur more often than either of its pairs.
        yield words.counted(np.flatnonzero(frequent[:-1] & frequent[1:] & (sought[:-1] | sought[1:])), 3)

    return _count(texts, 3, triples).where(F.col("n") >= least).withColumnRenamed("n", "a")


def _score(a: str, left: str, right: str) -> Column:
    """A million times a²/(l r), rounded down. The products are exact up to counts of 10^15."""
    a, left, right = (f"cast({c} as decimal(15, 0))" for c in (a, left, right))
    return F.expr(f"(1000000 * ({a} * {a})) div ({left} * {right})")


def _best(rows: DataFrame, top: int, *order: Column) -> DataFrame:
    """The first ``top`` rows of each language, with their ``rank`` from 1."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    for keys in (["lang", part], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    return rows


def collocations(documents: DataFrame, top: int = TOP_PHRASES, least: int = LEAST_COUNT,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z is lower-cased. A phrase is two or three words between blanks, without one of
    ``.,;:!?`` or a line end among them, that occurs at least ``least`` times in texts of
    its language. ``a`` counts the phrase, ``l`` and ``r`` its parts before and after the
    cut with the lowest score, and ``n`` all words of the language. The score is a million
    times ``a * a / (l * r)``, rounded down. A phrase is left out if a longer one that
    contains it occurs at least half as often. Phrases of equal score are ranked by ``a``
    and then by their bytes.

    A null language is ``und``, a null text empty; repeated rows count each time, other
    columns are ignored. No documents, or no frequent phrases, give no rows.
    """
    work = Workspace(documents.sparkSession, "collocations")
    texts = documents.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    counts = work.save(_count(texts, 2, _words_and_pairs), "counts")
    words = counts.where("w2 is null").select("lang", "w1", "n")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least)
    pairs = (counts.where(F.col("w2").isNotNull() & (F.col("n") >= least)).withColumnRenamed("n", "a")
             .join(frequent.withColumnRenamed("n", "l"), ["lang", "w1"])
             .join(frequent.select("lang", F.col("w1").alias("w2"), F.col("n").alias("r")), ["lang", "w2"]))
    pairs = work.save(pairs.select("lang", "w1", "w2", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r",
                                   _score("a", "l", "r").alias("score"),
                                   # No phrase that begins with the pair scores higher or occurs more often.
                                   _score("a", "a", "l").alias("bound")), "pairs")
    by_rank = F.desc("score"), F.desc("a")
    settled, reach = [], FIRST_REACH * top
    while True:
        place = _best(pairs, reach, *by_rank).where(F.col("rank") == reach).select(
            "lang", F.struct("score", "a").alias("limit"))
        placed = work.save(pairs.join(place, "lang", "left"), f"placed-{reach}")
        # Without a limit, the language has fewer pairs than the place and all are extended.
        above = [F.col("limit").isNull() | (F.struct(F.col(score).alias("score"), "a") >= F.col("limit"))
                 for score in ("score", "bound")]
        longer = work.save(_extended(texts, pairs, placed.where(above[0] | above[1]), least), f"longer-{reach}")

        within = longer.select("lang", "a", F.explode(F.array(F.struct("w1", "w2"), F.struct(
            F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("pair")).groupBy("lang", "pair.w1", "pair.w2").agg(
            F.max("a").alias("longer"))
        kept = placed.where(above[0]).join(within, ["lang", "w1", "w2"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < REPLACED_PERCENT * F.col("a")))

        left = placed.select("lang", "w1", "w2", "limit", F.col("l").alias("l1"), F.col("a").alias("l2"))
        right = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("r1"), F.col("r").alias("r2"))
        cuts = F.least(*[F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("cut"),
                                  F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])
        grown = longer.join(left, ["lang", "w1", "w2"]).join(right, ["lang", "w2", "w3"]).select(
            "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", cuts.alias("cut"), "limit").select(
            "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "limit").where(above[0])

        columns = ["lang", "phrase", "a", "l", "r", "score"]
        phrases = work.save(kept.select(*columns, "limit").unionByName(grown), f"phrases-{reach}")
        open_ones = work.save(place.join(phrases.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left").where(
            F.coalesce("found", F.lit(0)) < top).select("lang"), f"open-{reach}")
        settled.append(phrases.join(open_ones, "lang", "left_anti").select(columns))
        if open_ones.isEmpty():
            break
        reach *= FURTHER
        pairs, texts = (rows.join(open_ones, "lang", "left_semi") for rows in (pairs, texts))
    phrases = settled[0]
    for more in settled[1:]:
        phrases = phrases.unionByName(more)
    return _best(phrases, top, *by_rank, F.col("phrase")).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
