"""Quality filtering by the perplexity of an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over characters. It has a row for
every n-gram of the documents, so it grows with them and stays spread over the cluster. A
document is rejected when it surprises the model far more, or far less, than the trusted
documents of its language do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.joins import bounded_broadcast
from claimwatch.llm.workspace import Workspace

# An n-gram is held in two integers of whole characters: ``tail`` has its last three and
# ``head`` those before.
ORDER = 5
CHARACTER_BITS = 21
TAIL_CHARACTERS = 3
# Documents look up about this many of the most used n-grams where they are read. All others
# are joined, and none of those is common enough to burden one task.
COMMON_GRAMS = 250_000
# Characters whose n-grams are counted at once.
CHUNK_CHARS = 1_000_000
# A language's limits lie this many times as far from the median perplexity of its trusted
# documents as their 5% and 95% quantiles do. These are steady even for a language with few
# trusted documents, which the extreme ones are not. Chosen on labelled documents that
# trained no model.
LOW_SPREADS = 4.0
HIGH_SPREADS = 5.0


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """``head, tail`` of a text's n-grams, one for each character, as if spaces came before it."""
    points = np.frombuffer((" " * (ORDER - 1) + text).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    parts = [np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)]
    for place in range(ORDER):
        part = int(place >= ORDER - TAIL_CHARACTERS)
        parts[part] = parts[part] << CHARACTER_BITS | points[place:place + len(text)]
    return parts[0], parts[1]


def _keys(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """One integer for each n-gram. Of n-grams with equal keys, those with equal tails are equal."""
    return head * np.int64(0x1E3779B97F4A7C15) ^ tail


def _distinct(head: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, ...]:
    """``keys, head, tail, times`` of the different n-grams, by key."""
    keys = _keys(head, tail)
    order = np.argsort(keys)
    keys, head, tail = keys[order], head[order], tail[order]
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (tail[1:] != tail[:-1])]))
    return keys[starts], head[starts], tail[starts], np.diff(np.append(starts, len(keys)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(texts: list[str], trusted: bool) -> pa.RecordBatch:
        _, head, tail, times = _distinct(*map(np.concatenate, zip(*map(_grams, texts))))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (head, tail, times, times * trusted)],
                                          ["head", "tail", "uses", "count"])

    waiting = {True: [], False: []}
    size = {True: 0, False: 0}
    for batch in batches:
        for text, trusted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            waiting[trusted].append(text)
            size[trusted] += len(text)
            if size[trusted] >= CHUNK_CHARS:
                yield counted(waiting[trusted], trusted)
                waiting[trusted], size[trusted] = [], 0
    for trusted, texts in waiting.items():
        if texts:
            yield counted(texts, trusted)


def _discount(counts: DataFrame) -> Column:
    """The modified Kneser-Ney discount of ``count``, from how many n-grams occur 1 to 4 times."""
    row = counts.agg(*[F.count_if(F.col("count") == i).alias(f"n{i}") for i in range(1, 5)]).first()
    n1, n2, n3, n4 = (max(n, 1) for n in row)
    y = n1 / (n1 + 2 * n2)
    steps = [min(max(i - (i + 1) * y * more / fewer, 0.1), i)
             for i, more, fewer in ((1, n2, n1), (2, n3, n2), (3, n4, n3))]
    return (F.when(F.col("count") == 0, 0.0).when(F.col("count") == 1, steps[0])
            .when(F.col("count") == 2, steps[1]).otherwise(steps[2]))


def _last(length: int) -> list[Column]:
    """``head, tail`` of an n-gram's last ``length`` characters."""
    sizes = {"head": max(length - TAIL_CHARACTERS, 0), "tail": min(length, TAIL_CHARACTERS)}
    return [F.col(part).bitwiseAND(F.lit((1 << CHARACTER_BITS * size) - 1)).alias(part) for part, size in sizes.items()]


def _history() -> list[Column]:
    """``history_head, history_tail``: an n-gram without its last character."""
    middle = F.col("head").bitwiseAND(F.lit((1 << CHARACTER_BITS) - 1))
    moved = F.shiftleft(middle, CHARACTER_BITS * (TAIL_CHARACTERS - 1))
    return [F.shiftright("head", CHARACTER_BITS).alias("history_head"),
            F.shiftright("tail", CHARACTER_BITS).bitwiseOR(moved).alias("history_tail")]


def train(texts: DataFrame) -> DataFrame:
    """The model of ``text, trusted`` rows: ``head, tail, uses, p``, a row per n-gram of any text.

    ``p`` is the interpolated probability of the n-gram's last character after the others in
    trusted texts, which need not have the n-gram; ``uses`` is how often all texts have it.
    Each order's counts are spread over the cluster and joined with the order below.
    """
    work = Workspace(texts.sparkSession, "quality-model")
    counts = {ORDER: work.save(
        texts.where("text != ''").select("text", "trusted")
        .mapInArrow(_count_grams, "head long, tail long, uses long, count long")
        .groupBy("head", "tail").agg(F.sum("uses").alias("uses"), F.sum("count").alias("count")), f"counts-{ORDER}")}
    for length in range(ORDER - 1, 0, -1):
        # Below the longest n-grams, what counts is how many different characters precede one.
        counts[length] = work.save(
            counts[length + 1].groupBy(*_last(length))
            .agg(F.sum("uses").alias("uses"), F.count_if(F.col("count") > 0).alias("count")), f"counts-{length}")
    # Without any history, all characters of the texts are equally likely.
    below = counts[1].select("head", "tail", F.lit(1 / max(counts[1].count(), 1)).alias("p"))
    for length in range(1, ORDER + 1):
        discounted = counts[length].select("*", *_history(), _discount(counts[length]).alias("discount"))
        after = discounted.groupBy("history_head", "history_tail").agg(
            F.sum("count").alias("total"),
            F.coalesce(F.try_divide(F.sum("discount"), F.sum("count")), F.lit(1.0)).alias("backoff"))
        shorter = below.select(F.col("head").alias("last_head"), F.col("tail").alias("last_tail"),
                               F.col("p").alias("p_shorter"))
        last_head, last_tail = _last(max(length - 1, 1))
        below = work.save(
            discounted.join(after, ["history_head", "history_tail"])
            .select("*", last_head.alias("last_head"), last_tail.alias("last_tail"))
            .join(shorter, ["last_head", "last_tail"])
            .select("head", "tail", "uses",
                    (F.coalesce(F.try_divide(F.col("count") - F.col("discount"), F.col("total")), F.lit(0.0))
                     + F.col("backoff") * F.col("p_shorter")).alias("p")), f"order-{length}")
    return below


def perplexities(texts: DataFrame, model: DataFrame, common_grams: int = COMMON_GRAMS) -> DataFrame:
    """The rows of ``texts`` with the perplexity per character of ``text`` in its place.

    ``model`` must come from these texts, so that it has all their n-grams; how many of them
    count as common does not change the result. Null and empty texts have no perplexity.
    """
    spark = texts.sparkSession
    work = Workspace(spark, "perplexities")
    rows = model.count()
    least = 0
    if rows > common_grams:
        least = model.agg(F.percentile_approx("uses", 1 - common_grams / rows, 10_000)).first()[0]
    common = model.where(F.col("uses") > least).select("head", "tail", F.log2("p").alias("bits")).toArrow()
    head, tail, bits = (common.column(i).to_numpy() for i in range(3))
    keys = _keys(head, tail)
    order = np.argsort(keys)
    # The last row matches no n-gram, whose parts are never negative.
    table = spark.sparkContext.broadcast((keys[order], np.append(tail[order], -1), np.append(bits[order], 0.0),
                                          np.append(head[order], -1)))

    @F.arrow_udf("struct<bits: double, rare: array<struct<head: long, tail: long, times: long>>>")
    def look_up(texts: pa.Array) -> pa.Array:
        known, tails, bits, heads = table.value
        sums, rare, ends = [], [], [0]
        for text in texts.to_pylist():
            total = 0.0
            if text:
                keys, head, tail, times = _distinct(*_grams(text))
                place = np.searchsorted(known, keys)
                found = (tails[place] == tail) & (heads[place] == head)
                total = float(bits[place[found]] @ times[found])
                rare.append(np.stack([head[~found], tail[~found], times[~found]]))
            sums.append(total)
            ends.append(ends[-1] + (rare[-1].shape[1] if text else 0))
        parts = np.concatenate(rare, axis=1) if rare else np.zeros((3, 0), np.int64)
        grams = pa.StructArray.from_arrays([pa.array(part) for part in parts], ["head", "tail", "times"])
        return pa.StructArray.from_arrays(
            [pa.array(sums, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), grams)],
            ["bits", "rare"])

    others = [c for c in texts.columns if c != "text"]
    looked_up = work.save(texts.select(F.monotonically_increasing_id().alias("row"), *others,
                                       F.length("text").alias("length"), look_up("text").alias("found")), "looked-up")
    joined = (looked_up.select("row", F.explode("found.rare").alias("gram")).select("row", "gram.*")
              .join(model, ["head", "tail"]).groupBy("row").agg(F.sum(F.col("times") * F.log2("p")).alias("rare_bits")))
    bits = F.col("found.bits") + F.coalesce("rare_bits", F.lit(0.0))
    return looked_up.join(joined, "row", "left").select(
        *others, F.when(F.col("length") > 0, F.pow(F.lit(2.0), -bits / F.col("length"))).alias("perplexity"))


def quality_scores(documents: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", low_spreads: float = LOW_SPREADS,
                   high_spreads: float = HIGH_SPREADS) -> DataFrame:
    """One row per document: ``doc_id, lang, perplexity, kept``.

    ``trusted_ids`` has one column, the ids of trusted documents. Their texts, all of them,
    train the model, and their perplexities set each language's limits. A language
    without trusted documents, and a null one, uses the limits of all trusted documents.
    Null and empty texts have no perplexity and are rejected; without trusted texts every
    other document is kept. Repeated rows stay, and other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "quality")
    trusted = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("doc_id"), F.lit(True).alias("trusted")).distinct()
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = texts.join(bounded_broadcast(trusted), "doc_id", "left").withColumn("trusted", F.col("trusted").isNotNull())
    scores = work.save(perplexities(known, train(known)), "scores")
    low, median, high = (F.percentile_approx("perplexity", share, 10_000) for share in (0.05, 0.5, 0.95))
    limits = F.struct((median - low_spreads * (median - low)).alias("lowest"),
                      (median + high_spreads * (high - median)).alias("highest"))
    overall = scores.where("trusted").agg(limits.alias("overall"))
    by_language = scores.where("trusted and lang is not null").groupBy("lang").agg(limits.alias("own"))
    lowest = F.coalesce("own.lowest", "overall.lowest", F.lit(0.0))
    highest = F.coalesce("own.highest", "overall.highest", F.lit(float("inf")))
    return (scores.join(bounded_broadcast(by_language), "lang", "left").join(F.broadcast(overall))
            .select("doc_id", "lang", "perplexity",
                    F.coalesce(F.col("perplexity").between(lowest, highest), F.lit(False)).alias("kept")))
