"""Removal of repeated byte strings, across and within documents.

A byte is removed when a string of 100 bytes around it also starts at an earlier place.
Comparing every position with the whole corpus is avoided in two steps:

1. Each 100-byte string is filed under an anchor, the 16 bytes in it with the smallest
   hash. Equal strings have equal anchors. Neighbouring strings mostly share one, so a
   text becomes a few runs of strings, and a run that occurs again as a whole is settled
   by its digest.
2. Runs that share an anchor but differ are cut out and gathered in shards by anchor. A
   suffix array of each shard, refined by doubling as Larsson and Sadakane do, shows which
   strings are equal. The runs of an anchor with very many are cut in two, the strings with
   at least 42 bytes before the anchor and those with more after it, and spread by these
   bytes. Equal strings have them in common, so they still meet in one shard.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.joins import bounded_broadcast
from claimwatch.llm.shingles import mixed, slices
from claimwatch.llm.workspace import Workspace

STRING_BYTES = 100
ANCHOR_BYTES = 16
# Different runs of one anchor in one shard (about 140 bytes each).
SHARD_RUNS = 20_000
SHARD_BYTES = 1_000_000
# Text whose hashes are held at once; they then fit into a processor's cache.
SLICE_BYTES = 250_000

# Every string has this many bytes before its anchor or more than this many after it.
SIDE_BYTES = (STRING_BYTES - ANCHOR_BYTES) // 2

SETTLED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base)]))


def _runs_of(texts: pa.Array) -> pa.Array:
    """The runs of each text in one slice: ``anchor, digest, start, strings, before``.

    ``before`` is the number of bytes from the run's start to its anchor.
    """
    texts = texts.fill_null("").cast(pa.binary())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    hashes = _BYTE_HASHES[np.frombuffer(b"".join(texts.to_pylist()), np.uint8)]
    begins = np.concatenate([[0], ends[:-1]])
    counts = np.maximum(ends - begins - (STRING_BYTES - 1), 0)
    starts = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    if len(starts):
        grams, step = hashes, 1
        while step < ANCHOR_BYTES:
            grams, step = grams[:-step] * np.uint64(2 * step + 1) * _ODD + grams[step:], 2 * step
        grams = mixed(grams)
        # Smallest hash in each string; the position in the low bits settles ties.
        low, width = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64), 1
        places = STRING_BYTES - ANCHOR_BYTES + 1
        while 2 * width <= places:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        low = np.minimum(low[:len(low) - (places - width)], low[places - width:])
        anchors = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    else:
        first = np.zeros(0, np.int64)
    strings = np.diff(np.append(first, len(starts)))
    start = starts[first]
    if len(start):
        anchor = anchors[first]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_ODD, len(hashes) - 1))])
        digest = (sums[start + strings + STRING_BYTES - 1] - sums[start]) * _powers(_INVERSE, len(hashes))[start]
        digest = mixed(digest + (anchor - start).astype(np.uint64) * _BYTE_HASHES[0] + strings.astype(np.uint64))
        before, anchor = anchor - start, grams[anchor]
    else:
        before, anchor, digest = start, *[np.zeros(0, np.uint64)] * 2
    text = np.searchsorted(ends, start, "right")
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)),
         pa.array(start - begins[text], pa.int64()), pa.array(strings, pa.int16()),
         pa.array(before, pa.int16())],
        ["anchor", "digest", "start", "strings", "before"]))


def _runs(text: Column) -> Column:
    @F.arrow_udf("array<struct<anchor: long, digest: long, start: long, strings: short, before: short>>")
    def runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_runs_of(part) for part in slices(texts, SLICE_BYTES)] or [_runs_of(texts)])

    return runs(text)


def suffix_ranks(text: np.ndarray, room: np.ndarray, depth: int = STRING_BYTES) -> np.ndarray:
    """Rank each suffix of ``text`` by its first ``depth`` bytes: equal ranks, equal bytes.

    ``room`` is how many bytes each suffix has before its piece of text ends; suffixes with
    less than ``depth`` have no meaningful rank. Each round doubles the compared length and
    sorts only the suffixes that are not told apart yet.
    """
    packed = np.zeros(len(text), np.uint64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for place in range(8):
        packed = packed << np.uint64(8) | padded[place:place + len(text)]
    order, length = np.argsort(packed, kind="stable"), 8
    same = packed[order[1:]] == packed[order[:-1]]
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(np.concatenate([[False], same]), 0, np.arange(len(text))))
    while length < depth:
        step = min(length, depth - length)
        length += step
        order = order[room[order] >= length]
        tied = rank[order[1:]] == rank[order[:-1]]
        order = order[np.concatenate([tied, [False]]) | np.concatenate([[False], tied])]
        if not len(order):
            break
        order = order[np.lexsort((rank[order + step], rank[order]))]
        old, second = rank[order], rank[order + step]
        group = np.concatenate([[True], old[1:] != old[:-1]])
        fresh = group | np.concatenate([[True], second[1:] != second[:-1]])
        at = np.arange(len(order))
        begun = np.maximum.accumulate(np.where(group, at, 0))
        rank[order] = old + np.maximum.accumulate(np.where(fresh, at, 0)) - begun
    return rank


def _comparable(rows: list[dict]) -> list[dict]:
    """The runs that may have a string in common with another run of their anchor.

    Two runs with a common string agree on at least half of what it has around the anchor,
    before or after it.
    """
    sides = []
    for row in rows:
        before, after = row["before"], row["before"] + ANCHOR_BYTES
        left, right = row["content"][max(before - SIDE_BYTES, 0):before], row["content"][after:after + SIDE_BYTES]
        sides.append(((row["anchor"], left, 0) if len(left) == SIDE_BYTES else None,
                      (row["anchor"], right, 1) if len(right) == SIDE_BYTES else None))
    seen = Counter(side for pair in sides for side in pair if side)
    return [row for row, pair in zip(rows, sides, strict=True) if any(seen[side] > 1 for side in pair if side)]


def _settle(rows: list[dict]) -> pa.RecordBatch:
    """The strings of some shards that repeat earlier ones, as byte ranges of their documents."""
    rows = _comparable(rows)
    if not rows:
        return pa.RecordBatch.from_pylist([], SETTLED)
    rows.sort(key=lambda row: (row["doc_id"], row["start"]))
    lengths = np.array([len(row["content"]) for row in rows])
    text = np.frombuffer(b"".join(row["content"] for row in rows), np.uint8)
    owner, ends = np.repeat(np.arange(len(rows)), lengths), np.cumsum(lengths)
    room = ends[owner] - np.arange(len(text))
    whole = np.flatnonzero(room >= STRING_BYTES)
    rank = suffix_ranks(text, room)[whole]
    # The text is in the order of the corpus, so the first string of a rank is the earliest.
    earliest = np.zeros(len(whole), bool)
    earliest[np.unique(rank, return_index=True)[1]] = True
    ids, starts = np.array([row["doc_id"] for row in rows]), np.array([row["start"] for row in rows])
    place = starts[owner] + np.arange(len(text)) - (ends - lengths)[owner]
    again = whole[~earliest]
    first = np.concatenate([[True], (np.diff(again) > 1) | (np.diff(owner[again]) > 0)])[:len(again)]
    last = again[np.append(np.flatnonzero(first)[1:], len(again)) - 1] if len(again) else again
    begin = again[first]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[owner[begin]], pa.int64()), pa.array(place[begin], pa.int64()),
         pa.array(place[last] + STRING_BYTES, pa.int64())], schema=SETTLED)


def _settle_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Handle the runs of a partition in blocks of whole shards.

    They come sorted by shard, content and place. Of runs with equal content only the first is
    held; the others repeat it as a whole. A run that comes twice is from a repeated row.
    """
    rows, held, last = [], 0, None
    for batch in batches:
        repeated = []
        for row in batch.to_pylist():
            shard = row["anchor"], row["shard"]
            if last and shard == (last["anchor"], last["shard"]):
                if row["content"] == last["content"]:
                    if (row["doc_id"], row["start"]) != (last["doc_id"], last["start"]):
                        repeated.append({"doc_id": row["doc_id"], "start": row["start"],
                                         "end": row["start"] + len(row["content"])})
                    continue
            elif held > SHARD_BYTES:
                yield _settle(rows)
                rows, held = [], 0
            rows.append(row)
            held, last = held + len(row["content"]), row
        yield pa.RecordBatch.from_pylist(repeated, SETTLED)
    if rows:
        yield _settle(rows)


def _removed_strings(texts: DataFrame, work: Workspace) -> DataFrame:
    """Byte ranges ``doc_id, start, end`` that repeat earlier strings; they may overlap."""
    runs = texts.select("doc_id", F.explode(_runs(F.col("text"))).alias("run")).select("doc_id", "run.*")
    kinds = runs.groupBy("anchor", "digest").agg(
        F.min(F.struct("doc_id", "start", "strings", "before")).alias("first"), F.count("*").alias("copies"))
    kinds = work.save(kinds, "kinds")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")

    copied = kinds.where("copies > 1").select("anchor", "digest", "first")
    copies = runs.join(copied, ["anchor", "digest"]).where("doc_id != first.doc_id or start != first.start").select(
        "doc_id", "start", (F.col("start") + F.col("strings") + STRING_BYTES - 1).alias("end"))

    unsettled = work.save(kinds.join(several, "anchor").select(
        "first.*", "anchor", F.ceil(F.col("kinds") / SHARD_RUNS).alias("shards")), "unsettled")
    # A run as a whole, or its strings with enough bytes before the anchor and the others. Each
    # part begins ``skip`` strings into the run; ``shared`` is where the bytes lie that spread it.
    anchor, left = "run.start + run.before", f"greatest(least(run.strings, run.before - {SIDE_BYTES - 1}), 0)"
    parts = F.expr(f"""if(run.shards = 1, array(struct(0 as skip, int(run.strings) as strings, 0L as shared)),
        filter(array(struct(0 as skip, int({left}) as strings, {anchor} - {SIDE_BYTES} as shared),
                     struct(int({left}) as skip, int(run.strings - {left}) as strings, {anchor} as shared)),
               part -> part.strings > 0))""")
    by_document = unsettled.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "shards", "start", "strings", "before")).alias("runs"))
    own = texts.join(bounded_broadcast(unsettled.select("doc_id").distinct()), "doc_id", "left_semi")
    cut = own.join(by_document, "doc_id").select(
        "doc_id", F.encode("text", "utf-8").alias("bytes"), F.explode("runs").alias("run")).select(
        "doc_id", "bytes", "run", F.explode(parts).alias("part")).select(
        "doc_id", "run.anchor", F.expr(f"""if(run.shards = 1, 0L, pmod(xxhash64(
            substring(bytes, int(part.shared + 1), {ANCHOR_BYTES + SIDE_BYTES})), run.shards))""").alias("shard"),
        F.expr("run.start + part.skip").alias("start"), F.expr("run.before - part.skip").alias("before"),
        F.expr(f"substring(bytes, int(run.start + part.skip + 1), part.strings + {STRING_BYTES - 1})").alias("content"))
    settled = (cut.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "content", "doc_id", "start")
               .mapInArrow(_settle_shards, "doc_id long, start long, end long"))
    return copies.unionByName(work.save(settled, "settled"))


def _kept(text: Column, cut: Column) -> Column:
    """What is left of a text without some byte ranges: bytes before and after, ranges, digest."""
    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>")
    def kept(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        rows = []
        for text, ranges in zip(texts, cuts, strict=True):
            content = (text.as_py() or "").encode()
            parts, at, spans, removed = [], 0, 0, 0
            for cut in sorted((r["start"], r["end"]) for r in ranges.as_py() or []):
                spans += not spans or cut[0] > at
                parts.append(content[at:cut[0]])
                removed += max(cut[1] - max(at, cut[0]), 0)
                at = max(at, cut[1])
            left = b"".join([*parts, content[at:]])
            rows.append((len(content), removed, spans, hashlib.sha256(left).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        return pa.StructArray.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                                          ["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return kept(text, cut)


def repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how much of it repeats earlier text, and a digest of the rest.

    Columns: ``doc_id``, ``n_bytes`` of the UTF-8 text, ``n_removed`` (bytes inside a
    100-byte string that also starts earlier: in a document with a smaller id, or further up
    in the same one), ``n_spans`` (maximal removed runs) and ``kept_sha256`` (of the other
    bytes). A null text is empty. Ids are whole numbers; rows of one id are taken for copies of
    one document, treated alike and not compared with each other. Rows with a null id are
    returned whole and compared with nothing. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "substring-dedup")
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    removed = _removed_strings(texts.where("doc_id is not null"), work)
    ranges = work.save(removed.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("cut")), "ranges")
    return texts.join(ranges, "doc_id", "left").select(
        "doc_id", _kept(F.col("text"), F.col("cut")).alias("kept")).select("doc_id", "kept.*")
