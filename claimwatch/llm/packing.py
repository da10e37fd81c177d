"""Best-fit packing of tokenized documents into sequences of bounded length.

Training reads sequences of a fixed number of tokens. Documents are cut only where they are
longer than that; the pieces are then placed so that few sequences are needed and none of
their places is padded for long.

Pieces are dealt at random into groups, which are packed side by side. A group is packed in
one pass, the longest pieces first. The sequences that still have room are kept under the
number of tokens they have free, and a bitset says which of these numbers occur: the best
fit for a piece is the first bit at or above its length. The number of open sequences is
bounded; when a new one is needed beyond it, the fullest is closed.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimwatch.llm.shingles import slices
from claimwatch.llm.workspace import Workspace

SEQUENCE_TOKENS = 2048
# Follows each document. It is a token of its own, so it may not be part of a text's ids.
END_OF_DOCUMENT = 0
OPEN_SEQUENCES = 8192
# Pieces packed together. Each group leaves at most a few sequences partly filled.
GROUP_PIECES = 10_000
# How the tokenizer cuts a lower-case word of printable ASCII characters before merging. These
# words share most of their parts, so the parts are looked up; others go through the library.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall
# Words whose ids each worker remembers.
REMEMBERED = 1_000_000
# Text whose words are looked up at once, and text whose ids are then put together at once.
LOOKUP_BYTES, SLICE_BYTES = 32_000_000, 4_000_000


class WordTokenizer:
    """A tokenizer that drops white space, so that each word between spaces has its own ids."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self._forget()

    def _forget(self) -> None:
        # The number of each word seen, the ids of all words in that order, and where each begins.
        self.numbers: dict[str, int] = {}
        self.part_ids: dict[str, list[int]] = {}
        self.ids, self.begins = array("I"), array("i", [0])

    def _number(self, words: list[str]) -> np.ndarray:
        """The number of each word; new ones are encoded first."""
        if len(self.numbers) > REMEMBERED or len(self.ids) > 16 * REMEMBERED:
            self._forget()
        fresh = [word for word in words if word not in self.numbers]
        plain = [word.isascii() and word.isprintable() and "<|" not in word for word in fresh]
        others = iter(self.library.encode_batch_fast(
            [word for word, known in zip(fresh, plain, strict=True) if not known], add_special_tokens=False))
        for word, known in zip(fresh, plain, strict=True):
            if known:
                for part in ASCII_PARTS(word.lower()):
                    if part not in self.part_ids:
                        self.part_ids[part] = [token.id for token in self.library.model.tokenize(part)]
                    self.ids.extend(self.part_ids[part])
            else:
                self.ids.extend(next(others).ids)
            self.begins.append(len(self.ids))
        self.numbers.update(zip(fresh, range(len(self.numbers), len(self.begins)), strict=False))
        return np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))

    def numbered(self, texts: pa.Array) -> pa.ListArray:
        """The numbers of each text's words."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        numbers = self._number(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(numbers))

    def encode(self, words: pa.ListArray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts one after another, each text followed by ``end``, and their counts."""
        numbers, begins = words.flatten().to_numpy(), np.array(self.begins)
        sizes, starts = (begins[1:] - begins[:-1])[numbers], begins[numbers]
        # The end of each text counts as one more word, which lies behind all others.
        ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
        sizes, starts = np.insert(sizes, ends, 1), np.insert(starts, ends, len(self.ids))
        places = np.cumsum(sizes)
        at = np.repeat(starts - places + sizes, sizes)
        at += np.arange(len(at))
        ids = np.append(np.array(self.ids), np.uint32(end))[at]
        return ids, np.diff(places[ends + np.arange(len(ends))], prepend=0)


_loaded: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, kept between tasks."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = WordTokenizer(definition)
    return _loaded[definition]


def _pieces(words: pa.ListArray, tokenizer: WordTokenizer, capacity: int, end: int) -> pa.Array:
    ids, counts = tokenizer.encode(words, end)
    pieces = -(-counts // capacity)
    owner = np.repeat(np.arange(len(counts)), pieces)
    offsets = np.concatenate([[0], np.cumsum(pieces)]).astype(np.int32)
    piece = np.arange(len(owner)) - offsets[owner]
    begins = (np.cumsum(counts) - counts)[owner] + piece * capacity
    bounds = pa.py_buffer((np.append(begins, len(ids)) * 4).astype(np.int32))
    packed = pa.Array.from_buffers(pa.binary(), len(owner), [None, bounds, pa.py_buffer(ids.astype("<u4"))])
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()), packed], ["piece", "start", "ids"]))


def _token_pieces(text: Column, definition: str, capacity: int, end: int) -> Column:
    @F.arrow_udf("array<struct<piece: int, start: long, ids: binary>>")
    def pieces(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        found = []
        # Larger parts repeat more words; smaller ones need less memory for their ids.
        for part in slices(texts, LOOKUP_BYTES):
            words, at = tokenizer.numbered(part), 0
            for some in slices(part, SLICE_BYTES):
                found.append(_pieces(words.slice(at, len(some)), tokenizer, capacity, end))
                at += len(some)
        return pa.concat_arrays(found or [_pieces(tokenizer.numbered(texts), tokenizer, capacity, end)])

    return pieces(text)


def token_pieces(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                 end: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents as token ids in pieces: ``doc_id, piece, start, length, ids``.

    ``definition`` is the text of a tokenizer's JSON file, of a kind that drops white space.
    Every document ends with the id ``end``; a null or empty text has no other. Only
    documents of more than ``capacity`` ids are cut, into pieces of that many and a last one
    of the rest. ``start`` counts the document's ids before the piece, and ``ids`` holds
    its ids as little-endian 32-bit integers. Other columns are ignored.
    """
    return documents.select(
        F.col(id_col).alias("doc_id"), F.explode(_token_pieces(F.col(text_col), definition, capacity, end)).alias("cut")
    ).select("doc_id", "cut.piece", "cut.start", F.expr("octet_length(cut.ids) div 4").alias("length"), "cut.ids")


class OpenSequences:
    """Best fit with a bounded number of open sequences."""

    def __init__(self, capacity: int, most: int) -> None:
        self.capacity, self.most = capacity, most
        self.begun = self.held = 0
        # Bit f is set while a sequence with f free tokens is open; by_free holds those sequences.
        self.bits, self.by_free = 0, [[] for _ in range(capacity)]

    def _take(self, free: int) -> int:
        self.held -= 1
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece and its offset there."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.held == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            sequence, free, self.begun = self.begun, self.capacity, self.begun + 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.held += 1
        return sequence, self.capacity - free


def best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
             group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with ``doc_id, piece, length``.

    No ``length`` may exceed ``capacity``. The pieces of a sequence follow each other without
    gaps from offset 0. The table is read twice, first to count it, so save it before if it
    is costly to compute. The result does not depend on how the rows are partitioned.
    """
    groups = max(-(-pieces.count() // group_pieces), 1)
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sequences = None, None
        for batch in batches:
            found = []
            for group, length in zip(batch["group"].to_pylist(), batch["length"].to_pylist(), strict=True):
                if group != current:
                    current, sequences = group, OpenSequences(capacity, open_sequences)
                sequence, offset = sequences.place(length)
                found.append((group << 32 | sequence, offset))
            columns = zip(*found, strict=True) if found else ([], [])
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns("group").columns, *[pa.array(c, pa.int64()) for c in columns]], schema.names)

    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .repartition("group").sortWithinPartitions("group", F.desc("length"), "doc_id", "piece")
            .mapInArrow(placed, schema))


def packed_documents(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Pieces are those of ``token_pieces``, placed by ``best_fit``; ``ids_crc32`` is the
    checksum of a piece's ids. Ids may be null or repeat; every row is packed. No
    documents give no pieces.
    """
    work = Workspace(documents.sparkSession, "packing")
    pieces = token_pieces(documents, definition, capacity, id_col=id_col, text_col=text_col)
    return best_fit(work.save(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity)
