"""Byte-level BPE encoding and decoding with exact ids.

Every prefix of a word has one encoding, so it has one last token. The encoder finds that
token for each prefix in turn: of the vocabulary entries that end there, it is the one
that may follow the last token of the prefix before it. Two tokens may stand side by side
when no merge, in rank order, would have joined their parts across the seam. Following
the last tokens back from the end of the word gives its ids, in time linear in the word,
however long it is.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level BPE cuts a text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Entries that each worker remembers, of cut pieces, words and token pairs.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(printable))
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Remember(dict):
    """A bounded memo: computes missing values, and starts afresh when full."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class ByteBPE:
    """Encoder and decoder for one tokenizer definition (the text of its JSON file)."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        # The merge that forms each token: its rank and its two parts.
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            self.parts.setdefault(vocab[a + b], (rank, vocab[a], vocab[b]))
        byte_of = {letter: byte for byte, letter in _byte_letters().items()}
        token_bytes = {number: bytes(map(byte_of.get, token)) for token, number in vocab.items()
                       if len(token) == 1 or number in self.parts}
        self.matches = ahocorasick.Automaton()
        for number, spelled in token_bytes.items():
            self.matches.add_word(spelled.decode("latin-1"), (len(spelled), number))
        self.matches.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        token_bytes |= {n: t.encode() for t, n in self.special.items()}
        table = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        self.token_start = np.concatenate([[0], np.cumsum([len(t) for t in table])])
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.words = regex.compile(WORD_PATTERN)
        self.wide_gap, self.lone_space = regex.compile(r"\s\s"), regex.compile(r"(?<=\S) (?=\S)")
        self.may_follow = _Remember(self._may_follow)
        self.word_ids = _Remember(self._encode_word)
        self.piece_ids = _Remember(lambda piece: b"".join(map(self.word_ids.__getitem__, self.words.findall(piece))))

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether BPE leaves the seam between two tokens alone.

        Undoes the merges inside both tokens, latest first. A merge across the seam that
        ranks before the one last undone would have come first. Of equal ranks the
        leftmost merge comes first.
        """
        left, right = pair
        before = float("inf")
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            left_merge, right_merge = self.parts.get(left), self.parts.get(right)
            if left_merge is None and right_merge is None:
                return True
            if right_merge is None or left_merge is not None and left_merge[0] > right_merge[0]:
                before, left = left_merge[0], left_merge[2]
            else:
                before, right = right_merge[0] + 0.5, right_merge[1]

    def _encode_word(self, word: str) -> bytes:
        """The word's ids as packed 32-bit integers."""
        spelled = word.encode().decode("latin-1")
        end = len(spelled)
        length_to, token_to, may_follow = [0] * (end + 1), [-1] * (end + 1), self.may_follow
        for at, (length, token) in self.matches.iter(spelled):
            at += 1
            if not length_to[at] and (length == at or may_follow[token_to[at - length], token]):
                length_to[at], token_to[at] = length, token
        ids = []
        while end:
            ids.append(token_to[end])
            end -= length_to[end]
        return array("i", reversed(ids)).tobytes()

    def encode_ordinary(self, text: str) -> bytes:
        """The ids of a text in which special tokens mean nothing."""
        # A lone space between two other characters starts a word, so the text can be cut
        # there and repeated pieces looked up.
        lone = not (text[:1].isspace() or text[-1:].isspace() or self.wide_gap.search(text))
        first, *others = text.split(" ") if lone else self.lone_space.split(text)
        return b"".join(map(self.piece_ids.__getitem__, [first, *[" " + piece for piece in others]]))

    def encode(self, text: str) -> bytes:
        if self.cut_special is None or not text:
            return self.encode_ordinary(text)
        out, at = [], 0
        for found in self.cut_special.finditer(text):
            out += [self.encode_ordinary(text[at:found.start()]), np.int32(self.special[found[0]]).tobytes()]
            at = found.end()
        return b"".join([*out, self.encode_ordinary(text[at:])])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become U+FFFD."""
        start, length = self.token_start[ids], self.token_start[ids + 1] - self.token_start[ids]
        shift = np.repeat(start - np.cumsum(length) + length, length)
        return self.token_bytes[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


def read_definition(path: str) -> str:
    """The tokenizer file as text. It is small and read once, where the job starts."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_loaded: dict[str, ByteBPE] = {}


def _tokenizer(definition: str) -> ByteBPE:
    """One tokenizer per worker process, kept between tasks."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = ByteBPE(definition)
    return _loaded[definition]


def _packed_ids(texts: pa.Array, encode: Callable[[str], bytes]) -> pa.Array:
    packed = [encode(text or "") for text in texts.to_pylist()]
    ends = np.cumsum([0, *[len(ids) // 4 for ids in packed]], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _texts_of(rows: pa.Array, tokenizer: ByteBPE) -> pa.Array:
    rows = rows.fill_null([]) if rows.null_count else rows
    flat, lengths = rows.flatten().to_numpy(zero_copy_only=False), rows.value_lengths().to_numpy()
    parts = np.split(flat, np.cumsum(lengths)[:-1])[:len(rows)]
    return pa.array([tokenizer.decode(part) for part in parts], pa.string())


def encoded(text: Column, definition: str, special: bool = True) -> Column:
    """The token ids of a text column, as an array; null and empty texts have none.

    Special tokens written out in a text become their ids; none are added. Without
    ``special`` they are ordinary text, so that no text can contain a special id.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        return _packed_ids(texts, tokenizer.encode if special else tokenizer.encode_ordinary)

    return encode(text)


def decoded(ids: Column, definition: str) -> Column:
    """The text of an array of token ids, special tokens included; null ids give an empty text."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _texts_of(rows, _tokenizer(definition))

    return decode(ids)


def round_trip(text: Column, definition: str) -> Column:
    """``ids`` and ``text`` in one struct: the token ids of a text, and the text they decode to.

    Spark would encode each text twice if ``decoded`` were applied to ``encoded``.
    """
    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def convert(texts: pa.Array) -> pa.Array:
        ids = _packed_ids(texts, _tokenizer(definition).encode)
        return pa.StructArray.from_arrays([ids, _texts_of(ids, _tokenizer(definition))], ["ids", "text"])

    return convert(text)


def token_digests(documents: DataFrame, definition: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its token count and digests of its ids and of their decoding.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` (of the text decoded from the ids). A null text counts as
    empty. Repeated rows and null ids are kept as they are, other columns ignored.
    """
    tokens = documents.select(F.col(id_col).alias("doc_id"), round_trip(F.col(text_col), definition).alias("coded"))
    return tokens.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"))
