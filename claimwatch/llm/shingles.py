"""Sets of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5
# Text whose shingles are held in memory at once; a longer text is handled alone.
SLICE_BYTES = 4_000_000


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``size`` bytes each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + size, "right")), start + 1)
        yield texts.slice(start, stop - start)
        start = stop


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word, with A-Z in lower case, cut at ASCII white space."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    rows = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy(zero_copy_only=False))
    coded = words.flatten().dictionary_encode()
    known = coded.dictionary.to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))
    codes = coded.indices.to_numpy()
    filled = np.fromiter(map(bool, known), bool, len(known))[codes]
    return rows[filled], hashes[codes[filled]]


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: rows in order, and 64-bit hashes in order within a row.

    A text of fewer words than ``width`` has one shingle, all its words; one without words
    has none.
    """
    rows, words = _words(texts)
    ends = np.searchsorted(rows, rows, "right")
    at = np.arange(len(rows))
    starts = at[(at + width <= ends) | (at == np.searchsorted(rows, rows, "left"))]
    hashes = np.zeros(len(starts), np.uint64)
    for place in range(width):
        word = starts + place
        inside = word < ends[starts]
        salted = mixed(words[np.minimum(word, len(words) - 1)] + np.uint64(place + 1))
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, salted, np.uint64(0))
    rows, hashes = rows[starts], mixed(hashes)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[fresh], hashes[fresh]
