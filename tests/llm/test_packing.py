import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimwatch.llm import packing
from claimwatch.llm.byte_bpe import read_definition


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def check_sequences(rows, capacity):
    """Every sequence is filled from offset 0 without gaps, and none is too long."""
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_hold_the_library_ids_of_whole_texts(path, library, documents, made_up_text):
    texts = ["It'S O'VE ''s 'tis don'T 12ab3 <|EndOfText|> a<|endoftext|>b ~~~'re", "One, two; it's 3rd", None, "", " \n\t", "<|endoftext|>x <|startoftext|>", "é é Σας 漢字　😀 a\u0085b",
             "x" * 5_000, made_up_text(1, 3_000), "One, two; it's 3rd", "a\x00b \x1c c"]
    rows = packing.packed_documents(documents(texts), read_definition(path), capacity=100).collect()
    for number, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected = [(at // 100, at, len(ids[at:at + 100]), zlib.crc32(np.array(ids[at:at + 100], "<u4").tobytes()))
                    for at in range(0, len(ids), 100)]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == number) == expected
    check_sequences(rows, 100)


def test_memo_starts_afresh_when_full(path, library, monkeypatch, documents):
    monkeypatch.setattr(packing, "REMEMBERED", 3)
    tokenizer = packing.WordTokenizer(read_definition(path))
    for text in ("a b c d e f g", "a b x", "g f e"):
        assert tokenizer._number(text.split()).max() < len(tokenizer.begins) - 1


@pytest.mark.parametrize("open_sequences, most_wasted", [(packing.OPEN_SEQUENCES, 0.01), (8, 0.35)])
def test_few_sequences_are_needed(spark, open_sequences, most_wasted):
    chance = random.Random(4)
    lengths = [min(int(chance.expovariate(1 / 300)) + 1, 1000) for _ in range(3_000)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.best_fit(pieces, 1000, open_sequences, group_pieces=1_500).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert check_sequences(rows, 1000) <= sum(lengths) / 1000 * (1 + most_wasted) + 2


def test_each_piece_goes_where_it_fits_best():
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 3, 4, 9, 8, 2)] == [
        (0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (3, 8)]
    # A third open sequence closes the fullest one, which has room for 1.
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 9, 7, 1)] == [(0, 0), (1, 0), (2, 0), (2, 7)]


def test_no_documents_and_odd_ids(spark, path, documents):
    definition = read_definition(path)
    assert packing.packed_documents(documents([]), definition).count() == 0
    rows = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    packed = packing.packed_documents(rows, definition).collect()
    assert len(packed) == 3 and check_sequences(packed, 2048) == 1
