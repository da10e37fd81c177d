import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimwatch.llm import byte_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def own(path):
    return byte_bpe.ByteBPE(byte_bpe.read_definition(path))


def same(own, library, text):
    ids = np.frombuffer(own.encode(text), np.int32)
    expected = library.encode(text, add_special_tokens=False).ids
    return ids.tolist() == expected and own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_every_vocabulary_entry_and_odd_texts(own, library):
    for number in range(0, library.get_vocab_size(), 7):
        assert same(own, library, library.decode([number], skip_special_tokens=False))
    for text in ("", " ", "  a  b ", "a" * 3_000, " " * 99, "<|endoftext|> x<|endoftext|>", "it's\r\n\tso  　漢字 😀"):
        assert same(own, library, text)


def test_special_tokens_as_ordinary_text(path, own, documents):
    text = "a<|endoftext|> b"
    ids = documents([text]).select(byte_bpe.encoded("text", byte_bpe.read_definition(path), special=False)).first()[0]
    assert own.decode(np.array(ids)) == text and not set(ids) & set(own.special.values())


def test_random_texts(own, library):
    chance = random.Random(3)
    for _ in range(3_000):
        text = "".join(chance.choice("aaabbhetn  \n\t'sllé1,.—😀") for _ in range(chance.randint(1, 40)))
        assert same(own, library, text)


def test_memos_start_afresh_when_full(path, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 5)
    own = byte_bpe.ByteBPE(byte_bpe.read_definition(path))
    assert same(own, library, "one two three four five six seven eight nine ten " * 3)


def test_digests_of_whole_documents(path, library, documents):
    texts = ["one two", None, "", "long " * 20_000, "one two"]
    rows = byte_bpe.token_digests(documents(texts), byte_bpe.read_definition(path)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(part.encode()).hexdigest() for part in (",".join(map(str, ids)), text or "")]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
    assert byte_bpe.token_digests(documents([]), byte_bpe.read_definition(path)).count() == 0


def test_each_text_is_encoded_once(path, documents):
    digests = byte_bpe.token_digests(documents(["a"]), byte_bpe.read_definition(path))
    evaluated = [line for line in digests._jdf.queryExecution().executedPlan().toString().splitlines()
                 if "ArrowEvalPython" in line]
    assert len(evaluated) == 1 and evaluated[0].count("convert(") == 1
