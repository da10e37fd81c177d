import hashlib
import random

import numpy as np
import pytest

from claimwatch.llm import substring_dedup
from claimwatch.llm.substring_dedup import repeated_strings, suffix_ranks


def expected(texts):
    seen, rows = set(), []
    for i, text in enumerate(texts):
        content = (text or "").encode()
        cut = np.zeros(len(content) + 1, bool)
        for start in range(len(content) - 99):
            string = content[start:start + 100]
            if string in seen:
                cut[start:start + 100] = True
            seen.add(string)
        left = bytes(b for b, gone in zip(content, cut, strict=False) if not gone)
        spans = int((np.diff(cut.astype(int)) == 1).sum() + cut[0])
        rows.append((i, len(content), int(cut.sum()), spans, hashlib.sha256(left).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_runs", [substring_dedup.SHARD_RUNS, 2])
def test_equals_brute_force(documents, made_up_text, monkeypatch, shard_runs):
    monkeypatch.setattr(substring_dedup, "SHARD_RUNS", shard_runs)
    chance = random.Random(1)
    passage, line = made_up_text(1, 60), made_up_text(2, 17)[:90]
    texts = [made_up_text(10 + i, 150) for i in range(12)]
    texts += [t[:chance.randrange(300)] + chance.choice([passage, line]) + t[300:] for t in texts for _ in range(3)]
    texts += [None, "", passage[:100], passage[1:100], "é" * 400, "ab" * 3_000, passage + passage, texts[3],
              texts[3].replace("w", "W", 9), made_up_text(99, 40_000)]
    found = repeated_strings(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == expected(texts)


def test_no_documents_and_null_ids(spark, documents):
    assert repeated_strings(documents([])).count() == 0
    rows = spark.createDataFrame([(None, "a" * 150), (1, "b" * 99)], "doc_id long, text string")
    assert {row.n_removed for row in repeated_strings(rows).collect()} == {0}


def test_one_copy_stays_when_a_document_occurs_twice(spark, made_up_text):
    passage = made_up_text(50, 60)
    texts = {i: made_up_text(i, 40) + " " + passage + " " + made_up_text(90 + i, 40) for i in (1, 2)}
    rows = spark.createDataFrame([(1, texts[1]), (2, texts[2]), (1, texts[1])], "doc_id long, text string")
    found = {(row.doc_id, row.n_removed) for row in repeated_strings(rows).collect()}
    assert found == {(i, row[2]) for i, row in zip((1, 2), expected(texts.values()), strict=True)}
    assert (1, 0) in found


def test_equal_ranks_mean_equal_bytes():
    text = np.frombuffer(b"abracadabra" * 30 + b"abracadabrz" * 20, np.uint8)
    ranks = suffix_ranks(text, np.arange(len(text), 0, -1), depth=20)
    strings = [text[i:i + 20].tobytes() for i in range(len(text) - 19)]
    by_rank = {}
    for string, rank in zip(strings, ranks, strict=False):
        assert by_rank.setdefault(rank, string) == string
    assert len(by_rank) == len(set(strings))
