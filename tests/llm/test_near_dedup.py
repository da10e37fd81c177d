import itertools
import random

import pyarrow as pa

from claimwatch.llm.near_dedup import near_duplicates
from claimwatch.llm.shingles import shingle_sets


def shingles(text):
    words = [w for w in (text or "").translate({c: 32 for c in range(9, 14)} | {c: c + 32 for c in range(65, 91)}).split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(texts, percent=85):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(i, len(sets[i]), g, i == g) for i, g in enumerate(group)]


def edited(text, chance, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[chance.randrange(len(words))] = "edited"
    return " ".join(words)


def test_equals_brute_force(documents, made_up_text):
    chance = random.Random(5)
    originals = [made_up_text(seed, 150) for seed in range(8)]
    texts = [edited(text, chance, edits) for text in originals for edits in (2, 0, 1, 1, 2, 9, 0)]
    texts += [None, "", " \n", "one two", "One\ttwo", "one", "É é", "é é", "a b c d e", "a b c d e f", made_up_text(77, 30_000)]
    found = near_duplicates(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == expected(texts)


def test_no_documents_and_no_links(documents):
    assert near_duplicates(documents([])).count() == 0
    assert near_duplicates(documents([None, "", "a b"])).where("kept").count() == 3


def test_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "a b"), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(rows).collect()} == {
        (4, 4, True), (None, 4, False), (None, None, False)}


def test_shingle_sets_do_not_depend_on_neighbouring_texts(made_up_text):
    texts = ["a b c", None, made_up_text(1, 50), "", "a b c d e f"]
    rows, hashes = shingle_sets(pa.array(texts))
    for i, text in enumerate(texts):
        alone = shingle_sets(pa.array([text], pa.string()))[1]
        assert hashes[rows == i].tolist() == alone.tolist() and len(alone) == len(shingles(text))
