import random

import pytest
from pyspark.sql import functions as F

from claimwatch.llm import quality


def prose(seed, words=200):
    chance = random.Random(seed)
    return " ".join(chance.choice(["the", "river", "house", "walks", "under", "old", "bridge", "and", "sings"])
                    for _ in range(words)) + "."


def labelled(docs, trusted):
    return docs.select("doc_id", "text", F.expr(trusted).alias("trusted"))


def test_probabilities_of_each_history_sum_to_one(documents):
    # The last text, made up for the test, has every n-gram of its three characters.
    chance = random.Random(1)
    texts = ["abba ab a b", "bab aab", None, "", "".join(chance.choice("ab ") for _ in range(8_000))]
    model = quality.train(labelled(documents(texts), "doc_id < 4"))
    sums = model.groupBy(*quality._history()).agg(F.sum("p").alias("sum"), F.min("p").alias("least")).collect()
    assert len(sums) == 3 ** (quality.ORDER - 1)
    assert all(row.sum == pytest.approx(1) and row.least > 0 for row in sums)


def test_joined_and_common_grams_give_the_same_perplexity(documents):
    texts = labelled(documents([prose(1), prose(2), "Ein Ä 12!", None, "", "\U0001f600 a\0"]), "doc_id = 0")
    model = quality.train(texts)
    found = [[row.perplexity for row in quality.perplexities(texts, model, common).orderBy("doc_id").collect()]
             for common in (5, 1_000_000)]
    assert found[0][3:5] == [None, None] and found[0][:3] + found[0][5:] == pytest.approx(found[1][:3] + found[1][5:])
    assert found[0][0] < found[0][2]


def test_characters_outside_ascii_are_told_apart(documents):
    # Made-up words in Cyrillic letters, and the same with every letter moved on by twelve.
    texts = ["".join(c if c in " ." else chr(ord(c) + 0x3D0) for c in prose(seed)) for seed in range(20)]
    moved = "".join(c if c in " ." else chr(ord(c) + 12) for c in texts[0])
    docs = documents(texts + [moved])
    rows = quality.quality_scores(docs, docs.where("doc_id < 20").select("doc_id")).where("not kept").collect()
    assert 20 in [row.doc_id for row in rows] and len(rows) == 1


def test_noise_is_rejected_and_prose_kept(spark, documents):
    texts = [prose(seed) for seed in range(30)] + ["#$ QX!! ZZK%% JJ&& VV** " * 20, None, "", prose(99, 60_000)]
    docs = documents(texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    trusted = docs.where("doc_id < 20").select("doc_id")
    rows = quality.quality_scores(docs, trusted).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows if not row.kept] == [30, 31, 32]


def test_text_far_more_predictable_than_trusted_text_is_rejected(documents):
    # Made-up text: random letters, and one letter over and over, which a single trusted document has too.
    chance = random.Random(1)
    docs = documents(["".join(chance.choice("abcdefgh ") for _ in range(500)) for _ in range(40)] + ["z" * 2_000] * 2)
    rows = quality.quality_scores(docs, docs.where("doc_id <= 40").select("doc_id")).where("not kept").collect()
    assert sorted(row.doc_id for row in rows) == [40, 41]


def test_empty_tables(documents):
    nothing = documents([]).select("doc_id")
    assert quality.quality_scores(documents([]), nothing).count() == 0
    assert quality.quality_scores(documents(["any text", None]), nothing).where("kept").count() == 1
