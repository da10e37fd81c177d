import random

import pytest


@pytest.fixture()
def documents(spark):
    """A table of documents, with columns whose names the operators also use for theirs."""
    def make(texts, lang="en"):
        rows = [(i, text, lang, 7, "x") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int, key string")
    return make


@pytest.fixture()
def made_up_text():
    """Reproducible prose of invented words, made for the tests."""
    def make(seed, words, vocabulary=2000):
        chance = random.Random(seed)
        return " ".join(f"w{chance.randrange(vocabulary)}" for _ in range(words))
    return make
