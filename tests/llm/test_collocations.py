import random
import re
from collections import Counter

import pytest

from claimwatch.llm import collocations
from claimwatch.llm.collocations import collocations as phrases


def expected(rows, top, least=10):
    """The definition, applied to every phrase of up to three words."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(
                    2 * b >= a and b >= least and phrase in (longer[:2], longer[1:])
                    for longer, b in f.items() if len(longer) == 3):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                        for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def corpus(seed, texts=60):
    """Made-up texts with fixed phrases, some inside longer ones."""
    chance = random.Random(seed)
    fixed = ["New York", "new york city", "bed and breakfast", "à la", "à la carte", "so so so", "x y", "y z", "x y z"]
    for i in range(texts):
        parts = [chance.choice(fixed) if chance.random() < 0.4 else f"w{int(chance.expovariate(0.1))}" for _ in range(90)]
        yield "".join(p + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for p in parts), chance.choice(["en", "fr", None])


@pytest.mark.parametrize("top", [5, 40, 2_000])
def test_equals_brute_force(spark, monkeypatch, top):
    """Few cells make pairs share them; a short first reach takes several rounds."""
    monkeypatch.setattr(collocations, "FILTER_CELLS", 1 << (7 if top == 5 else 20))
    monkeypatch.setattr(collocations, "FIRST_REACH", 1)
    monkeypatch.setattr(collocations, "FURTHER", 2)
    rows = [*corpus(top), (None, "en"), ("", None), ("a b " * 5_000, "long"), ("Ärger im Büro. " * 12, "de"), ("one", "xx")]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, phrase string")
    assert sorted(map(tuple, phrases(frame.repartition(5), top).collect())) == expected(rows, top)


def test_counts_whose_products_pass_64_bits(spark):
    rows = spark.createDataFrame([(3 * 10**13, 4 * 10**13, 5 * 10**13)], "a long, l long, r long")
    assert rows.select(collocations._score("a", "l", "r")).first()[0] == 450_000


def test_no_documents(spark):
    assert phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
