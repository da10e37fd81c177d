import hashlib
import re
from collections import defaultdict

import pytest

from claimwatch.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items):
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for start in range(max(len(own) - 9, 1) if own else 0):
            windows[tuple(own[start:start + 10])].add(item)
    rows = []
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for start in range(len(own) - len(window) + 1):
                if tuple(own[start:start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    found |= names
        named = ",".join(sorted(str(n) for n in found if n is not None))
        rows.append((i, len(own), len(hit), len(named.split(",")) if named else 0,
                     hashlib.sha256(named.encode()).hexdigest(), bool(hit)))
    return rows


@pytest.fixture()
def cases(made_up_text):
    passage = made_up_text(1, 24)
    items = [(10, passage), (9, passage.upper()), (2, "Two words"), (3, "é"), (4, "..."), (5, None),
             (None, "no name here"), (2, "Two words")]
    texts = [made_up_text(2, 400) + ". " + passage + " " + made_up_text(3, 50), passage[8:], "two, WORDS two words!",
             "É é x", None, "", "has no name here", made_up_text(4, 900), " ".join(passage.split()[:9]), passage + passage]
    return texts, items


def test_equals_brute_force(spark, documents, cases, monkeypatch):
    texts, items = cases
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontaminate.BLOCK_WINDOWS, 1):
        monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
        found = decontaminate.contamination(documents(texts), benchmark).orderBy("doc_id").collect()
        assert [tuple(row) for row in found] == expected(texts, items)


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert not decontaminate.contamination(documents(["a b", None]), nothing).where("contaminated").count()
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontaminate.contamination(documents([]), some).count() == 0
