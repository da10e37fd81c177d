import hashlib
import random

import pytest

from claimwatch.llm import prefix_trie
from claimwatch.llm.prefix_trie import prefix_trie as trie

TURNS = "conv_id long, turn int, role string, text string, depth int, path string"


def expected(conversations):
    """Every node from the definition, by comparing each prefix with all conversations."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(o[:-1] == leaf for o in below if o)]
        ends = sorted(c for c in inside if len(conversations[c]) == len(node))
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children),
                     len(leaves), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, conversations, shard):
    rows = [(c, k, role, text, 9, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, trie(spark.createDataFrame(rows, TURNS), ids, shard).collect()), key=str)


@pytest.mark.parametrize("shard, ends", [(1, 2), (7, 1_000), (10_000, 3)])
def test_equals_brute_force(spark, monkeypatch, shard, ends):
    """Conversations are made up: a common opening, many copies, long ones and some without turns."""
    monkeypatch.setattr(prefix_trie, "ENDS_IN_ROW", ends)
    chance = random.Random(2)
    opening = [("user", "hi"), ("assistant", "héllo")]
    conversations = {c: [(chance.choice(["user", ""]), chance.choice(["a", "b", "", "é" * 9]))
                         for _ in range(chance.randrange(6))] for c in range(60)}
    conversations |= {c: opening + conversations[c - 60] for c in range(60, 90)}
    conversations |= {c: [*opening, ("user", "same")] for c in range(5_000, 5_060)}
    conversations |= {7_000: [("user", "x")] * 90, 7_001: [("user", "x")] * 91, 7_002: [("use", "rx")], -3: opening[:1]}
    assert found(spark, conversations, shard) == expected(conversations)


def test_nulls_repeated_rows_and_turn_order(spark):
    rows = [(1, 2, None, "b"), (1, None, "", None), (2, 5, "", "b"), (2, 4, None, ""), (None, 1, "x", "x"),
            (3, 1, "r", "t"), (3, 1, "r", "t")]
    nodes = trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((n.depth, n.conv_id, n.n_convs, n.saved_tokens) for n in nodes) == [
        (0, 1, 3, 1), (1, 1, 2, 1), (1, 3, 1, 0), (2, 1, 2, 1), (2, 3, 1, 0)]


def test_no_conversations(spark):
    assert trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
