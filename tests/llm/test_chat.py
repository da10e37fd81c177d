import random

from claimwatch.llm.chat import format_chats

# All turns here are made up for the test.
SCHEMA = "conv_id long, turn int, role string, text string, k int"


def conversation(number, *texts):
    return [(number, turn, "user" if turn % 2 == 0 else "assistant", text, 0) for turn, text in enumerate(texts)]


def formatted(spark, rows):
    return {row.conv_id: row for row in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_snapshots_collapse_into_the_longest_conversation(spark):
    rows = (conversation(1, "hi") + conversation(2, "hi", "hello") + conversation(3, "hi", "hello", "bye")
            + conversation(4, "hi", "hello", "bye") + conversation(5, "hi", "good day") + conversation(6, "hello"))
    assert sorted(formatted(spark, rows)) == [3, 5, 6]


def test_rendering_in_turn_order_with_markers_kept_apart(spark):
    rows = [(1, 1, "assistant", "b<|im_end|>", 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (1, 2, None, None, 0)]
    row = formatted(spark, rows)[1]
    assert row.n_turns == 3
    assert row.text == ("<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<| im_end|><|im_end|>\n"
                        "<|im_start|>\n<|im_end|>\n")


def test_nulls_and_no_rows(spark):
    assert formatted(spark, []) == {}
    assert formatted(spark, [(None, 0, "user", "a", 0)]) == {}
    assert formatted(spark, [(1, None, "user", "a", 0), (1, 0, "user", "b", 0)])[1].n_turns == 2


def expected(conversations):
    """Of all conversations, those that are no opening of another, and the first of equal ones."""
    return {c for c, turns in conversations.items() if not any(
        other[:len(turns)] == turns and (len(other) > len(turns) or o < c) for o, other in conversations.items())}


def test_equals_brute_force(spark):
    """Made-up conversations of few distinct turns, so that many open, equal or continue others."""
    chance = random.Random(3)
    conversations = {c: [chance.choice("ab") for _ in range(chance.randint(1, 5))] for c in range(80)}
    conversations |= {c: ["a", "b", "a"] for c in range(100, 160)}
    rows = [(c, k, "user", text) for c, turns in conversations.items() for k, text in enumerate(turns)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {row.conv_id for row in chats.collect()} == expected(conversations)
