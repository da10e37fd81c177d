"""Chat formatting of logged conversations, without their earlier snapshots.

A chat service that logs the whole conversation after every turn stores the same opening
many times. A conversation whose turns are a prefix of a longer one, or equal to an
earlier one, is dropped; the rest are rendered for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _numbered_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their place ``k`` (from 1) and the hash of the first k turns.

    The hash is the xor of hashes that each include the turn's place: two of 64 bits, so
    that equal hashes mean equal turns even among very many conversations.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").distinct()
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    return (turns.withColumn("k", F.row_number().over(ordered))
            .withColumn("h1", F.bit_xor(F.xxhash64("k", *said)).over(so_far))
            .withColumn("h2", F.bit_xor(F.xxhash64(*said, F.lit("second"), "k")).over(so_far)))


def _escaped(text: Column) -> Column:
    """Turn markers inside a text are broken up, so that no text can open or close a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as training text: ``conv_id, n_turns, text``.

    Takes ``conv_id, turn, role, text``; other columns are ignored. Turns follow ``turn``
    (null first), ties the role and then the text; repeated rows count once. Of equal
    conversations the one with the smallest id stays. A null role or text counts as
    empty, and rows with a null ``conv_id`` are left out, since nothing says which
    conversation they belong to. No rows give no conversations.
    """
    turns = _numbered_turns(conversations.where(F.col("conv_id").isNotNull()))
    last = Window.partitionBy("conv_id")
    turns = turns.withColumn("n", F.count("*").over(last))
    # Equal conversations merge before they are shuffled.
    whole = turns.where("k = n").groupBy("k", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    continued = turns.where("k < n").select("k", "h1", "h2").distinct()
    maximal = whole.join(continued, ["k", "h1", "h2"], "left_anti").select("conv_id")
    rendered = F.concat(F.lit(TURN_START), _escaped(F.col("role")), F.lit("\n"),
                        _escaped(F.col("text")), F.lit(TURN_END + "\n"))
    return (turns.join(maximal, "conv_id", "left_semi")
            .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("k", rendered.alias("said")))).alias("said"))
            .select("conv_id", F.size("said").alias("n_turns"), F.array_join("said.said", "").alias("text")))
