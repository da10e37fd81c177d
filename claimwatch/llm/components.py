"""Connected components of a graph of links, by repeated stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``): the smallest id it reaches.

    Each round points every node's larger neighbours at its smallest one, then the smaller
    ones too, until every component is one star. The number of rounds grows with the
    logarithm of the graph's size, and no task sees more of a node than one row for each
    of its links.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, seen, turn = work.save(pairs, "stars-0"), None, 0
    while (state := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != seen:
        seen, turn = state, turn + 1
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("a"), F.col("low").alias("b")))).alias("pair")).select("pair.*")
        pairs = work.save(small.where("a != b").distinct(), f"stars-{turn}")
        work.remove(f"stars-{turn - 1}")
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
