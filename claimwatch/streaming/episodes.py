"""Treatment episodes kept current from a stream of orders.

Episodes of separate sets of orders can be merged later, so a micro-batch never rewrites what
earlier ones stored. It adds one summary, which covers its own orders and those of the batches
just before it: batch ``n - 1`` covers as many batches as the lowest set bit of ``n`` says.
The episodes after any batch are then merged from at most one summary for each bit of its
number, and writing a summary reads no more than that either.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimwatch.operators.treatment import merge_episodes, order_spells
from claimwatch.session import materialize
from claimwatch.streaming.jobs import DEFAULT_TRIGGER, start_stream
from claimwatch.streaming.sinks import batch_folder, key_block, last_batch, unseen, write_batch, write_blocks

EPISODES = ("patient_id long, drug_group string, first_at timestamp, last_at timestamp, order_count long, "
            "drugs array<string>")


def summaries(done: int, start: int = 0) -> list[int]:
    """The batches whose summaries together cover batches ``start`` to ``done - 1``."""
    found = []
    while done > start:
        found.append(done - 1)
        done &= done - 1
    return found


def _stored(spark: SparkSession, path: str, batches: list[int]) -> list[DataFrame]:
    return [spark.read.schema(EPISODES).parquet(batch_folder(path, batch)) for batch in batches]


def episode_sink(synonyms: DataFrame, path: str, pause="30 days") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` writer that adds a batch of orders to the episodes under ``path``.

    An order that comes again, in the same batch or a later one, counts once. A retried batch
    writes nothing twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        orders = batch.select("order_id", "patient_id", "drug", "ordered_at").distinct()
        fresh = materialize(unseen(orders, ["order_id"], "order_id", f"{path}/orders", batch_id))
        covered_from = batch_id & (batch_id + 1)
        parts = [order_spells(fresh, synonyms),
                 *_stored(batch.sparkSession, f"{path}/episodes", summaries(batch_id, covered_from))]
        write_batch(merge_episodes(reduce(DataFrame.unionByName, parts), pause), batch_id, f"{path}/episodes")
        write_blocks(fresh.select("order_id"), key_block(F.col("order_id")), batch_id, f"{path}/orders")
    return write


def current_episodes(spark: SparkSession, path: str, pause="30 days") -> DataFrame:
    """The episodes of all orders received so far under ``path``, those still open included."""
    last = last_batch(spark, f"{path}/episodes", sys.maxsize)
    done = int(last.rpartition("=")[2]) + 1 if last else 0
    parts = _stored(spark, f"{path}/episodes", summaries(done))
    return merge_episodes(reduce(DataFrame.unionByName, parts, spark.createDataFrame([], EPISODES)), pause)


def order_episodes_stream(orders: DataFrame, synonyms: DataFrame, checkpoint: str, path: str, pause="30 days",
                          trigger: str = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Keep the episodes under ``path`` current while orders arrive."""
    return start_stream(orders, checkpoint, trigger=trigger, available_now=available_now,
                        for_each_batch=episode_sink(synonyms, path, pause))
