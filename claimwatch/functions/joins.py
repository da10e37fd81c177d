"""Join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it; bigger tables stay shuffled.

    Meant for dimension tables such as drug synonyms. ``bound`` is a frame with at
    least as many rows as ``df`` (the raw table a lookup is derived from), counted
    instead when given, which is a plain scan. Above the bound the join falls back
    to Spark's own choice (sort-merge, or a broadcast picked at run time by adaptive
    execution when the side turns out small).
    """
    if df.isStreaming:
        return df
    counted = df if bound is None else bound
    return F.broadcast(df) if counted.count() <= max_rows else df
