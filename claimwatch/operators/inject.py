"""Labelled anomaly injection and detector recall.

Injection plants known positives in an existing table, reproducibly: a row is picked
by a portable hash of its id, never by ``rand()``, so the choice does not depend on
partitioning and any engine can recompute it. Recall jobs then run a detector over
the planted table and count what it finds, all as distributed aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.hashing import is_marked
from claimwatch.functions.joins import bounded_broadcast
from claimwatch.operators.claims import claim_threshold, is_above
from claimwatch.operators.duplicates import duplicate_prescriptions
from claimwatch.operators.messages import merge_copies, parsed, with_alias
from claimwatch.schemas import AMOUNT
from claimwatch.session import materialize

COPY_ID_OFFSET = 1_000_000_000


def mark_sample(df: DataFrame, key: str = "id", one_in: int = 512, seed: str = "42") -> DataFrame:
    """Add ``injected``: true for about one row in ``one_in`` by ``h(seed, key)``."""
    return df.withColumn("injected", is_marked(F.col(key), one_in, seed))


def inject_expensive_claims(claims: DataFrame, factor: int = 32, one_in: int = 512,
                            seed: str = "42") -> DataFrame:
    """Multiply the amounts of marked claims by ``factor``, exactly; keep the row count."""
    marked = mark_sample(claims, "id", one_in, seed)
    inflated = (F.col("amount") * F.lit(factor)).cast(AMOUNT)
    return marked.withColumn("amount", F.when(F.col("injected"), inflated)
                             .otherwise(F.col("amount")))


def inject_alias_duplicates(messages: DataFrame, synonyms: DataFrame, one_in: int = 512,
                            seed: str = "42") -> DataFrame:
    """Every message once, plus an aliased copy of each marked message.

    The copy gets ``msg_id + 1,000,000,000``, ``event_ts + 1 second`` and the drug in
    its first RXE renamed to another name of the group. Messages without an
    alternative name get no copy.
    """
    once = merge_copies(messages.select("msg_id", "event_ts", "value"))
    marked = once.where(is_marked(F.col("msg_id"), one_in, seed))
    copies = (with_alias(marked, synonyms, seed).where(F.col("alias").isNotNull())
              .select((F.col("msg_id") + COPY_ID_OFFSET).alias("msg_id"),
                      (F.col("event_ts") + F.expr("INTERVAL 1 SECOND")).alias("event_ts"),
                      "value", F.lit(True).alias("injected")))
    return once.withColumn("injected", F.lit(False)).unionByName(copies)


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def expensive_claim_recall(claims: DataFrame, flat: bool = True, factor: int = 32,
                           one_in: int = 512, seed: str = "42", k: float = 1.0) -> DataFrame:
    """One row: claim_count, injected, flagged, flagged_injected, recall, precision.

    With ``flat`` every amount is first set to 42.00, the feed's price, so exactly
    the injected rows stand out.
    """
    source = claims.withColumn("amount", F.lit(42).cast(AMOUNT)) if flat else claims
    planted = inject_expensive_claims(source, factor, one_in, seed)
    flag = F.coalesce(is_above(claim_threshold(planted, k)), F.lit(False))
    hit = F.col("injected") & F.col("amount").isNotNull()
    counts = planted.agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.count(F.when(hit, 1)).alias("injected"),
        F.count(F.when(flag, 1)).alias("flagged"),
        F.count(F.when(flag & hit, 1)).alias("flagged_injected"))
    return counts.select("*", _ratio("flagged_injected", "injected").alias("recall"),
                         _ratio("flagged_injected", "flagged").alias("precision"))


def alias_duplicate_recall(messages: DataFrame, synonyms: DataFrame, within="1 hour",
                           one_in: int = 512, seed: str = "42") -> DataFrame:
    """One row: planted, found, recall and pairs, for the batch duplicate detector.

    The parsed messages are read several times, so they are computed once into the
    shared checkpoint folder, without the raw text.
    """
    planted_messages = inject_alias_duplicates(messages, synonyms, one_in, seed)
    rx = materialize(merge_copies(parsed(planted_messages).select(
        "msg_id", "event_ts", "patient_id", "drug", "error", "injected")))
    pairs = duplicate_prescriptions(rx, synonyms, within)
    return planted_copy_recall(rx, rx, pairs)


def planted_copy_recall(planted_messages: DataFrame, rx: DataFrame, pairs: DataFrame,
                        first_col: str = "first_msg_id",
                        second_col: str = "second_msg_id") -> DataFrame:
    """Count planted copies whose original parses cleanly, and those paired with it."""
    originals = (rx.where(F.col("error").isNull() & F.col("event_ts").isNotNull())
                 .select(F.col("msg_id").alias("_orig")))
    # About one message in 512 is planted, so the copies are broadcast (after a size
    # check) and the parsed messages are matched where they are read.
    planted = (planted_messages.where(F.col("injected"))
               .select(F.col("msg_id").alias("_copy"),
                       (F.col("msg_id") - COPY_ID_OFFSET).alias("_orig")))
    copies = originals.join(bounded_broadcast(planted), "_orig").select("_orig", "_copy")
    matched = pairs.select(F.col(first_col).alias("_orig"), F.col(second_col).alias("_copy"))
    found = copies.join(matched.distinct(), ["_orig", "_copy"], "left_semi")
    totals = copies.agg(F.count(F.lit(1)).alias("planted")).select(
        "planted", found.agg(F.count(F.lit(1))).scalar().alias("found"),
        pairs.agg(F.count(F.lit(1))).scalar().alias("pairs"))
    return totals.select("planted", "found", _ratio("found", "planted").alias("recall"),
                         "pairs")
