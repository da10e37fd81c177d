"""The order feed: each pharmacy order as an HL7 message and as a claim.

The message sink gets one record per order with a drug, keyed by the padded patient
id (so one patient's records share a partition, and no key is constant), plus an
aliased copy of about one order in 512 that has an alternative drug name: a planted
duplicate prescription, with no claim. The claim sink gets one claim per order, with
about one in 512 inflated by a factor of 32: a planted expensive claim. Both plants
are chosen by a portable hash of the order id, and labelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.hashing import is_marked
from claimwatch.operators.messages import render_orders, with_alias
from claimwatch.schemas import AMOUNT


def feed_claims(orders: DataFrame, factor: int = 32, one_in: int = 512,
                seed: str = "42") -> DataFrame:
    """One claim per order: id, patient_id, amount (to 2 decimals), injected."""
    once = orders.select("order_id", "patient_id", "amount").distinct()
    injected = is_marked(F.col("order_id"), one_in, seed)
    amount = F.col("amount").cast(AMOUNT)
    return once.select(F.col("order_id").alias("id"), "patient_id",
                       F.when(injected, (amount * F.lit(factor)).cast(AMOUNT))
                       .otherwise(amount).alias("amount"),
                       injected.alias("injected"))


def feed_messages(orders: DataFrame, synonyms: DataFrame, template: str,
                  one_in: int = 512, seed: str = "42") -> DataFrame:
    """Rendered orders, plus aliased copies: msg_id, patient_key, value, injected."""
    rendered = render_orders(orders, template)
    marked = rendered.where(is_marked(F.col("msg_id"), one_in, f"{seed}:dup"))
    copies = (with_alias(marked, synonyms, seed).where(F.col("alias").isNotNull())
              .select("msg_id", "patient_key", "value", F.lit(True).alias("injected")))
    return (rendered.select("msg_id", "patient_key", "value", F.lit(False).alias("injected"))
            .unionByName(copies))
