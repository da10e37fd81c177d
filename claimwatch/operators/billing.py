"""Claims matched one to one with the pharmacy orders that they bill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.operators.duplicates import window_seconds
from claimwatch.schemas import AMOUNT
from claimwatch.session import materialize

_GROUP = ["patient_id", "amount"]


def match_claims(claims: DataFrame, orders: DataFrame, slice_width: str = "1 day") -> DataFrame:
    """Every claim with the order it bills, and every order that no claim bills.

    A claim bills one order of the same patient and amount that was made no later, and an
    order is billed once. In the order of ``created_at`` and ``id``, nulls last, each claim
    takes the earliest order that is free. Columns: ``claim_id, created_at, order_id,
    ordered_at, patient_id, amount, status`` (``matched``, ``no_order`` or ``unbilled``).

    Every row of ``claims`` counts; rows of one ``order_id`` are one order. Order amounts are
    rounded to cents, and null if that is impossible. A claim without a time is later than
    any order; a null patient or amount matches nothing.

    Since claims take orders first come, first served, only the balance matters: orders so
    far less claims so far. A claim finds no order when the balance falls below its lowest
    point before, and otherwise the n-th claim with an order bills the n-th order. So no claim
    is compared with orders it might bill. Balances are summed in time slices whose totals
    are then carried forward, which spreads a patient with very many rows over many tasks.
    """
    last = F.lit(2**63 - 1)
    once = orders.select("order_id", "ordered_at", "patient_id", F.col("amount").try_cast(AMOUNT).alias("amount")).distinct()
    billed = claims.select(
        F.col("id").alias("claim_id"), "created_at", F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("timestamp").alias("ordered_at"), *_GROUP, F.lit(1).alias("claim"),
        F.coalesce(F.unix_micros("created_at"), last).alias("at"))
    ordered = once.select(
        F.lit(None).cast("long").alias("claim_id"), F.lit(None).cast("timestamp").alias("created_at"), "order_id",
        "ordered_at", *_GROUP, F.lit(0).alias("claim"), F.unix_micros("ordered_at").alias("at"))
    events = billed.unionByName(ordered)
    complete = F.col("patient_id").isNotNull() & F.col("amount").isNotNull() & F.col("at").isNotNull()

    width = round(window_seconds(slice_width) * 1_000_000)
    in_slice = Window.partitionBy(*_GROUP, "slice").orderBy("at", "claim", "order_id", F.asc_nulls_last("claim_id"))
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    events_in_slices = materialize(
        events.where(complete).withColumn("slice", F.floor(F.col("at") / width))
        .withColumns({"claims": F.sum("claim").over(so_far), "orders": F.sum(1 - F.col("claim")).over(so_far)})
        .withColumn("balance", F.col("orders") - F.col("claims"))
        .withColumn("lowest", F.min("balance").over(earlier)))

    slices = events_in_slices.groupBy(*_GROUP, "slice").agg(
        F.max("claims").alias("claims"), F.max("orders").alias("orders"), F.min("balance").alias("lowest"))
    before = Window.partitionBy(*_GROUP).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("claims", "orders")})
    carried = carried.withColumn("reached", F.col("orders_before") - F.col("claims_before") + F.col("lowest")).select(
        *_GROUP, "slice", "claims_before", "orders_before", F.min("reached").over(before).alias("lowest_before"))

    joined = events_in_slices.join(carried, [*_GROUP, "slice"])
    start = F.col("orders_before") - F.col("claims_before")
    # As many claims had no order as the balance fell below nothing.
    lowest = F.least(F.lit(0), "lowest_before", start + F.col("lowest"))
    place = F.when(F.col("claim") == 0, F.col("orders_before") + F.col("orders")).when(
        start + F.col("balance") >= lowest, F.col("claims_before") + F.col("claims") + lowest)
    placed = joined.withColumn("place", place)

    keys = [*_GROUP, "place"]
    left = placed.where("claim = 1").select("claim_id", "created_at", *keys).unionByName(
        events.where(~complete & (F.col("claim") == 1)).select("claim_id", "created_at", *_GROUP), allowMissingColumns=True)
    right = placed.where("claim = 0").select("order_id", "ordered_at", *keys).unionByName(
        events.where(~complete & (F.col("claim") == 0)).select("order_id", "ordered_at", *_GROUP), allowMissingColumns=True)
    both = left.withColumn("billed", F.lit(True)).join(right.withColumn("made", F.lit(True)), keys, "full_outer")
    status = F.when(F.col("made").isNull(), "no_order").when(F.col("billed").isNull(), "unbilled").otherwise("matched")
    return both.select("claim_id", "created_at", "order_id", "ordered_at", *_GROUP, status.alias("status"))
