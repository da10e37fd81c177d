"""Claim matching, topic audit, concurrency and price jobs against their definitions."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from claimwatch.operators.billing import match_claims
from claimwatch.operators.claims import report_changes, suspicious_claims_as_of
from claimwatch.operators.inject import expensive_claim_recall
from claimwatch.operators.offsets import offset_ranges
from claimwatch.operators.treatment import concurrent_prescriptions, price_outliers

START = dt.datetime(2026, 1, 1)
CLAIMS = "id long, patient_id long, amount decimal(18,2), created_at timestamp"
ORDERS = "order_id long, ordered_at timestamp, patient_id long, drug string, amount float"
SYNONYMS = [("Alpha", "a"), ("Alfa", "a"), ("Beta", "b"), ("Both", "a"), ("Both", "b")]


def hours(n):
    return START + dt.timedelta(hours=n)


def expected_matches(claims, orders):
    """Each claim in turn looks through all orders."""
    free = sorted({o[:3] + (o[4],) for o in orders if o[2] is not None and o[4] is not None}, key=lambda o: (o[1], o[0]))
    unbilled = {o[0] for o in orders}
    rows = []
    late = dt.datetime.max
    for claim, patient, amount, created in sorted(claims, key=lambda c: (c[3] or late, c[0] is None, c[0] or 0)):
        found = next((o for o in free if patient is not None and amount is not None and o[2] == patient
                      and Decimal(str(o[3])) == amount and o[1] <= (created or late)), None)
        if found:
            free.remove(found)
            unbilled.remove(found[0])
        rows.append((claim, found and found[0], "matched" if found else "no_order"))
    return Counter(rows + [(None, o, "unbilled") for o in unbilled])


@pytest.mark.parametrize("width", ["1 hour", "1 day", "9999 day"])
def test_claims_take_orders_first_come_first_served(spark, width):
    """One patient and amount has most rows, spread over many slices."""
    chance = random.Random(6)

    def key():
        return chance.choice([7, 7, 7, 7, 8, None]), chance.choice([5, 5, 5, 5, 6, None])

    claims, orders = [], []
    for n in range(400):
        patient, amount = key()
        claims.append((chance.choice([n, None]) if n % 9 == 0 else n, patient, amount and Decimal(amount),
                       None if n % 40 == 0 else hours(chance.randrange(150))))
        patient, amount = key()
        orders.append((n, hours(chance.randrange(150)), patient, "x", amount and float(amount)))
    claims += claims[:30]
    orders += orders[:30]
    found = match_claims(spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(orders, ORDERS), width).collect()
    assert Counter((r.claim_id, r.order_id, r.status) for r in found) == expected_matches(claims, orders)


def test_order_amounts_that_are_no_money_bill_nothing(spark):
    orders = [(n, START, 1, "x", a) for n, a in enumerate([float("nan"), float("inf"), 1e30, 2.004])]
    claims = [(1, 1, Decimal("2.00"), START)]
    found = match_claims(spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(orders, ORDERS)).collect()
    assert {(r.order_id, r.status) for r in found} == {(0, "unbilled"), (1, "unbilled"), (2, "unbilled"), (3, "matched")}


@pytest.mark.parametrize("block", [1, 4, 1 << 16])
def test_offset_ranges_cover_each_partition_once(spark, block):
    chance = random.Random(8)
    offsets = {("t", 0): [3, 4, 4, 9], ("t", 1): [n for n in range(10, 300) if not 40 < n < 90 and chance.random() < 0.8],
               ("u", 0): list(range(50)), ("u", 2): [7]}
    rows = [(t, p, o, hours(o)) for (t, p), held in offsets.items() for o in [*held, held[0]]]
    chance.shuffle(rows)
    found = offset_ranges(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp"), block).collect()
    for (topic, partition), held in offsets.items():
        ranges = sorted((r for r in found if (r.topic, r.partition) == (topic, partition)), key=lambda r: r.first_offset)
        assert [o for r in ranges for o in range(r.first_offset, r.last_offset + 1)] == list(range(min(held), max(held) + 1))
        assert {o for r in ranges if r.arrived for o in range(r.first_offset, r.last_offset + 1)} == set(held)
        assert all(a.arrived != b.arrived for a, b in zip(ranges, ranges[1:]))
        assert all((r.first_ts, r.last_ts) == ((hours(r.first_offset), hours(r.last_offset)) if r.arrived else (None, None))
                   for r in ranges)


def test_most_drugs_at_once(spark):
    chance = random.Random(5)
    names, groups = ["Alpha", "Alfa", "Beta", "Both", "other", "a"], {"Alpha": "=a", "Alfa": "=a", "Beta": "=b"}
    orders = [(n, hours(chance.randrange(4_000)), chance.choice([1, 1, 1, 2, 3]), chance.choice([*names, None]), 1.0)
              for n in range(300)]
    orders += [(900, hours(0), 9, "Alpha", 1.0), (901, hours(24 * 29), 9, "Beta", 1.0), (902, hours(24 * 30), 9, "other", 1.0)]
    found = concurrent_prescriptions(spark.createDataFrame([*orders, orders[0]], ORDERS),
                                     spark.createDataFrame(SYNONYMS, "drug string, drug_group string")).collect()
    for row in found:
        own = [(o[1], groups.get(o[3], o[3])) for o in orders if o[2] == row.patient_id and o[3]]
        at_once = {t: len({d for s, d in own if s <= t < s + dt.timedelta(days=30)}) for t, _ in own}
        most = max(at_once.values())
        assert (row.max_drugs, row.reached_at) == (most, min(t for t, n in at_once.items() if n == most))
    assert len(found) == 4 and [(r.max_drugs, r.reached_at) for r in found if r.patient_id == 9] == [(2, hours(24 * 29))]


@pytest.mark.parametrize("prices, reported", [([5, 5, 51], [51]), ([5, 5, 50], []), ([1, 2, 16, 99], [99]), ([0, 0, 9], []),
                                              ([5, 5, 51, float("nan"), float("inf"), None], [51])])
def test_prices_far_above_the_median(spark, prices, reported):
    orders = [(n, START, 1, ["Alpha", "Alfa"][n % 2], None if p is None else float(p)) for n, p in enumerate(prices)]
    orders += [orders[0], (99, START, 1, "Both", 1000.0), (98, START, 1, None, 1000.0)]
    found = price_outliers(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(SYNONYMS, "drug string, drug_group string"))
    assert [row.amount for row in found.collect()] == reported


def test_report_changes_lead_from_one_report_to_the_other(spark):
    chance = random.Random(1)
    rows = [(n % 50, n % 3, Decimal(chance.choice([1, 2, 3, 40, 90])), hours(n)) for n in range(100)]
    rows += [(None, None, Decimal(5_000), hours(150))] * 2
    claims = spark.createDataFrame(rows, CLAIMS)

    def report(cutoff):
        return Counter((r.id, r.patient_id, r.amt) for r in suspicious_claims_as_of(claims, cutoff).collect())

    changed = Counter()
    for row in report_changes(claims, hours(60), hours(150)).collect():
        assert row.copies > 0
        changed[row.id, row.patient_id, row.amt] = row.copies if row.change == "entered" else -row.copies
    before, after = report(hours(60)), report(hours(150))
    before.update(changed)
    assert +before == after and min(changed.values()) < 0 < max(changed.values())
    assert report_changes(claims, hours(60), hours(60)).count() == 0


def test_recall_flags_what_the_detector_flags(spark):
    """The threshold of these two is 16.51 and a part of a cent, so neither is above it."""
    claims = spark.createDataFrame([(1, 1, Decimal("0.01"), START), (2, 1, Decimal("16.51"), START)], CLAIMS)
    assert expensive_claim_recall(claims, flat=False, one_in=1 << 40).first().flagged == 0
