from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from claimwatch.operators import duplicates as ops
from claimwatch.operators.messages import parse_prescriptions
from claimwatch.operators.synonyms import accepted_synonyms

T0 = datetime(2026, 3, 1, 12, 0, 0)
GROUPS = [("Alpha", "a"), ("Alfa", "a"), ("Alphex", "a"), ("Beta", "b"), ("Betra", "b"),
          ("Gamma", "c"), ("Gammon", "c")]

# (patient, first drug, second drug, gap in seconds, pairs?)
CASES = [("A", "Alpha", "Alfa", 1, True), ("B", "Alfa", "Alfa", 5, False),
         ("C", "Alpha", "Beta", 5, False), ("D", "Gamma", "Gammon", 3600, True),
         ("E", "Gamma", "Gammon", 3601, False), ("F", "Beta", "Betra", 0, True),
         ("G", "Alpha", "ALFA", 1, False)]


def rx_rows():
    rows, n = [], 0
    for patient, first, second, gap, _ in CASES:
        rows.append((n, T0, patient, first, None))
        rows.append((n + 1, T0 + timedelta(seconds=gap), patient, second, None))
        n += 2
    return rows


SCHEMA = "msg_id long, event_ts timestamp, patient_id string, drug string, error string"


def test_small_cases(spark):
    synonyms = spark.createDataFrame(GROUPS, "drug string, drug_group string")
    rx = spark.createDataFrame(rx_rows(), SCHEMA)
    got = {r.patient_id: (r.first_drug, r.second_drug, r.gap_seconds)
           for r in ops.duplicate_prescriptions(rx, synonyms).collect()}
    expected = {p: (f, s, g) for p, f, s, g, pair in CASES if pair}
    assert got == expected


def test_equal_times_pair_once_and_errors_never_pair(spark):
    synonyms = spark.createDataFrame(GROUPS, "drug string, drug_group string")
    rx = spark.createDataFrame([(5, T0, "P", "Alpha", None), (3, T0, "P", "Alfa", None),
                                (4, T0, "P", "Alphex", "missing_patient_id"),
                                (6, None, "P", "Alphex", None)], SCHEMA)
    got = [(r.first_msg_id, r.second_msg_id) for r in ops.duplicate_prescriptions(rx, synonyms).collect()]
    assert got == [(3, 5)]


def test_window_parsing():
    assert ops.window_seconds("1 hour") == 3600
    assert ops.window_seconds("45 minutes") == 2700
    assert ops.window_seconds(90) == 90
    with pytest.raises(ValueError):
        ops.window_seconds("soon")


def brute_force_pairs(rows, groups, within_s, id_i, ts_i, patient_i, drug_i):
    by_key = defaultdict(list)
    for r in rows:
        if r[ts_i] is None or r[patient_i] is None or r[drug_i] not in groups:
            continue
        by_key[(r[patient_i], groups[r[drug_i]])].append(r)
    out = set()
    for (patient, group), items in by_key.items():
        for a in items:
            for b in items:
                gap = (b[ts_i] - a[ts_i]).total_seconds()
                if a[drug_i] != b[drug_i] and 0 <= gap <= within_s and (gap > 0 or a[id_i] < b[id_i]):
                    out.add((patient, group, a[id_i], a[drug_i], b[id_i], b[drug_i], int(gap // 1)))
    return out


@pytest.mark.parametrize("within", ["1 hour", "10 minutes"])
def test_archive_pairs_equal_brute_force(spark, data_dir, within):
    base = f"{data_dir}/odd"
    synonyms = spark.read.parquet(f"{base}/drug_synonyms.parquet")
    rx = parse_prescriptions(spark.read.parquet(f"{base}/hl7_archive.parquet"))
    groups = {r.drug: r.drug_group for r in accepted_synonyms(synonyms).collect()}
    rows = [tuple(r) for r in rx.where("error IS NULL")
            .select("msg_id", "event_ts", "patient_id", "drug").collect()]
    expected = brute_force_pairs(rows, groups, ops.window_seconds(within), 0, 1, 2, 3)
    got = {tuple(r) for r in ops.duplicate_prescriptions(rx, synonyms, within).collect()}
    assert got == expected and len(got) > 0


def test_order_pairs_equal_brute_force_and_ignore_partitioning(spark, data_dir):
    base = f"{data_dir}/odd"
    synonyms = spark.read.parquet(f"{base}/drug_synonyms.parquet")
    orders = spark.read.parquet(f"{base}/rx_orders.parquet")
    groups = {r.drug: r.drug_group for r in accepted_synonyms(synonyms).collect()}
    rows = list({tuple(r) for r in orders.select("order_id", "ordered_at", "patient_id", "drug").collect()})
    expected = brute_force_pairs(rows, groups, 3600, 0, 1, 2, 3)
    for parts in (1, 7):
        got = {tuple(r) for r in ops.duplicate_orders(orders.repartition(parts), synonyms).collect()}
        assert got == expected


def test_hot_patient_with_many_refills(spark):
    # One made-up patient with 1,500 refills of one name in an hour, a few renamed
    # orders among them, and another patient with ordinary orders.
    synonyms = spark.createDataFrame(GROUPS, "drug string, drug_group string")
    rows = [(i, T0 + timedelta(seconds=2 * i), "HOT", "Alpha", None) for i in range(1500)]
    rows += [(5000 + i, T0 + timedelta(seconds=700 * i), "HOT", "Alfa", None) for i in range(4)]
    rows += [(9000, T0, "COLD", "Beta", None), (9001, T0 + timedelta(minutes=59), "COLD", "Betra", None)]
    rx = spark.createDataFrame(rows, SCHEMA)
    groups = dict(GROUPS)
    expected = brute_force_pairs(rows, groups, 3600, 0, 1, 2, 3)
    got = {tuple(r) for r in ops.duplicate_prescriptions(rx, synonyms).collect()}
    assert got == expected and len(got) > 1500


def test_refills_count_every_pair_within_the_window(spark):
    from datetime import datetime, timedelta

    # Made-up orders: (patient, drug, hours); ids follow the order of the list.
    hours = [(1, "Alpha", 0), (1, "Alpha", 24), (1, "Alpha", 48), (2, "Alpha", 0), (2, "Alpha", 24),
             (2, "Alpha", 49), (3, "Alpha", 5), (3, "Alpha", 5), (3, "Alfa", 5), (4, None, 0), (4, None, 1)]
    rows = [(n, datetime(2026, 4, 1) + timedelta(hours=h), p, d) for n, (p, d, h) in enumerate(hours)]
    orders = spark.createDataFrame(rows + rows[:3], "order_id long, ordered_at timestamp, patient_id long, drug string")
    assert sorted(map(tuple, ops.refill_pairs(orders).collect())) == [(1, "Alpha", 3), (2, "Alpha", 2), (3, "Alpha", 1)]
    assert [tuple(r) for r in ops.refill_pairs(orders, 0).collect()] == [(3, "Alpha", 1)]
    assert ops.refill_pairs(orders.limit(0)).count() == 0
