"""Doctors and treatment episodes of a patient, against their definitions."""

import datetime as dt
import random

import pytest

from claimwatch.operators.treatment import doctor_shopping, recent_patients, weekly_patients
from claimwatch.schemas import MESSAGES, RX_ORDERS
from claimwatch.streaming import jobs
from claimwatch.streaming.episodes import current_episodes, episode_sink, order_episodes_stream, summaries

START = dt.datetime(2026, 1, 1)
SYNONYMS = [("Alpha", "a"), ("Alfa", "a"), ("Beta", "b"), ("Both", "a"), ("Both", "b")]
GROUPS = {"Alpha": "a", "Alfa": "a", "Beta": "b"}


def hours(n):
    return START + dt.timedelta(hours=n)


@pytest.fixture(scope="module")
def synonyms(spark):
    return spark.createDataFrame(SYNONYMS, "drug string, drug_group string")


@pytest.mark.parametrize("within", [0, 5, 48])
def test_most_doctors_in_any_period(spark, synonyms, within):
    """Patient 1 has most messages. All messages are made up for the test."""
    chance = random.Random(within)
    visits = [(n, hours(chance.randrange(300)), chance.choice([1, 1, 1, 2, 3]), chance.choice([*GROUPS, "Both", "Other"]),
               chance.choice(["7", "07", "8", "9", "10", ""])) for n in range(400)]
    rows = [(n, at, f"PID||{patient}\rPV1||||||||\rPV1|||||||99" if n % 50 == 0 else
             f"PID||{patient}\rPV1|||||||{doctor}^X\rRXE||1^{drug} 5MG") for n, at, patient, drug, doctor in visits]
    rows += [rows[1], (900, None, rows[1][2]), (901, START, None), (902, START, "PID||1\rRXE||1^Alpha")]
    found = {(int(r.patient_id), r.drug_group): (r.doctors, r.period_start, r.messages)
             for r in doctor_shopping(spark.createDataFrame(rows, MESSAGES), synonyms, f"{within} hours").collect()}
    expected = {}
    for key in {(v[2], GROUPS[v[3]]) for v in visits if v[3] in GROUPS}:
        own = [(v[1], v[4]) for v in visits if (v[2], GROUPS.get(v[3])) == key and v[4] and v[0] % 50]
        for start in sorted({at for at, _ in own}):
            period = [doctor for at, doctor in own if start <= at <= start + dt.timedelta(hours=within)]
            if len(set(period)) > max(1, expected.get(key, (0,))[0]):
                expected[key] = len(set(period)), start, len(period)
    assert found == expected and found


def expected_episodes(orders, pause):
    episodes = {}
    for _, at, patient, drug, _ in sorted(set(orders), key=lambda o: o[1]):
        if drug in GROUPS:
            own = episodes.setdefault((patient, GROUPS[drug]), [])
            if not own or at - own[-1][-1][0] > pause:
                own.append([])
            own[-1].append((at, drug))
    return sorted((*key, e[0][0], e[-1][0], len(e), sorted({d for _, d in e})) for key, own in episodes.items() for e in own)


def test_episodes_cover_all_orders_after_each_batch(spark, synonyms, scratch):
    """Orders arrive in no order of time and some arrive again; one batch is tried twice."""
    chance = random.Random(4)
    orders = [(n, hours(chance.randrange(3_000)), chance.choice([1, 1, 2, 3]), chance.choice([*GROUPS, "Both", None]), 1.0)
              for n in range(210)]
    write, arrived = episode_sink(synonyms, scratch, "1 day"), []
    for batch in range(7):
        rows = orders[batch * 30:batch * 30 + 30]
        rows += rows[:3] + arrived[:5]
        arrived += rows
        for _ in range(1 + (batch == 3)):
            write(spark.createDataFrame(rows, RX_ORDERS), batch)
        if batch in (0, 3, 6):
            found = sorted(tuple(r) for r in current_episodes(spark, scratch, "1 day").collect())
            assert found == expected_episodes(arrived, dt.timedelta(days=1))


def test_episodes_continue_after_a_stop(spark, synonyms, scratch):
    """Two orders 30 days apart are one episode, and one that comes 31 days later another."""
    days = [0, 61, 30]
    for n, day in enumerate(days):
        order = (n, hours(24 * day), 1, ["Alpha", "Alfa"][n % 2], 1.0)
        spark.createDataFrame([order], RX_ORDERS).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
        stream = spark.readStream.schema(RX_ORDERS).parquet(f"{scratch}/inbox")
        jobs.run_to_end(order_episodes_stream(stream, synonyms, f"{scratch}/checkpoint", scratch, available_now=True))
    found = sorted(tuple(r)[2:] for r in current_episodes(spark, scratch).collect())
    assert found == [(hours(0), hours(720), 2, ["Alpha"]), (hours(24 * 61), hours(24 * 61), 1, ["Alfa"])]


def test_no_orders_no_episodes(spark, scratch):
    assert current_episodes(spark, scratch).count() == 0


def test_summaries_cover_each_batch_once():
    for done in range(70):
        covered = [n for last in summaries(done) for n in range(last & (last + 1), last + 1)]
        assert sorted(covered) == list(range(done)) and len(summaries(done)) == done.bit_count()


def test_patients_of_several_weeks_are_counted_once(spark, synonyms):
    """One drug has most orders; estimates of so few patients are all but exact."""
    chance = random.Random(2)
    orders = [(n, hours(chance.randrange(24 * 80)), chance.randrange(900), chance.choice(["Alpha", "Alpha", "Alfa", "Beta", "Both"]), 1.0)
              for n in range(4_000)] + [(9_000, START - dt.timedelta(days=90), 5, "Beta", 1.0)]
    found = recent_patients(weekly_patients(spark.createDataFrame(orders + orders[:500], RX_ORDERS), synonyms), 3).collect()
    seen = {}
    for _, at, patient, drug, _ in orders:
        if drug in GROUPS:
            seen.setdefault((GROUPS[drug], at.date() - dt.timedelta(days=at.weekday())), set()).add(patient)
    assert {(r.drug_group, r.week) for r in found} == set(seen) and len(found) == len(seen)
    for row in found:
        recent = set().union(*[seen.get((row.drug_group, row.week - dt.timedelta(weeks=n)), set()) for n in range(3)])
        assert row.patients == pytest.approx(len(seen[row.drug_group, row.week]), rel=0.03)
        assert row.recent_patients == pytest.approx(len(recent), rel=0.03)
