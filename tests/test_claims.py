from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimwatch.operators import claims as ops
from claimwatch.plans import claims as plans
from claimwatch.schemas import CLAIMS
from claimwatch.sources.versions import latest_version


def claims_df(spark, amounts, ids=None):
    # Made-up claims for the test: ids count from 1, patients from 100.
    ids = ids or list(range(1, len(amounts) + 1))
    rows = [(i, 100 + n, None if a is None else Decimal(str(a)), None)
            for n, (i, a) in enumerate(zip(ids, amounts))]
    return spark.createDataFrame(rows, CLAIMS)


@pytest.mark.parametrize("amounts, threshold, flagged", [
    ([42] * 9 + [1344], 562.8, [(10, "1,344.00")]),
    ([42, 1344], 1344.0, []),
    ([0, 6, 10], 9.44, [(3, "10.00")]),
    ([42, 42, 42, None, 1344], 931.28, [(5, "1,344.00")]),
    ([42], 42.0, []),
    ([19.99] * 1000, 19.99, []),
])
def test_threshold_and_flags(spark, amounts, threshold, flagged):
    df = claims_df(spark, amounts)
    assert round(ops.claim_threshold(df).first()["threshold"], 2) == threshold
    rows = ops.suspicious_claims(df).collect()
    assert [(r.id, r.amt) for r in rows] == flagged
    assert all(r.flagged == "true" for r in rows)


def test_empty_table_gives_null_threshold_and_no_rows(spark):
    df = claims_df(spark, [])
    assert ops.claim_threshold(df).first()["threshold"] is None
    assert ops.suspicious_claims(df).count() == 0
    stats = ops.claim_stats(df).first()
    assert (stats.claim_count, stats.amount_count, stats.mean_amount) == (0, 0, None)


def test_report_order_and_format(spark):
    df = claims_df(spark, [5000, 5000] + [10] * 20 + [-1234.5, 12345.67],
                   ids=[7, None] + list(range(100, 120)) + [8, 3])
    rows = ops.suspicious_claims(df).collect()
    assert [(r.id, r.amt) for r in rows] == [(3, "12,345.67"), (7, "5,000.00"), (None, "5,000.00")]
    assert ops.claim_report(df.where(F.col("id") == 8)).first().amt == "-1,234.50"


def test_violations_first_that_applies(spark):
    rows = [(1, 1, Decimal("1.00"), None), (1, 2, Decimal("2.00"), None),
            (2, None, Decimal("3.00"), None), (3, 3, None, None), (None, 4, Decimal("4"), None),
            (4, 4, Decimal("5.00"), None)]
    df = spark.createDataFrame(rows, CLAIMS)
    got = sorted((r.id or 0, r.patient_id or 0, r.violation or "")
                 for r in ops.claim_violations(df).collect())
    assert got == [(0, 4, "null_id"), (1, 1, "duplicate_id"), (1, 2, "duplicate_id"),
                   (2, 0, "null_patient_id"), (3, 3, "null_amount"), (4, 4, "")]
    assert [r.id for r in ops.valid_claims(df).collect()] == [4]


def test_quarantine_keeps_every_row_once(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    clean = plans.claims_quarantine_job(spark, base, scratch)
    quarantine = spark.read.parquet(latest_version(spark, f"{scratch}/quarantine"))
    total = spark.read.parquet(f"{base}/claims.parquet").count()
    assert clean.count() + quarantine.count() == total
    assert clean.where(F.col("id").isNull() | F.col("amount").isNull()).count() == 0
    assert clean.groupBy("id").count().where("count > 1").count() == 0


def test_report_runs_twice_on_one_path(spark, data_dir, scratch):
    path = f"{scratch}/report"
    first = plans.suspicious_claims_report_job(spark, f"{data_dir}/sf0.001", path).count()
    second = plans.suspicious_claims_report_job(spark, f"{data_dir}/sf0.001", path)
    assert second.count() == first > 0
    report = latest_version(spark, path)
    text = spark.read.text(report).collect()
    assert text[0].value == "id,patient_id,amt,flagged"
    parts = [f for f in spark.read.text(report).inputFiles()]
    assert len(parts) == 1 and second.inputFiles() == parts


def test_report_deletes_nothing_at_its_path(spark, data_dir, scratch):
    spark.range(3).write.parquet(f"{scratch}/other")
    plans.suspicious_claims_report_job(spark, f"{data_dir}/sf0.001", scratch)
    assert spark.read.parquet(f"{scratch}/other").count() == 3


def test_empty_report_has_header_only(spark, scratch):
    from claimwatch.sources.report import write_report

    report = write_report(ops.suspicious_claims(claims_df(spark, [])), f"{scratch}/empty")
    assert [r.value for r in spark.read.text(report).collect()] == [
        "id,patient_id,amt,flagged"]


def test_to_claims_casts_and_defaults(spark):
    raw = spark.createDataFrame([("7", "42", "12.345", None), ("x", "1", "1", "2026-01-01 00:00:00")],
                                "claim string, patient string, amt string, ts string")
    out = ops.to_claims(raw, {"id": "claim", "patient_id": "patient", "amount": "amt",
                              "created_at": "ts"}).collect()
    assert out[0].id == 7 and out[0].amount == Decimal("12.35") and out[0].created_at is not None
    assert out[1].id is None and str(out[1].created_at) == "2026-01-01 00:00:00"


def test_as_of_snapshot_ignores_later_rows(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    claims = spark.read.parquet(f"{base}/claims.parquet")
    cutoff = "2026-02-01T00:00:00Z"
    before = ops.suspicious_claims_as_of(claims, cutoff).collect()
    later = claims.where(F.col("created_at") > F.lit(cutoff).cast("timestamp")).withColumn(
        "amount", F.lit(Decimal("99999.00")).cast("decimal(18,2)"))
    assert ops.suspicious_claims_as_of(claims.unionByName(later), cutoff).collect() == before


def test_report_does_not_depend_on_partitioning(spark, data_dir):
    claims = spark.read.parquet(f"{data_dir}/odd/claims.parquet")
    one = [tuple(r) for r in ops.suspicious_claims(claims.repartition(1)).collect()]
    many = [tuple(r) for r in ops.suspicious_claims(claims.repartition(11, "patient_id")).collect()]
    assert one == many and len(one) > 0


@pytest.mark.parametrize("amounts", [["0.78"] * 3, ["3.37"] * 3, ["19.99"] * 1000, ["0.01", "16.51"], ["0.07", "1.13"] * 5])
def test_equal_amounts_and_even_pairs_flag_nothing(spark, amounts):
    from decimal import Decimal

    claims = spark.createDataFrame([(i, 1, Decimal(a), None) for i, a in enumerate(amounts)],
                                   "id long, patient_id long, amount decimal(18,2), created_at timestamp")
    assert ops.suspicious_claims(claims).count() == 0


def test_amount_filter_reaches_the_scan(spark, data_dir):
    claims = spark.read.parquet(f"{data_dir}/odd/claims.parquet")
    plan = ops.above_threshold(claims, 100.0)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(amount,100.00)" in plan
