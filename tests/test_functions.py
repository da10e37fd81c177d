from decimal import Decimal

from pyspark.sql import functions as F

from claimwatch.functions.amounts import format_amount, patient_key
from claimwatch.functions.hashing import is_marked
from claimwatch.operators import claims as claim_ops
from claimwatch.operators import inject
from claimwatch.schemas import CLAIMS


def test_patient_key_pads_without_cutting(spark):
    df = spark.createDataFrame([(42,), (4242,), (123456789,), (None,)], "p long")
    got = [r.k for r in df.select(patient_key(F.col("p")).alias("k")).collect()]
    assert got == ["0000042", "0004242", "123456789", None]


def test_format_amount(spark):
    values = ["1344.00", "-1234.50", "0.00", "1234567.89", "0.05"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "a decimal(18,2)")
    got = [r.t for r in df.select(format_amount(F.col("a")).alias("t")).collect()]
    assert got == ["1,344.00", "-1,234.50", "0.00", "1,234,567.89", "0.05"]


def test_single_amount_has_zero_deviation(spark):
    df = spark.createDataFrame([(1, 1, Decimal("42.00"), None), (2, 2, None, None)], CLAIMS)
    row = claim_ops.claim_stats(df).first()
    assert (row.claim_count, row.amount_count, row.mean_amount, row.stddev_pop_amount) == (2, 1, 42.0, 0.0)


def test_null_amount_stays_null_when_injected(spark):
    marked = spark.range(1, 5000).where(is_marked(F.col("id"))).first().id
    df = spark.createDataFrame([(marked, 1, None, None), (marked, 2, Decimal("10.00"), None),
                                (None, 3, Decimal("10.00"), None)], CLAIMS)
    got = sorted(((r.patient_id, r.amount, r.injected) for r in inject.inject_expensive_claims(df).collect()))
    assert got == [(1, None, True), (2, Decimal("320.00"), True), (3, Decimal("10.00"), False)]
