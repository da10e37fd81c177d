from decimal import Decimal

from pyspark.sql import functions as F

from claimwatch.functions.hashing import portable_hash
from claimwatch.operators import inject as ops
from claimwatch.operators.messages import parse_prescriptions
from claimwatch.operators.synonyms import accepted_synonyms


def test_portable_hash_value(spark):
    df = spark.createDataFrame([(7,)], "k long")
    assert df.select(portable_hash("42", F.col("k"))).first()[0] == 1409445407


def test_marks_do_not_depend_on_partitioning(spark, data_dir):
    claims = spark.read.parquet(f"{data_dir}/odd/claims.parquet")
    a = {tuple(r) for r in ops.mark_sample(claims.repartition(1)).where("injected").collect()}
    b = {tuple(r) for r in ops.mark_sample(claims.repartition(9, "patient_id")).where("injected").collect()}
    assert a == b and len(a) > 0
    assert ops.mark_sample(claims).where("id IS NULL AND injected").count() == 0


def test_inflation_keeps_rows_and_is_exact(spark, data_dir):
    claims = spark.read.parquet(f"{data_dir}/odd/claims.parquet")
    out = ops.inject_expensive_claims(claims)
    assert out.count() == claims.count()
    row = out.where("injected AND amount IS NOT NULL").first()
    original = claims.where(F.col("id") == row.id).first().amount
    assert row.amount == original * 32 and isinstance(row.amount, Decimal)


def test_flat_recall_is_exact(spark, data_dir):
    row = ops.expensive_claim_recall(spark.read.parquet(f"{data_dir}/odd/claims.parquet")).first()
    assert row.injected > 0 and row.recall == 1.0 and row.precision == 1.0


def test_alias_copies_keep_group_and_patient(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    synonyms = spark.read.parquet(f"{base}/drug_synonyms.parquet")
    planted = ops.inject_alias_duplicates(spark.read.parquet(f"{base}/hl7_archive.parquet"), synonyms)
    rx = parse_prescriptions(planted.select("msg_id", "event_ts", "value"))
    groups = {r.drug: r.drug_group for r in accepted_synonyms(synonyms).collect()}
    parsed = {r.msg_id: r for r in rx.collect()}
    copies = [m for m in parsed if m >= ops.COPY_ID_OFFSET]
    assert copies
    for copy in copies:
        orig, dup = parsed[copy - ops.COPY_ID_OFFSET], parsed[copy]
        assert dup.patient_id == orig.patient_id
        assert dup.drug != orig.drug and groups[dup.drug] == groups[orig.drug]
    recall = ops.alias_duplicate_recall(spark.read.parquet(f"{base}/hl7_archive.parquet"), synonyms).first()
    assert recall.planted > 0 and recall.recall == 1.0
