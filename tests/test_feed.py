from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from claimwatch.functions.hashing import is_marked
from claimwatch.operators.feed import feed_claims, feed_messages
from claimwatch.operators.messages import parse_prescriptions
from claimwatch.plans import claims as claim_plans
from claimwatch.plans import feed as feed_plans
from claimwatch.plans import messages as message_plans
from claimwatch.plans.messages import DEFAULT_TEMPLATE
from claimwatch.schemas import RX_ORDERS
from claimwatch.sources.versions import latest_version
from claimwatch.streaming.feed import fan_out, file_sink, once_per_batch
from claimwatch.streaming.jobs import preview_batch
from claimwatch.streaming.sinks import read_landed

T0 = datetime(2026, 4, 1, 9, 0, 0)
SYNONYMS = [("Alpha", "a"), ("Alfa", "a"), ("Solo", "s")]


def marked_ids(spark, salt, count):
    ids = spark.range(1, 200_000).where(is_marked(F.col("id"), 512, salt)).limit(count)
    return [r.id for r in ids.collect()]


def orders(spark):
    dup = marked_ids(spark, "42:dup", 2)
    expensive = marked_ids(spark, "42", 1)
    rows = [(i, T0 + timedelta(minutes=i), 40 + i, "Alpha", 10.005) for i in dup + expensive]
    rows += [(7, T0, 4242, "Solo", 19.99), (7, T0, 4242, "Solo", 19.99), (8, T0, 4243, None, 1.0)]
    return spark.createDataFrame(rows, RX_ORDERS), dup, expensive


def test_feed_claims_inflate_marked_orders(spark):
    df, _, expensive = orders(spark)
    got = {r.id: (r.amount, r.injected) for r in feed_claims(df).collect()}
    assert len(got) == len({r.order_id for r in df.collect()})
    assert got[expensive[0]][1] and float(got[expensive[0]][0]) == round(10.01 * 32, 2)
    assert got[7] == (Decimal("19.99"), False)


def test_feed_messages_plant_aliased_copies(spark):
    df, dup, _ = orders(spark)
    synonyms = spark.createDataFrame(SYNONYMS, "drug string, drug_group string")
    messages = feed_messages(df, synonyms, DEFAULT_TEMPLATE)
    assert messages.where("NOT injected").count() == 4
    copies = messages.where("injected")
    assert {r.msg_id for r in copies.collect()} == set(dup)
    parsed = parse_prescriptions(copies.select("msg_id", F.lit(None).cast("timestamp").alias("event_ts"),
                                              "value"))
    assert {r.drug for r in parsed.collect()} == {"Alfa"}
    assert messages.where(F.col("patient_key").isNull()).count() == 0


def test_retried_batch_writes_nothing_twice(spark, scratch):
    df, _, _ = orders(spark)
    synonyms = spark.createDataFrame(SYNONYMS, "drug string, drug_group string")
    writer = fan_out("kd", synonyms, DEFAULT_TEMPLATE, message_sink=file_sink(f"{scratch}/topic"),
                     claim_sink=file_sink(f"{scratch}/claims"))
    writer(df, 0)
    writer(df, 0)
    claims = read_landed(spark, f"{scratch}/claims")
    assert claims.count() == claims.select("id").distinct().count() == 5
    assert read_landed(spark, f"{scratch}/topic").count() == 6


def test_order_repeated_in_a_later_batch_is_sent_once(spark, scratch):
    df, _, _ = orders(spark)
    synonyms = spark.createDataFrame(SYNONYMS, "drug string, drug_group string")
    for batch in (0, 1, 1):
        writer = fan_out("kd", synonyms, DEFAULT_TEMPLATE, message_sink=file_sink(f"{scratch}/topic"),
                         claim_sink=file_sink(f"{scratch}/claims"), sent=f"{scratch}/sent")
        writer(df.where("order_id % 2 = 0") if batch == 0 else df, batch)
    claims = read_landed(spark, f"{scratch}/claims")
    assert claims.count() == claims.select("id").distinct().count() == 5
    assert read_landed(spark, f"{scratch}/topic").count() == 6


def test_message_only_mode_and_marked_batches(spark, scratch):
    df, _, _ = orders(spark)
    synonyms = spark.createDataFrame(SYNONYMS, "drug string, drug_group string")
    calls = []
    guarded = once_per_batch(lambda batch, batch_id: calls.append(batch_id), f"{scratch}/markers")
    writer = fan_out("k", synonyms, DEFAULT_TEMPLATE, message_sink=guarded)
    writer(df, 3)
    writer(df, 3)
    writer(df, 4)
    assert calls == [3, 4]


def test_publish_keys_by_patient(spark, data_dir, scratch):
    records = feed_plans.publish_messages_job(spark, f"{data_dir}/odd", out_dir=scratch)
    rendered = message_plans.render_messages_job(spark, f"{data_dir}/odd")
    assert records.count() == rendered.count()
    assert records.select("key").distinct().count() > 1
    assert records.where(F.length("key") < 7).count() == 0


def test_preview_shows_at_most_ten_values(spark, data_dir):
    shown = []
    write = preview_batch(10, show=lambda df: shown.append(df.select("value").limit(10).collect()))
    write(spark.read.parquet(f"{data_dir}/odd/hl7_topic.parquet"), 0)
    assert len(shown) == 1 and len(shown[0]) == 10


def test_reruns_replace_outputs(spark, data_dir, scratch):
    base = f"{data_dir}/odd"
    first = message_plans.hl7_archive_prescriptions_job(spark, base, scratch).count()
    second = message_plans.hl7_archive_prescriptions_job(spark, base, scratch).count()
    quarantine = spark.read.parquet(latest_version(spark, f"{scratch}/quarantine")).count()
    messages = spark.read.parquet(f"{base}/hl7_archive.parquet").select("msg_id").distinct().count()
    assert first == second and first + quarantine == messages
    claim_plans.claims_quarantine_job(spark, base, f"{scratch}/claims")
    clean = claim_plans.claims_quarantine_job(spark, base, f"{scratch}/claims").count()
    bad = spark.read.parquet(latest_version(spark, f"{scratch}/claims/quarantine")).count()
    assert clean + bad == spark.read.parquet(f"{base}/claims.parquet").count()
    # Reading the paths themselves gives the latest outputs alone, and nothing was deleted.
    assert spark.read.parquet(f"{scratch}/prescriptions").count() == first
    assert spark.read.parquet(f"{scratch}/claims/clean").count() == clean
    assert spark.read.parquet(*map(str, Path(scratch).glob("prescriptions/*/*.parquet"))).count() == 2 * first


def test_publish_stream_lands_records_once(spark, scratch):
    from claimwatch.sources.topic import as_records, publish_stream, read_records_text

    inbox = f"{scratch}/inbox"
    spark.createDataFrame([("0000042", "MSH|a"), ("0000043", "MSH|b")], "k string, v string") \
        .write.parquet(inbox)
    stream = spark.readStream.schema("k string, v string").parquet(inbox)
    query = publish_stream(as_records(stream, "k", "v"), "parquet", {}, f"{scratch}/cp",
                           path=f"{scratch}/topic")
    query.processAllAvailable()
    query.stop()
    got = sorted(tuple(r) for r in read_records_text(spark, f"{scratch}/topic").collect())
    assert got == [("0000042", "MSH|a"), ("0000043", "MSH|b")]
