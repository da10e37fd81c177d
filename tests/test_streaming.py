from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimwatch.operators import claims as claim_ops
from claimwatch.plans import streams
from claimwatch.schemas import CLAIMS, TOPIC_RECORDS
from claimwatch.sources.topic import read_message_stream
from claimwatch.sources.versions import latest_version
from claimwatch.streaming import jobs, sinks
from claimwatch.streaming.sinks import read_blocks, read_landed, write_batch, write_blocks

T0 = datetime(2026, 2, 1, 8, 0, 0)
SYNONYMS = [("Alpha", "a"), ("Alfa", "a"), ("Beta", "b")]


def record(spark, partition, offset, ts, patient, drug):
    # A made-up pharmacy order message for the test.
    text = f"MSH|^~\\&|T|T|||x||RDE|{offset}|P|2.3\rPID||{patient}\rRXE|1|9^{drug} 5MG(B)"
    return (bytearray(patient.encode()), bytearray(text.encode()), "orders", partition, offset, ts)


def land(spark, rows, folder):
    spark.createDataFrame(rows, TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def run_alerts(spark, inbox, out):
    synonyms = spark.createDataFrame(SYNONYMS, "drug string, drug_group string")
    stream = read_message_stream(spark, "parquet", {"maxFilesPerTrigger": "1"}, inbox)
    alerts = jobs.duplicate_prescription_alerts(stream, synonyms)
    jobs.run_to_end(jobs.start_stream(alerts, f"{out}/checkpoint", path=f"{out}/alerts",
                                      available_now=True))
    return spark.read.parquet(f"{out}/alerts")


def test_pair_split_across_batches_and_a_restart_is_emitted_once(spark, scratch):
    inbox = f"{scratch}/inbox"
    land(spark, [record(spark, 0, 0, T0, "0000001", "Alpha")], inbox)
    run_alerts(spark, inbox, scratch)
    land(spark, [record(spark, 0, 1, T0 + timedelta(minutes=30), "0000001", "Alfa"),
                 record(spark, 0, 1, T0 + timedelta(minutes=30), "0000001", "Alfa")], inbox)
    got = run_alerts(spark, inbox, scratch).collect()
    assert [(r.first_msg_id, r.second_msg_id, r.gap_seconds) for r in got] == [
        ("orders:0:0", "orders:0:1", 1800)]


def test_row_far_behind_the_watermark_is_dropped(spark, scratch):
    # Late rows are judged against the watermark that the batch before last fixed,
    # so the late row comes two batches after the one that moved event time on.
    inbox = f"{scratch}/inbox"
    land(spark, [record(spark, 0, 0, T0, "0000002", "Alpha")], inbox)
    land(spark, [record(spark, 1, 0, T0 + timedelta(hours=5), "0000009", "Beta")], inbox)
    land(spark, [record(spark, 1, 1, T0 + timedelta(hours=6), "0000009", "Beta")], inbox)
    land(spark, [record(spark, 0, 1, T0 + timedelta(minutes=20), "0000002", "Alfa")], inbox)
    assert run_alerts(spark, inbox, scratch).count() == 0


def test_topic_archive_merges_repeats_across_batches_and_restarts(spark, data_dir, scratch):
    topic = spark.read.parquet(f"{data_dir}/odd/hl7_topic.parquet")
    first, second = topic.where("offset % 2 = 0"), topic
    inbox, out = f"{scratch}/inbox", f"{scratch}/archive"
    for part in (first, second):
        part.write.mode("append").parquet(inbox)
        stream = read_message_stream(spark, "parquet", {}, inbox)
        jobs.run_to_end(jobs.start_stream(stream, f"{scratch}/checkpoint", available_now=True,
                                          for_each_batch=jobs.record_sink(out)))
    archived = read_landed(spark, out)
    assert archived.count() == topic.distinct().count()
    assert archived.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0


def test_live_claims_report_equals_batch_report(spark, data_dir, scratch):
    claims = spark.read.parquet(f"{data_dir}/odd/claims.parquet")
    inbox = f"{scratch}/inbox"
    for part in range(3):
        claims.where(F.pmod(F.hash("id", "amount"), F.lit(3)) == part).write.mode("append").parquet(inbox)
    stream = spark.readStream.schema(CLAIMS).option("maxFilesPerTrigger", 2).parquet(inbox)
    jobs.run_to_end(jobs.suspicious_claims_stream(stream, f"{scratch}/checkpoint", scratch,
                                                  available_now=True))
    live = Counter(tuple(r) for r in spark.read.parquet(latest_version(spark, f"{scratch}/report")).collect())
    batch = Counter(tuple(r) for r in claim_ops.suspicious_claims(claims).collect())
    assert live == batch and len(batch) > 0


def test_prescription_stream_survives_bad_messages(spark, scratch):
    rows = [(None, None, "orders", 0, 0, T0), (None, bytearray(b"\xff"), "orders", 0, 1, T0),
            (None, bytearray(b"ADT||x"), "orders", 0, 2, T0)]
    inbox = f"{scratch}/inbox"
    spark.createDataFrame(rows, TOPIC_RECORDS).write.parquet(inbox)
    rx = jobs.prescription_stream(read_message_stream(spark, "parquet", {}, inbox))
    jobs.run_to_end(jobs.start_stream(rx, f"{scratch}/checkpoint", available_now=True,
                                      for_each_batch=jobs.record_sink(f"{scratch}/rx")))
    got = sorted((r.offset, r.error) for r in spark.read.parquet(f"{scratch}/rx").collect())
    assert got == [(0, "empty_message"), (1, "empty_message"), (2, "missing_patient_id")]


def test_amount_bands_never_hide_an_amount_above_the_threshold(spark):
    from decimal import Decimal

    values = [Decimal("0.99"), Decimal("1.00"), Decimal("1.99"), Decimal("2.00"),
              Decimal("7.99"), Decimal("8.00"), Decimal("8.01"), Decimal("1023.99"),
              Decimal("1024.00"), Decimal("-5.00"), Decimal("0.00")]
    df = spark.createDataFrame([(v,) for v in values], "amount decimal(18,2)")
    bands = {r.amount: r.band for r in df.select(
        "amount", jobs.amount_band(F.col("amount")).alias("band")).collect()}
    for threshold in (-3.0, 0.5, 0.999, 1.0, 1.5, 2.0, 7.999, 8.0, 1023.995, 1024.0):
        for amount, band in bands.items():
            if float(amount) > threshold:
                assert band >= jobs.lowest_band(threshold), (amount, threshold)


def test_live_report_with_negative_amounts(spark, scratch):
    from decimal import Decimal

    rows = [(i, 1, Decimal(a), None) for i, a in enumerate(["-5.00", "-1.00", "0.50"])]
    inbox = f"{scratch}/inbox"
    spark.createDataFrame(rows, CLAIMS).write.parquet(inbox)
    stream = spark.readStream.schema(CLAIMS).parquet(inbox)
    jobs.run_to_end(jobs.suspicious_claims_stream(stream, f"{scratch}/checkpoint", scratch,
                                                  available_now=True))
    assert [(r.id, r.amt) for r in spark.read.parquet(latest_version(spark, f"{scratch}/report")).collect()] == [(2, "0.50")]


def test_hot_patient_stream_equals_batch(spark, scratch):
    from claimwatch.operators.duplicates import duplicate_prescriptions
    from claimwatch.operators.messages import parse_prescriptions
    from claimwatch.schemas import MESSAGES

    # A made-up patient with hundreds of same-name refills in an hour and a few renames.
    def message(drug):
        return f"PID||0000077\rRXE|1|9^{drug} 5MG"
    rows = [(i, T0 + timedelta(seconds=3 * i), message("Alpha")) for i in range(600)]
    rows += [(1000 + i, T0 + timedelta(minutes=11 * i), message("Alfa")) for i in range(5)]
    inbox = f"{scratch}/inbox"
    spark.createDataFrame(rows, MESSAGES).write.parquet(inbox)
    synonyms = spark.createDataFrame(SYNONYMS, "drug string, drug_group string")
    alerts = jobs.archive_duplicate_alerts(spark.readStream.schema(MESSAGES).parquet(inbox), synonyms)
    jobs.run_to_end(jobs.start_stream(alerts, f"{scratch}/checkpoint", path=f"{scratch}/alerts",
                                      available_now=True))
    streamed = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").collect())
    batch_rx = parse_prescriptions(spark.read.parquet(inbox))
    batch = Counter(tuple(r) for r in duplicate_prescriptions(batch_rx, synonyms).collect())
    assert streamed == batch and sum(batch.values()) > 600


def test_live_report_resumes_after_a_stop(spark, data_dir, scratch):
    claims = spark.read.parquet(f"{data_dir}/odd/claims.parquet")
    inbox = f"{scratch}/inbox"
    parts = [claims.where(F.pmod(F.hash("id", "patient_id"), F.lit(2)) == i) for i in range(2)]
    for part in parts:
        part.write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(CLAIMS).parquet(inbox)
        jobs.run_to_end(jobs.suspicious_claims_stream(stream, f"{scratch}/checkpoint", scratch,
                                                      available_now=True))
    live = Counter(tuple(r) for r in spark.read.parquet(latest_version(spark, f"{scratch}/report")).collect())
    batch = Counter(tuple(r) for r in claim_ops.suspicious_claims(claims).collect())
    assert live == batch
    assert spark.read.parquet(f"{scratch}/stats").select("batch_id").distinct().count() == 2


@pytest.mark.parametrize("job", [streams.message_stream_preview_job, streams.prescription_stream_job,
                                 streams.topic_archive_job, streams.duplicate_prescription_alerts_job,
                                 streams.suspicious_claims_stream_job, streams.order_episodes_job])
def test_empty_sources_give_empty_results(spark, data_dir, scratch, job):
    for table in ("hl7_topic", "claims", "rx_orders", "drug_synonyms"):
        spark.read.parquet(f"{data_dir}/odd/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert job(spark, scratch).count() == 0


def test_a_batch_appears_whole_and_once(spark, scratch):
    rows = spark.range(6).withColumn("part", F.col("id") % 2)
    # What a writer leaves behind that stopped halfway.
    rows.write.partitionBy("part").parquet(f"{scratch}/table/_attempt-stopped")
    for batch_id in (0, 0, 1):
        write_batch(rows, batch_id, f"{scratch}/table")
        write_blocks(rows, F.col("part"), batch_id, f"{scratch}/blocks")
    assert read_landed(spark, f"{scratch}/table").count() == 12
    assert read_landed(spark, f"{scratch}/blocks").count() == 12


def test_a_retry_adds_the_blocks_that_an_attempt_missed(spark, scratch):
    rows = spark.range(6)
    write_blocks(rows.where("id % 2 = 0"), F.col("id") % 2, 0, f"{scratch}/table")
    write_blocks(rows, F.col("id") % 2, 0, f"{scratch}/table")
    assert sorted(r.id for r in read_landed(spark, f"{scratch}/table").collect()) == list(range(6))


def test_a_batch_opens_only_the_blocks_that_it_touches(spark, scratch, monkeypatch):
    """Twenty batches follow each other, each in a block of its own but for one late repeat."""
    opened = []

    def read(session, path, schema, blocks):
        found = read_blocks(session, path, schema, blocks)
        opened.append(len(found.inputFiles()))
        return found

    monkeypatch.setattr(sinks, "read_blocks", read)
    schema = "topic string, partition int, offset long"
    for batch_id in range(20):
        offsets = [batch_id * sinks.BLOCK_KEYS + n for n in range(3)] + [0] * (batch_id == 19)
        batch = spark.createDataFrame([("t", 0, offset) for offset in offsets], schema).coalesce(1)
        sinks.append_new_records(batch, batch_id, f"{scratch}/archive")
    assert opened == [0] * 19 + [1]
    assert read_landed(spark, f"{scratch}/archive").count() == 60


def test_live_report_keeps_its_last_two_versions(spark, scratch):
    write = jobs.live_claims_report(f"{scratch}/received", f"{scratch}/stats", f"{scratch}/report")
    spark.range(1).write.parquet(f"{scratch}/report/version=1")
    claims = spark.createDataFrame([(i, 7, Decimal(101 if i == 3 else 1), None) for i in range(4)], CLAIMS)
    for batch_id in range(4):
        write(claims, batch_id)
    assert spark.read.parquet(latest_version(spark, f"{scratch}/report")).count() == 4
    # Readers of the path see one report. The one before and that of another writer stay hidden.
    assert spark.read.parquet(f"{scratch}/report").count() == 4
    assert len(list(Path(f"{scratch}/report").glob("_old-*"))) == 2
