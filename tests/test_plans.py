"""Physical plans: native expressions only, pruned scans, pushed filters."""

from claimwatch.plans import claims, detection, messages, synonyms


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_functions_in_hot_paths(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for job in (claims.suspicious_claims_job, messages.parse_prescriptions_job,
                messages.message_segments_job, detection.duplicate_prescriptions_job,
                detection.alias_rewritten_messages_job, synonyms.order_synonyms_job):
        text = plan_text(job(spark, base))
        assert "PythonUDF" not in text and "EvalPython" not in text, job.__name__


def test_statistics_read_only_the_amount_column(spark, data_dir):
    df = claims.claim_threshold_job(spark, f"{data_dir}/sf0.001")
    assert "ReadSchema: struct<amount:decimal(18,2)>" in plan_text(df)


def test_snapshot_cutoff_reaches_the_scan(spark, data_dir):
    df = claims.suspicious_claims_as_of_job(spark, f"{data_dir}/sf0.001")
    assert "LessThanOrEqual(created_at" in plan_text(df)


def test_synonym_lookup_is_broadcast(spark, data_dir):
    df = synonyms.order_synonyms_job(spark, f"{data_dir}/sf0.001")
    assert "BroadcastHashJoin" in plan_text(df) or "BroadcastExchange" in plan_text(df)


def test_violation_labels_do_not_shuffle_the_claims(spark, data_dir):
    text = plan_text(claims.claim_violations_job(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in text
    assert "Exchange hashpartitioning(id" not in text


def test_pair_rows_are_keyed_once(spark, data_dir):
    text = plan_text(detection.duplicate_orders_job(spark, f"{data_dir}/sf0.001"))
    assert "Exchange hashpartitioning(order_id" not in text
    assert text.count("FileScan parquet") + text.count("Scan parquet") <= 2
