"""Each job against the SQL that states its result, run in DuckDB over the same tables."""

import pytest

from claimwatch.plans import claims, detection, feed, messages, patients, streams, synonyms
from compare import diff, duck_connection, duck_rows, spark_rows

CASES = [
    (claims, "claim_stats"), (claims, "claim_threshold"), (claims, "claims_above_threshold"),
    (claims, "suspicious_claims"), (claims, "claim_violations"), (claims, "claims_quarantine"),
    (claims, "valid_suspicious_claims"), (claims, "suspicious_claims_as_of"),
    (claims, "suspicious_claims_report"),
    (synonyms, "synonym_sets"), (synonyms, "drug_vocabulary"), (synonyms, "drug_alternatives"),
    (synonyms, "order_synonyms"), (synonyms, "synonym_table_validation"),
    (synonyms, "patient_keys"),
    (messages, "topic_message_values"), (messages, "message_segments"),
    (messages, "normalized_messages"), (messages, "message_patient_ids"),
    (messages, "message_drugs"), (messages, "stripped_messages"),
    (messages, "parse_prescriptions"), (messages, "prescription_parse_errors"),
    (messages, "hl7_archive_prescriptions"), (messages, "render_messages"),
    (detection, "duplicate_prescriptions"), (detection, "duplicate_orders"),
    (detection, "marked_claims"), (detection, "inject_expensive_claims"),
    (detection, "expensive_claim_recall"), (detection, "alias_rewritten_messages"),
    (detection, "inject_alias_duplicates"),
    (detection, "claim_refill_pairs"), (synonyms, "synonym_coverage_gaps"),
    (synonyms, "misspelt_drug_names"),
    (patients, "claims_orders_reconciliation"), (patients, "suspicious_patients"),
    (messages, "topic_offset_gaps"), (patients, "claim_order_matches"),
    (patients, "concurrent_prescriptions"), (patients, "order_price_outliers"), (claims, "report_changes"),
    (patients, "doctor_shopping"), (streams, "order_episodes"),
    (feed, "publish_messages"), (feed, "claims_feed_fan_out"),
    (streams, "message_stream_preview"), (streams, "prescription_stream"),
    (streams, "duplicate_prescription_alerts"), (streams, "topic_archive"),
    (streams, "suspicious_claims_stream"),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module, name", CASES, ids=[c[1] for c in CASES])
def test_job_equals_result_sql(spark, data_dir, folder, module, name):
    base = f"{data_dir}/{folder}"
    got = spark_rows(getattr(module, f"{name}_job")(spark, base))
    expected = duck_rows(duck_connection(base), getattr(module, f"{name.upper()}_SQL"))
    assert not diff(got, expected)
