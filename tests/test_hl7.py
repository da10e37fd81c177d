import pytest
from pyspark.sql import functions as F

from claimwatch.functions import hl7
from claimwatch.operators import messages as ops
from claimwatch.plans.messages import DEFAULT_TEMPLATE
from claimwatch.schemas import MESSAGES, RX_ORDERS

CR, LF = "\r", "\n"

# Made-up message fragments for the test, with the record each must parse to.
PARSE_CASES = [
    (f"PID||0000042^X|777{CR}RXE|1|9^Norco 5MG(EXBRAND)", "0000042", "Norco", "EXBRAND", None),
    (f"PID|||777{CR}RXE|1|9^Norco 5MG", "777", "Norco", None, None),
    ("RXE|1|9^Norco 5MG", None, "Norco", None, "missing_patient_id"),
    ("PID||0000042", "0000042", None, None, "missing_drug"),
    (f"PID||0000042{CR}RXE||(EXBRAND)|40", "0000042", None, "EXBRAND", "missing_drug"),
    ("ADT|1|a^b", None, None, None, "missing_patient_id"),
    ("", None, None, None, "empty_message"),
    (" \t\r\n", None, None, None, "empty_message"),
    (None, None, None, None, "empty_message"),
    (f"PID||2147483647{CR}{LF}RXE|1|9^Adol 5MG{CR}{LF}RXE|1|9^Hycet 5MG", "2147483647", "Adol", None, None),
    (f"PID||0000042{CR}RXE|1|9^ Norco 5MG", "0000042", None, None, "missing_drug"),
]


def messages_df(spark, values):
    return spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], MESSAGES)


def test_parse_cases(spark):
    df = messages_df(spark, [c[0] for c in PARSE_CASES])
    got = {r.msg_id: (r.patient_id, r.drug, r.brand, r.error)
           for r in ops.parse_prescriptions(df).collect()}
    assert [got[i] for i in range(len(PARSE_CASES))] == [c[1:] for c in PARSE_CASES]


# A made-up pharmacy order for the test, in the standard CR-separated form.
STANDARD = CR.join([
    "MSH|^~\\&|TESTS||||20260101120000||RDE^O01|7|P|2.3",
    "PID||0004242|||Doe^Kim||20010203",
    "RXE||55^Adolor CAPSULE(EXBRAND)|2",
    "NTE|1||A \\T\\ B",
]) + CR

# The same message in the feed dialect: LF line ends, a leading pipe, indentation
# from the second line on, and wraps inside PID-7 and RXE-2.
FEED = LF.join([
    "|MSH|^~\\&|TESTS||||20260101120000||RDE^O01|7|P|2.3",
    "       |PID||0004242|||Doe^Kim||2001",
    "       |0203",
    "       |RXE||55^Adolor CAPSULE",
    "       |(EXBRAND)|2",
    "       |NTE|1||A \\T\\ B",
])


def test_both_dialects_give_identical_segments(spark):
    df = messages_df(spark, [STANDARD, FEED, STANDARD.replace(CR, CR + LF)])
    rows = ops.message_segments(df).collect()
    by_msg = {}
    for r in rows:
        by_msg.setdefault(r.msg_id, []).append((r.seg_pos, r.seg_type, r.segment, tuple(r.fields)))
    assert by_msg[0] == by_msg[1] == by_msg[2]
    assert [s[1] for s in by_msg[0]] == ["MSH", "PID", "RXE", "NTE"]
    assert by_msg[0][2][3][2] == "55^Adolor CAPSULE(EXBRAND)"


def test_normalize_is_idempotent_and_dialect_free(spark):
    df = messages_df(spark, [STANDARD, FEED, None, "  "])
    once = {r.msg_id: r.value for r in ops.normalized_messages(df).collect()}
    assert once[0] == once[1] == STANDARD[:-1]
    assert once[2] is None and once[3] == ""
    twice = {r.msg_id: r.value for r in ops.normalized_messages(
        spark.createDataFrame([(k, None, v) for k, v in once.items()], MESSAGES)).collect()}
    assert twice == once


def test_strip_delimiters(spark):
    df = messages_df(spark, ["A|b^c~d\\e&f\rÄ", None])
    got = {r.msg_id: r.value for r in ops.stripped_messages(df).collect()}
    assert got == {0: "Abcdef\rÄ", 1: None}


def test_decode_payload_rejects_invalid_utf8(spark):
    df = spark.createDataFrame([(bytearray(b"ok \xc3\x87"),), (bytearray(b"\xff\xfe"),), (None,)],
                               "value binary")
    got = [r.v for r in df.select(hl7.decode_payload(F.col("value")).alias("v")).collect()]
    assert got == ["ok Ç", None, None]


def test_render_then_parse_returns_inputs(spark):
    from datetime import datetime

    orders = spark.createDataFrame([
        (1, datetime(2026, 1, 2, 3, 4, 5), 42, "Norco", 1.0),
        (1, datetime(2026, 1, 2, 3, 4, 5), 42, "Norco", 1.0),
        (2, datetime(2026, 1, 2, 3, 4, 5), 123456789, "Adol", 1.0),
        (3, datetime(2026, 1, 2, 3, 4, 5), 7, None, 1.0)], RX_ORDERS)
    rendered = ops.render_messages(orders, DEFAULT_TEMPLATE)
    assert rendered.count() == 2
    assert "20260102030405" in rendered.where("msg_id = 1").first().value
    got = {(r.msg_id, r.patient_id, r.drug, r.error)
           for r in ops.parse_prescriptions(rendered).collect()}
    assert got == {(1, "0000042", "Norco", None), (2, "123456789", "Adol", None)}


@pytest.mark.parametrize("dialect", ["standard", "feed"])
def test_alias_rewrites_only_the_first_rxe_drug(spark, dialect):
    # A made-up order whose patient name and note contain the drug's name as well.
    text = (STANDARD if dialect == "standard" else FEED).replace("Doe^Kim", "Adolor^Kim")
    text = text.replace("A \\T\\ B", "Adolor") + CR + "RXE|2|9^Adolor 5MG"
    synonyms = spark.createDataFrame([("Adolor", "g"), ("Hycetol", "g")], "drug string, drug_group string")
    row = ops.alias_rewritten_messages(messages_df(spark, [text]), synonyms).first()
    assert (row.drug, row.alias) == ("Adolor", "Hycetol")
    assert row.value == text.replace("55^Adolor", "55^Hycetol")
    parsed = ops.parse_prescriptions(messages_df(spark, [row.value])).first()
    assert (parsed.patient_id, parsed.drug) == ("0004242", "Hycetol")


def test_alias_absent_without_alternatives(spark):
    synonyms = spark.createDataFrame([("Adolor", "g"), ("Other", "h")], "drug string, drug_group string")
    row = ops.alias_rewritten_messages(messages_df(spark, [STANDARD]), synonyms).first()
    assert row.alias is None and row.value == STANDARD


def test_unicode_line_separators_are_text(spark):
    # A made-up note holding a Unicode line separator followed by segment-like text.
    text = f"NTE|1||see\u2028PID||9999999\rPID||0000042\rRXE|1|9^Norco 5MG"
    row = ops.parse_prescriptions(messages_df(spark, [text, "|" + text.replace(CR, LF + "       |")])).collect()
    assert {(r.patient_id, r.drug) for r in row} == {("0000042", "Norco")}


def test_rewrite_never_reaches_a_later_rxe(spark):
    # A made-up message whose first RXE has no drug component and whose second has one.
    text = f"PID||0000042{CR}RXE|1|55|2{CR}RXE|2|9^Adolor 5MG"
    df = messages_df(spark, [text, "|" + text.replace(CR, LF + "       |")])
    got = [r.v for r in df.select(hl7.replace_first_drug(F.col("value"), F.lit("Hycetol")).alias("v"))
           .orderBy("msg_id").collect()]
    assert got == [text, "|" + text.replace(CR, LF + "       |")]


def test_hl7_time_is_utc_in_any_session_zone(spark):
    from datetime import datetime, timezone

    # In New York, 02:25 is skipped on the first date, and 01:30 comes twice on the second.
    instants = [datetime(2026, 3, 8, 2, 25, 50, tzinfo=timezone.utc),
                *[datetime(2026, 11, 1, hour, 30, tzinfo=timezone.utc) for hour in (1, 5, 6)]]
    df = spark.createDataFrame([(instant,) for instant in instants], "ts timestamp")
    expected = [instant.strftime("%Y%m%d%H%M%S") for instant in instants]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [row[0] for row in df.select(hl7.hl7_timestamp(F.col("ts"))).collect()] == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


FEED_ORDERS = {
    "very long first field": "|PID||0000042\n   |RXE|" + "x" * 100_000 + "|9^Alpha 5MG",
    "wrap inside the name": "|PID||0000042\n   |RXE|1|9^Al\n   |pha 5MG",
    "wrap without a pipe": "|PID||0000042\n   |RXE|1|9\n^Al\npha 5MG",
    "bare carriage returns": "|PID||0000042\r   |RXE|1\r   |2|9^Alpha 5MG\r   |NTE|1||Alpha",
}


@pytest.mark.parametrize("case", FEED_ORDERS)
def test_feed_orders_parse_to_the_alias_after_rewriting(spark, case):
    # Made-up orders in the feed dialect.
    df = messages_df(spark, [FEED_ORDERS[case]])
    assert ops.parse_prescriptions(df).first().drug == "Alpha"
    rewritten = df.withColumn("value", hl7.replace_first_drug(F.col("value"), F.lit("Alfa")))
    assert ops.parse_prescriptions(rewritten).first().drug == "Alfa"
