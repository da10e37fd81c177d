"""HL7 message tables: decoding, segmenting, parsing and rewriting.

Messages are rows of ``msg_id, event_ts, value``; topic records use the broker layout
``key, value, topic, partition, offset, timestamp``. Rows repeating an identity are
copies of one message. Each operator parses per row with native expressions (no UDF,
no shuffle) and merges copies afterwards, so only the small parsed columns are
shuffled when the raw text is not needed downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.functions import hl7
from claimwatch.functions.amounts import patient_key
from claimwatch.functions.hashing import portable_hash
from claimwatch.operators.synonyms import with_alternatives

RECORD_ID = ("topic", "partition", "offset")


def merge_copies(df: DataFrame) -> DataFrame:
    """Merge rows that repeat an identity (a msg_id, a record's topic position).

    Such rows are whole copies (a redelivered record, a file loaded twice), so they
    are merged as whole rows: a hash aggregate with partial merging before the
    shuffle, where keeping one row per key would need a sort-based aggregate for
    text columns. Select only the columns needed before calling.
    """
    return df.distinct()


def message_values(records: DataFrame) -> DataFrame:
    """Topic records as text messages: identity, record time and UTF-8 value.

    The key is dropped. A null or invalid UTF-8 payload gives a null value; every
    character of a valid one is kept.
    """
    return merge_copies(records.select(
        *RECORD_ID, F.col("timestamp").alias("event_ts"),
        hl7.decode_payload(F.col("value")).alias("value")))


def message_segments(messages: DataFrame) -> DataFrame:
    """One row per segment: msg_id, seg_pos (from 1), seg_type, segment, fields."""
    exploded = merge_copies(messages.select("msg_id", "value")).select(
        "msg_id", F.posexplode(hl7.segments(F.col("value"))).alias("pos", "segment"))
    return exploded.select(
        "msg_id", (F.col("pos") + 1).cast("int").alias("seg_pos"),
        hl7.segment_type(F.col("segment")).alias("seg_type"), "segment",
        F.split(F.col("segment"), r"\|", -1).alias("fields"))


def normalized_messages(messages: DataFrame) -> DataFrame:
    """Messages in standard form: segments joined by single CRs, no trailing CR."""
    value = F.col("value")
    return merge_copies(messages.select(
        "msg_id", F.when(value.isNotNull(), F.array_join(hl7.segments(value), "\r"))
        .alias("value")))


def _with_text(df: DataFrame) -> DataFrame:
    # Normalize each message once; the parsed fields below all read this column.
    return df.withColumn("_text", hl7.normalized_text(F.col("value")))


def with_patient_id(messages: DataFrame) -> DataFrame:
    """Add ``patient_id``: PID-2.1 of the first PID, else PID-3.1."""
    return (_with_text(messages)
            .withColumn("patient_id", hl7.patient_id(F.col("_text"))).drop("_text"))


def with_drug(messages: DataFrame) -> DataFrame:
    """Add ``drug`` (leading letters of RXE-2.2) and ``brand`` (parenthesised letters)."""
    text = F.col("_text")
    return (_with_text(messages)
            .withColumn("drug", hl7.drug(text)).withColumn("brand", hl7.brand(text))
            .drop("_text"))


def parsed(messages: DataFrame) -> DataFrame:
    """Per-row parse, keeping every input column: patient_id, drug, brand, error.

    The parsed fields leave through a one-row generator. Catalyst cannot push a
    filter on generator output below the generator, so a later ``error`` or
    ``drug`` filter reads the parsed value instead of parsing the message again.
    """
    text = F.col("_text")
    fields = _with_text(messages).select(
        *messages.columns, hl7.patient_id(text).alias("_patient"),
        hl7.drug(text).alias("_drug"), hl7.brand(text).alias("_brand"))
    record = F.struct(
        F.col("_patient").alias("patient_id"), F.col("_drug").alias("drug"),
        F.col("_brand").alias("brand"),
        hl7.parse_error(F.col("value"), F.col("_patient"), F.col("_drug")).alias("error"))
    return fields.select(*messages.columns, F.inline(F.array(record)))


PRESCRIPTION_COLUMNS = ("msg_id", "event_ts", "patient_id", "drug", "brand", "error")


def parse_prescriptions(messages: DataFrame, key=("msg_id",)) -> DataFrame:
    """One prescription record per message; a bad message gets an ``error`` value.

    ``key`` names the identity columns (``msg_id`` for archives, the record id for
    topics). Copies are merged after parsing, so the raw text is never shuffled.
    """
    out = parsed(messages).select(*key, *[c for c in PRESCRIPTION_COLUMNS if c not in key])
    return merge_copies(out)


def parse_errors(messages: DataFrame) -> DataFrame:
    """Messages that yield no prescription: msg_id, error and the raw value."""
    bad = parsed(messages).where(F.col("error").isNotNull())
    return merge_copies(bad.select("msg_id", "error", "value"))


def message_patient_ids(messages: DataFrame) -> DataFrame:
    """One row per message: msg_id and its patient id."""
    return merge_copies(with_patient_id(messages.select("msg_id", "value"))
                           .select("msg_id", "patient_id"))


def message_drugs(messages: DataFrame) -> DataFrame:
    """One row per message: msg_id, its drug name and brand."""
    return merge_copies(with_drug(messages.select("msg_id", "value"))
                           .select("msg_id", "drug", "brand"))


def stripped_messages(messages: DataFrame) -> DataFrame:
    """Messages with the five HL7 delimiter characters deleted."""
    return merge_copies(messages.select(
        "msg_id", hl7.strip_delimiters(F.col("value")).alias("value")))


def render_orders(orders: DataFrame, template: str) -> DataFrame:
    """Rendered orders with their patient key: msg_id, event_ts, patient_key, value."""
    once = merge_copies(orders.where(F.col("drug").isNotNull()))
    key = patient_key(F.col("patient_id"))
    return once.select(
        F.col("order_id").alias("msg_id"), F.col("ordered_at").alias("event_ts"),
        key.alias("patient_key"),
        hl7.fill_template(template, F.col("order_id"), F.col("ordered_at"), key,
                          F.col("drug")).alias("value"))


def render_messages(orders: DataFrame, template: str) -> DataFrame:
    """Pharmacy orders as HL7 text: msg_id = order_id, event_ts = ordered_at, value.

    Orders sharing an order_id are one order; orders without a drug are skipped.
    """
    return render_orders(orders, template).drop("patient_key")


def with_alias(messages: DataFrame, synonyms: DataFrame, seed: str = "42") -> DataFrame:
    """Add ``drug`` and ``alias``, and rewrite ``value`` to name the drug by its alias.

    The alias is alternative number ``h(seed + ':alias', msg_id) mod n`` of the drug's
    ``n`` other accepted names, sorted by code point. Only RXE-2.2 of the first RXE
    changes. Without alternatives the alias is null and the value stays.
    """
    drugs = with_drug(messages).drop("brand")
    alts = with_alternatives(drugs, synonyms).drop("drug_group")
    n = F.size("alternatives")
    pick = (portable_hash(f"{seed}:alias", F.col("msg_id")) % n + 1).cast("int")
    alias = F.when(F.col("drug").isNotNull() & (n > 0), F.element_at("alternatives", pick))
    return (alts.withColumn("alias", alias).drop("alternatives")
            .withColumn("value", F.when(F.col("alias").isNotNull(),
                                        hl7.replace_first_drug(F.col("value"), F.col("alias")))
                        .otherwise(F.col("value"))))


def alias_rewritten_messages(messages: DataFrame, synonyms: DataFrame,
                             seed: str = "42") -> DataFrame:
    """One row per message: msg_id, drug, alias and the rewritten value."""
    once = merge_copies(messages.select("msg_id", "value"))
    return with_alias(once, synonyms, seed).select("msg_id", "drug", "alias", "value")
