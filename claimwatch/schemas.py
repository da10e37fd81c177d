"""Schemas of the tables the jobs read and write."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DecimalType, FloatType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

AMOUNT = DecimalType(18, 2)

CLAIMS = StructType([
    StructField("id", LongType()),
    StructField("patient_id", LongType()),
    StructField("amount", AMOUNT),
    StructField("created_at", TimestampType()),
])

CLAIM_REPORT = StructType([
    StructField("id", LongType()),
    StructField("patient_id", LongType()),
    StructField("amt", StringType()),
    StructField("flagged", StringType()),
])

RX_ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("ordered_at", TimestampType()),
    StructField("patient_id", LongType()),
    StructField("drug", StringType()),
    StructField("amount", FloatType()),
])

# Message-broker record layout, used both for the live topic and for files that
# stand in for it offline.
TOPIC_RECORDS = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

MESSAGES = StructType([
    StructField("msg_id", LongType()),
    StructField("event_ts", TimestampType()),
    StructField("value", StringType()),
])

SYNONYMS = StructType([
    StructField("drug", StringType()),
    StructField("drug_group", StringType()),
])

SEGMENTS = StructType([
    StructField("msg_id", LongType()),
    StructField("seg_pos", IntegerType()),
    StructField("seg_type", StringType()),
    StructField("segment", StringType()),
    StructField("fields", ArrayType(StringType())),
])

INJECTED = StructField("injected", BooleanType())
