"""HL7 archive and topic jobs: decoding, segmenting, parsing and rewriting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.operators import messages as ops
from claimwatch.operators.offsets import offset_ranges
from claimwatch.schemas import MESSAGES
from claimwatch.session import materialize, work_path
from claimwatch.sources.tables import read_table
from claimwatch.sources.versions import latest_version, write_version

# A minimal HL7 2.3 pharmacy order with placeholders for the order's values; segments
# are separated by CR. PID-2 carries the patient key, RXE-2.2 starts with the drug name
# and a space.
DEFAULT_TEMPLATE = "\r".join([
    "MSH|^~\\&|CLAIMWATCH||||{ts}||RDE^O01|{msg_id}|P|2.3",
    "PID||{patient_id}",
    "ORC|NW|{msg_id}",
    "RXE||{msg_id}^{drug} ORDERED",
])


def _archive(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hl7_archive")


def topic_message_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.message_values(read_table(spark, base_dir, "hl7_topic"))


def topic_offset_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ranges of topic offsets that arrived, and those that were lost."""
    return offset_ranges(read_table(spark, base_dir, "hl7_topic"))


def message_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.message_segments(_archive(spark, base_dir))


def normalized_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.normalized_messages(_archive(spark, base_dir))


def message_patient_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.message_patient_ids(_archive(spark, base_dir))


def message_drugs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.message_drugs(_archive(spark, base_dir))


def stripped_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.stripped_messages(_archive(spark, base_dir))


def parse_prescriptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.parse_prescriptions(_archive(spark, base_dir))


def prescription_parse_errors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.parse_errors(_archive(spark, base_dir))


def load_prescriptions(messages: DataFrame, prescriptions_path: str,
                       quarantine_path: str) -> None:
    """Parse messages into the prescriptions table and quarantine the failures.

    Every run writes a new version of both outputs. A bad message never fails the job: it
    lands in the quarantine with msg_id, event_ts, error and its raw value, the only raw text
    that is shuffled or kept.
    """
    failed = F.col("error").isNotNull()
    parsed = materialize(ops.merge_copies(ops.parsed(messages).withColumn("value", F.when(failed, F.col("value")))))
    write_version(parsed.where(~failed).select("msg_id", "event_ts", "patient_id", "drug", "brand"), prescriptions_path)
    write_version(parsed.where(failed).select("msg_id", "event_ts", "error", "value"), quarantine_path)


def hl7_archive_prescriptions_job(spark: SparkSession, base_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Load the archive files with a fixed schema, parse and write both tables."""
    out = out_dir or work_path(spark, "hl7-archive-prescriptions")
    files = spark.read.schema(MESSAGES).parquet(f"{base_dir.rstrip('/')}/hl7_archive.parquet")
    load_prescriptions(files, f"{out}/prescriptions", f"{out}/quarantine")
    return spark.read.parquet(latest_version(spark, f"{out}/prescriptions"))


def render_messages_job(spark: SparkSession, base_dir: str,
                        template: str = DEFAULT_TEMPLATE) -> DataFrame:
    return ops.render_messages(read_table(spark, base_dir, "rx_orders"), template)


def segments_sql(source: str) -> str:
    """CTEs ``segs(msg_id, segment, seg_pos)`` over ``source(msg_id, value)``.

    Lines are numbered, feed-dialect lines lose indentation and a pipe, and a running
    count of segment headers groups continuation lines with the segment they extend.
    """
    return rf"""
lf AS (SELECT msg_id, replace(replace(value, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS text
       FROM {source} WHERE value IS NOT NULL AND NOT regexp_full_match(value, '\s*')),
lines AS (SELECT msg_id, starts_with(text, '|') AS feed,
                 unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS n
          FROM lf),
cleaned AS (SELECT msg_id, n, feed,
                   CASE WHEN feed THEN regexp_replace(line, '^[ \t]*\|', '') ELSE line END AS line
            FROM lines),
marked AS (SELECT *, CASE WHEN NOT feed OR n = 1 THEN 1
                          WHEN regexp_matches(line, '^[A-Z][A-Z0-9][A-Z0-9](\||$)') THEN 1
                          ELSE 0 END AS starts
           FROM cleaned),
grouped AS (SELECT *, sum(starts) OVER (PARTITION BY msg_id ORDER BY n) AS grp FROM marked),
joined AS (SELECT msg_id, grp, string_agg(line, '' ORDER BY n) AS segment
           FROM grouped GROUP BY msg_id, grp),
segs AS (SELECT msg_id, segment, row_number() OVER (PARTITION BY msg_id ORDER BY grp) AS seg_pos
         FROM joined WHERE segment <> '')"""


def first_segment_sql(seg_type: str) -> str:
    return (f"SELECT msg_id, arg_min(segment, seg_pos) AS seg FROM segs "
            f"WHERE left(segment, 3) = '{seg_type}' GROUP BY msg_id")


_PATIENT_SQL = ("coalesce(nullif(split_part(split_part(pid.seg, '|', 3), '^', 1), ''), "
                "nullif(split_part(split_part(pid.seg, '|', 4), '^', 1), ''))")
_DRUG_SQL = ("nullif(regexp_extract(split_part(split_part(rxe.seg, '|', 3), '^', 2), "
             "'^[A-Za-z]+'), '')")
_BRAND_SQL = r"nullif(regexp_extract(split_part(rxe.seg, '|', 3), '\(([A-Za-z]+)\)', 1), '')"

def parsed_sql(messages_sql: str) -> str:
    """Parsed prescriptions over ``messages_sql`` (msg_id, value and any other columns)."""
    return f"""
WITH m AS ({messages_sql}),
{segments_sql('m')},
pid AS ({first_segment_sql('PID')}),
rxe AS ({first_segment_sql('RXE')}),
p AS (SELECT m.*, {_PATIENT_SQL} AS patient_id, {_DRUG_SQL} AS drug, {_BRAND_SQL} AS brand
      FROM m LEFT JOIN pid USING (msg_id) LEFT JOIN rxe USING (msg_id))
SELECT *, CASE WHEN value IS NULL OR regexp_full_match(value, '\\s*') THEN 'empty_message'
               WHEN patient_id IS NULL THEN 'missing_patient_id'
               WHEN drug IS NULL THEN 'missing_drug' END AS error
FROM p
"""


_PARSED_SQL = parsed_sql("SELECT DISTINCT msg_id, event_ts, value FROM hl7_archive")

# Topic records with the payload decoded, one row per record, and the record's text id.
TOPIC_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp" AS event_ts,
       CASE WHEN value IS NOT NULL AND try(decode(value)) IS NOT NULL THEN decode(value) END AS value,
       topic || ':' || "partition"::VARCHAR || ':' || "offset"::VARCHAR AS msg_id
FROM hl7_topic
"""

TOPIC_MESSAGE_VALUES_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp" AS event_ts,
       CASE WHEN value IS NOT NULL AND try(decode(value)) IS NOT NULL THEN decode(value) END AS value
FROM hl7_topic
"""

MESSAGE_SEGMENTS_SQL = f"""
WITH m AS (SELECT DISTINCT msg_id, value FROM hl7_archive),
{segments_sql('m')}
SELECT msg_id, seg_pos::INTEGER AS seg_pos, left(segment, 3) AS seg_type, segment,
       string_split(segment, '|') AS fields
FROM segs
"""

NORMALIZED_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT msg_id, value FROM hl7_archive),
{segments_sql('m')}
SELECT m.msg_id,
       CASE WHEN m.value IS NOT NULL
            THEN coalesce(string_agg(s.segment, chr(13) ORDER BY s.seg_pos), '') END AS value
FROM m LEFT JOIN segs s USING (msg_id)
GROUP BY m.msg_id, m.value
"""

MESSAGE_PATIENT_IDS_SQL = f"SELECT msg_id, patient_id FROM ({_PARSED_SQL})"

MESSAGE_DRUGS_SQL = f"SELECT msg_id, drug, brand FROM ({_PARSED_SQL})"

PARSE_PRESCRIPTIONS_SQL = (
    f"SELECT msg_id, event_ts, patient_id, drug, brand, error FROM ({_PARSED_SQL})")

PRESCRIPTION_PARSE_ERRORS_SQL = (
    f"SELECT msg_id, error, value FROM ({_PARSED_SQL}) WHERE error IS NOT NULL")

HL7_ARCHIVE_PRESCRIPTIONS_SQL = (
    f"SELECT msg_id, event_ts, patient_id, drug, brand FROM ({_PARSED_SQL}) WHERE error IS NULL")

STRIPPED_MESSAGES_SQL = r"""
SELECT DISTINCT msg_id, regexp_replace(value, '[|^~\\&]', '', 'g') AS value FROM hl7_archive
"""

RENDER_MESSAGES_SQL = """
WITH o AS (SELECT DISTINCT order_id, ordered_at, patient_id, drug FROM rx_orders
           WHERE drug IS NOT NULL)
SELECT order_id AS msg_id, ordered_at AS event_ts,
       'MSH|^~\\&|CLAIMWATCH||||' || strftime(ordered_at, '%Y%m%d%H%M%S')
       || '||RDE^O01|' || order_id::VARCHAR || '|P|2.3' || chr(13)
       || 'PID||' || printf('%07d', patient_id) || chr(13)
       || 'ORC|NW|' || order_id::VARCHAR || chr(13)
       || 'RXE||' || order_id::VARCHAR || '^' || drug || ' ORDERED' AS value
FROM o
"""

TOPIC_OFFSET_GAPS_SQL = """
WITH r AS (SELECT topic, partition, "offset" AS o, min(timestamp) AS ts FROM hl7_topic GROUP BY ALL),
     n AS (SELECT *, o - row_number() OVER (PARTITION BY topic, partition ORDER BY o) AS run FROM r),
     g AS (SELECT topic, partition, min(o) AS first_offset, max(o) AS last_offset, true AS arrived,
                  arg_min(ts, o) AS first_ts, arg_max(ts, o) AS last_ts FROM n GROUP BY topic, partition, run),
     l AS (SELECT *, lead(first_offset) OVER (PARTITION BY topic, partition ORDER BY first_offset) AS next FROM g)
SELECT * FROM g
UNION ALL
SELECT topic, partition, last_offset + 1, next - 1, false, NULL, NULL FROM l WHERE next IS NOT NULL
"""
