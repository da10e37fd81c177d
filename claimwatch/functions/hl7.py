"""HL7 v2 message text as native column expressions.

Two dialects are read:

* standard: segments separated by CR (or CRLF, or LF);
* feed: text that starts with ``|``. Every line starts with indentation and one pipe,
  lines end in LF, and long segments wrap onto a new line in mid-field.

Both normalize to the same list of segments. Field ``n`` of a segment is the ``n``-th
``|``-separated part after the segment type; component ``k`` of a field is its ``k``-th
``^``-separated part. Escape sequences are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five default HL7 v2 delimiters: field, component, repetition, escape, subcomponent.
DELIMITERS = "|^~\\&"

_LINE_END = r"\r\n?"
# Feed dialect: indentation and one pipe at the start of each line.
_FEED_LINE_PREFIX = r"(?dm)^[ \t]*\|"
# Feed dialect: a line break not followed by a segment header (three characters,
# an upper-case letter then upper-case letters or digits, then a pipe or line end)
# is a wrap inside a field, so the lines are joined without a separator.
_WRAP = r"\n(?![A-Z][A-Z0-9]{2}(?:\||\n|\z))"
_BLANK = r"\A\s*\z"
_LETTERS_AT_START = r"^[A-Za-z]+"
_BRAND = r"\(([A-Za-z]+)\)"


def decode_payload(payload: Column) -> Column:
    """Binary payload as UTF-8 text; null when null or not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def is_blank(value: Column) -> Column:
    """Null, empty or only white space."""
    return value.isNull() | value.rlike(_BLANK)


def normalized_text(value: Column) -> Column:
    """Message text with one segment per LF-separated line, wraps rejoined.

    Empty lines may remain; :func:`segments` drops them.
    """
    lf = F.regexp_replace(value, _LINE_END, "\n")
    feed = F.regexp_replace(F.regexp_replace(lf, _FEED_LINE_PREFIX, ""), _WRAP, "")
    return F.when(lf.startswith("|"), feed).otherwise(lf)


def segments(value: Column) -> Column:
    """Array of the message's segments in order; empty for a null or blank message."""
    lines = F.split(normalized_text(value), "\n", -1)
    return F.when(is_blank(value), F.array().cast("array<string>")).otherwise(
        F.array_remove(lines, ""))


def _nonempty(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def segment_type(segment: Column) -> Column:
    return F.substring(segment, 1, 3)


def first_segment(text: Column, seg_type: str) -> Column:
    """The first segment of the given type in normalized text, or null.

    Normalized text holds one segment per line, so this is the first line that starts
    with the type: one regular-expression search, no array.
    """
    return _nonempty(F.regexp_extract(text, rf"(?dm)^({seg_type}[^\n]*)", 1))


def field(segment: Column, n: int) -> Column:
    """Field ``n`` (1-based, after the type); empty text when absent."""
    return F.split_part(segment, F.lit("|"), F.lit(n + 1))


def component(value: Column, k: int) -> Column:
    """Component ``k`` (1-based) of a field; empty text when absent."""
    return F.split_part(value, F.lit("^"), F.lit(k))


def patient_id(text: Column) -> Column:
    """PID-2.1 of the first PID, else PID-3.1, as text; null when both are empty.

    ``text`` is the output of :func:`normalized_text`.
    """
    pid = first_segment(text, "PID")
    return F.coalesce(_nonempty(component(field(pid, 2), 1)),
                      _nonempty(component(field(pid, 3), 1)))


def drug(text: Column) -> Column:
    """Leading ASCII letters of RXE-2.2 of the first RXE, case kept; null if none."""
    rxe2 = field(first_segment(text, "RXE"), 2)
    return _nonempty(F.regexp_extract(component(rxe2, 2), _LETTERS_AT_START, 0))


def brand(text: Column) -> Column:
    """Letters of the first parenthesised run of letters in RXE-2 of the first RXE."""
    rxe2 = field(first_segment(text, "RXE"), 2)
    return _nonempty(F.regexp_extract(rxe2, _BRAND, 1))


def doctor(text: Column) -> Column:
    """PV1-7.1 of the first PV1, the attending doctor's id; null when empty."""
    return _nonempty(component(field(first_segment(text, "PV1"), 7), 1))


def parse_error(value: Column, patient: Column, drug_name: Column) -> Column:
    """The first problem that applies, or null for a usable message."""
    return (F.when(is_blank(value), F.lit("empty_message"))
            .when(patient.isNull(), F.lit("missing_patient_id"))
            .when(drug_name.isNull(), F.lit("missing_drug")))


def strip_delimiters(value: Column) -> Column:
    """Delete the five delimiter characters; everything else stays in place."""
    return F.translate(value, DELIMITERS, "")


def hl7_timestamp(ts: Column) -> Column:
    """Timestamp as HL7 ``yyyyMMddHHmmss`` in UTC, whatever the session time zone.

    The UTC wall time is counted from the epoch without a zone, so it never passes
    through the session zone, where a clock change would move it.
    """
    since_epoch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(ts))
    utc_text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch).cast("string")
    return F.regexp_replace(F.substring(utc_text, 1, 19), "[^0-9]", "")


def fill_template(template: str, msg_id: Column, ts: Column, patient: Column,
                  drug_name: Column) -> Column:
    """Replace ``{msg_id}``, ``{ts}``, ``{patient_id}`` and ``{drug}`` in ``template``.

    The drug goes in last, so placeholder-like text in a drug name stays literal.
    """
    text = F.lit(template)
    for placeholder, value in (("{msg_id}", msg_id.cast("string")),
                               ("{ts}", hl7_timestamp(ts)),
                               ("{patient_id}", patient),
                               ("{drug}", drug_name)):
        text = F.replace(text, F.lit(placeholder), value)
    return text


# Locating RXE-2.2 of the first RXE segment in raw text, for in-place rewriting.
# Group 1 runs from the start of the text to the start of the drug name; no earlier
# line may begin an RXE segment. In the feed dialect a line break, with the next line's
# indentation and pipe if it has them, is a wrap unless a segment header follows; wraps
# may lie anywhere in RXE-1, RXE-2 and the drug name. Fields are matched as runs of text
# between wraps, never character by character, so their length is no limit.
_FEED_LINE = r"(?:\r\n?+|\n)(?:[ \t]*\|)?+"
_FEED_WRAP = rf"{_FEED_LINE}(?![A-Z][A-Z0-9]{{2}}(?:\||[\r\n]|\z))"
_STANDARD_RXE_DRUG = (
    r"\A((?:(?![\r\n]RXE)[\s\S])*?(?:\A|[\r\n])RXE[^|\r\n]*\|[^|\r\n]*\|[^|^\r\n]*\^)"
    r"[A-Za-z]+")
_FEED_RXE_DRUG = (
    rf"\A((?:(?!{_FEED_LINE}RXE(?:\||[\r\n]|\z))[\s\S])*?(?:\A[ \t]*\||{_FEED_LINE})RXE"
    rf"\|[^|\r\n]*+(?:{_FEED_WRAP}[^|\r\n]*+)*+\|[^|^\r\n]*+(?:{_FEED_WRAP}[^|^\r\n]*+)*+\^(?:{_FEED_WRAP})*+)"
    rf"[A-Za-z]+(?:{_FEED_WRAP}[A-Za-z]+)*+")


def replace_first_drug(value: Column, new_name: Column) -> Column:
    """Replace the drug name at the start of RXE-2.2 of the first RXE by ``new_name``.

    Only that occurrence changes: the same text in a patient name, a note or a second
    RXE stays. Text without such a drug name is returned unchanged.
    """
    replacement = F.concat(F.lit("$1"), F.regexp_replace(new_name, r"([\\$])", r"\\$1"))
    return F.when(value.startswith("|"),
                  F.regexp_replace(value, _FEED_RXE_DRUG, replacement)
                  ).otherwise(F.regexp_replace(value, _STANDARD_RXE_DRUG, replacement))
