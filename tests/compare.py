"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

PROJECT_TABLES = ("claims", "rx_orders", "hl7_topic", "hl7_archive", "drug_synonyms")


def duck_connection(base_dir: str, tables=PROJECT_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(
            decimal.Decimal("0.000001")).normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def diff(spark_result: list[tuple], duck_result: list[tuple], show: int = 5) -> str:
    a, b = Counter(spark_result), Counter(duck_result)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:show]}; "
            f"{sum(only_b.values())} rows only in DuckDB, e.g. {list(only_b)[:show]}")
