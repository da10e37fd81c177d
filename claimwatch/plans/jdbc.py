"""Jobs against the relational claims table over JDBC.

They take the connection explicitly: a URL, the table name and driver properties
(``user``, ``password``, ``driver``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimwatch.session import materialize
from claimwatch.sources.jdbc import orders_as_claims, read_claims_jdbc, write_claims_jdbc
from claimwatch.sources.tables import read_table


def claims_jdbc_scan_job(spark: SparkSession, url: str, table: str,
                         props: Mapping[str, str], fetch_size: int = 1024,
                         partitioning: Mapping | None = None) -> DataFrame:
    """Every row of the claims table once, typed, whatever the id split."""
    return read_claims_jdbc(spark, url, table, props, fetch_size, partitioning)


def claims_jdbc_append_job(spark: SparkSession, base_dir: str, url: str, table: str,
                           props: Mapping[str, str], batch_size: int = 1000) -> DataFrame:
    """Append the distinct orders as claims; return the rows the append added.

    The rows present before the write are kept in the shared checkpoint folder, so that
    those read back afterwards can be told apart from them. The table has no key: a new
    row counts even where an earlier one has the same id, or equals it altogether.
    """
    def rows() -> DataFrame:
        return read_claims_jdbc(spark, url, table, props).select("id", "patient_id", "amount")

    before = materialize(rows())
    write_claims_jdbc(orders_as_claims(read_table(spark, base_dir, "rx_orders")), url, table,
                      props, batch_size)
    return rows().exceptAll(before)
