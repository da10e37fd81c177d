"""The JDBC reader and writer, wired against stand-ins that record their options."""

from decimal import Decimal

from claimwatch.sources import jdbc


class RecordingReader:
    def __init__(self, rows):
        self.options, self.rows = {}, rows

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.rows


class SessionWithReader:
    def __init__(self, reader):
        self.read = reader


def test_scan_names_the_table_and_splits_on_id(spark):
    # Made-up rows standing in for the database table, with text columns as a
    # driver might report them.
    rows = spark.createDataFrame([("1", "42", "12.50", "2026-01-01 00:00:00"), (None, "7", "x", None)],
                                 "id string, patient_id string, amount string, created_at string")
    reader = RecordingReader(rows)
    out = jdbc.read_claims_jdbc(SessionWithReader(reader), "jdbc:example://db/claims", "claims",
                                {"user": "reader"}, fetch_size=1024,
                                partitioning={"num_partitions": 4, "lower": 1, "upper": 1000})
    assert reader.options["format"] == "jdbc" and reader.options["dbtable"] == "claims"
    assert "query" not in reader.options
    assert (reader.options["partitionColumn"], reader.options["numPartitions"],
            reader.options["lowerBound"], reader.options["upperBound"]) == ("id", 4, 1, 1000)
    assert reader.options["fetchsize"] == 1024 and reader.options["user"] == "reader"
    got = [(r.id, r.patient_id, r.amount) for r in out.collect()]
    assert got[0] == (1, 42, Decimal("12.50")) and got[1][0] is None and got[1][2] is None
    assert out.where("created_at IS NULL").count() == 1


def test_orders_become_one_claim_each(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/odd/rx_orders.parquet")
    claims = jdbc.orders_as_claims(orders)
    assert claims.columns == ["id", "patient_id", "amount"]
    assert claims.count() == orders.select("order_id").distinct().count()
    assert dict(claims.dtypes)["amount"] == "decimal(18,2)"
