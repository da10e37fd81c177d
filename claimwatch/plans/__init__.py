"""End-to-end jobs over a folder of parquet tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``<base_dir>/<table>.parquet`` and returns its result as a DataFrame. Jobs that
write outputs put them under the session's shared folder (``spark.checkpoint.dir``)
unless a path is given, and return what they wrote, read back.

Where a job's result can be stated in SQL, the module holds that SQL as a
``*_SQL`` constant over views named after the tables; the tests run it in DuckDB and
compare.
"""
