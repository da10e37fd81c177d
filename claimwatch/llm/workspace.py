"""Intermediate tables of one job, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwatch.session import work_path


class Workspace:
    """Parquet tables that a job writes once and reads several times.

    Writing cuts the lineage: a task rerun after a lost executor reads the files again
    instead of recomputing them. The tables go when the job removes them or, since a
    lazily evaluated result may still read them, when the Spark driver ends.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = work_path(spark, name)

    def _hadoop_path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        path, files = self._hadoop_path(name)
        files.deleteOnExit(path)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def remove(self, name: str) -> None:
        """Delete a table that this workspace wrote and no later step reads."""
        path, files = self._hadoop_path(name)
        files.delete(path, True)
