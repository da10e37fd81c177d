"""Outputs that a rerun replaces without deleting anything.

Each run writes a folder ``version=<time>`` of its own under the output's path. When it is
complete, earlier versions get a name that Spark's readers skip, ``_old-<time>``, so reading
the path gives the new output alone. A wrong path therefore costs no data, and old versions can
be cleaned up by whoever owns the folder.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def new_version(path: str) -> str:
    """The folder for this run's output under ``path``."""
    return f"{path.rstrip('/')}/version={time.time_ns()}"


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the last output under ``path`` that was written to its end."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*/_SUCCESS")
    found = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished)
    folders = [status.getPath().getParent().toString() for status in found or []]
    if not folders:
        raise FileNotFoundError(f"no finished output under {path}")
    return max(folders)


def hide_earlier(spark: SparkSession, version: str) -> list[str]:
    """Rename the finished versions before this one so that readers skip them; return their new names."""
    own = spark._jvm.org.apache.hadoop.fs.Path(version)
    files = own.getFileSystem(spark._jsc.hadoopConfiguration())
    hidden = []
    for status in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(own.getParent(), "version=*/_SUCCESS")) or []:
        folder = status.getPath().getParent()
        number = folder.getName().removeprefix("version=")
        if number.isdecimal() and int(number) < int(own.getName().removeprefix("version=")):
            renamed = spark._jvm.org.apache.hadoop.fs.Path(folder.getParent(), f"_old-{number}")
            if not files.rename(folder, renamed):
                raise OSError(f"could not rename {folder} to {renamed}")
            hidden.append(renamed.toString())
    return hidden


def write_version(df: DataFrame, path: str) -> str:
    """Write a table as the only version that readers of ``path`` see; return its folder."""
    version = new_version(path)
    df.write.parquet(version)
    hide_earlier(df.sparkSession, version)
    return version
