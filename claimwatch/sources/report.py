"""CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimwatch.sources.versions import hide_earlier, new_version


def write_report(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write comma-separated files with a header line as the new report; return its folder.

    ``single_file`` writes one part file, as report readers expect. That is
    the price of one file: the flagged rows, already filtered in parallel, are sorted and
    written by a single task. An empty frame gives a header-only file.
    Readers of ``path`` see this report alone; earlier ones stay on disk under other names.
    """
    folder = new_version(path)
    out = df.coalesce(1) if single_file else df
    out.write.option("header", True).option("sep", ",").option("emptyValue", "").csv(folder)
    hide_earlier(df.sparkSession, folder)
    return folder
