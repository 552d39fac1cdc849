"""Raw text log files as a DataFrame of lines.

``read_log_lines`` is the plain scan: one row per line of a file, a folder or
a glob, with the line terminator (LF, CRLF or a lone CR) removed.  Each row
gets a ``line_id`` unique within the scan, so every report that counts
distinct lines runs on text input unchanged; a physical line is never a
re-delivered copy, so each counts once.  ``logweave.plans.storage.read_log_files``
adds 1-based line numbers within each file when the order matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """``(line_id, file_path, value)`` for every line below ``path``.

    ``line_id`` comes from the scan's split and position, so it is stable for
    a given set of files and never repeats within one read.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return reader.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_path"),
        "value",
    )
