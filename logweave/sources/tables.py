"""Loading the collector's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
LOG_FILES = "log_files"
REPORT_SETTINGS = "report_settings"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Spark prunes unused columns."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw shipped lines: line_id, host, file_path, line_no, value, ingested_at."""
    return read_table(spark, tables_dir, LOG_LINES)


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of rolled log files."""
    return read_table(spark, tables_dir, LOG_FILES)


def report_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named report runs with their parameters."""
    return read_table(spark, tables_dir, REPORT_SETTINGS)
