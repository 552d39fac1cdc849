"""An archive in which every file covers few hosts and a short time.

A table sorted by host spreads each hour over all files, and one sorted by
time spreads each host.  Here both count alike in the order of the lines, so
a search by either one, or both, skips most of the archive by the smallest and
largest values that Parquet keeps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.aggregates import unique_lines
from logweave.plans.lines import LINE_COLUMNS
from logweave.sources import tables
from logweave.sources.workspace import new_folder

#: Hosts and times are each divided into 2 to the power of this many parts.
BITS = 10
ARCHIVE_SCHEMA = "line_id bigint, host string, file_path string, line_no bigint, value string, ingested_at timestamp"


def interleaved(one: Column, two: Column, bits: int = BITS) -> Column:
    """A number with the lowest ``bits`` bits of ``one`` and ``two`` in turn, those of ``one`` in front."""
    bit = lambda code, at, to: F.shiftleft(F.shiftright(code, at).bitwiseAND(F.lit(1)), to)
    return reduce(Column.bitwiseOR, (bit(code, at, 2 * at + front) for at in range(bits) for code, front in ((one, 1), (two, 0))))


def host_shares(lines: DataFrame) -> DataFrame:
    """``(host, lines, before, first, last)``: lines per host and in the hosts ahead of it by name, and the times they span."""
    at = F.unix_micros("ingested_at")
    counts = lines.groupBy("host").agg(F.count(F.lit(1)).alias("lines"), F.min(at).alias("first"), F.max(at).alias("last"))
    ahead = Window.orderBy("host").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("lines").over(ahead), F.lit(0)))


def write_clustered_archive(lines: DataFrame, root: str, lines_per_file: int = 4_000_000) -> None:
    """Write each line once to the new folder ``root``, ordered by host and collecting time together.

    A host's part follows from the lines of all hosts ahead of it, so busy
    hosts lie far apart and quiet ones share a part.  Files hold about
    ``lines_per_file`` lines each.  The busiest host fills as many files as it
    needs, one after the other in time.
    """
    hosts = host_shares(lines).checkpoint()
    whole = hosts.agg(F.sum("lines").alias("lines"), F.min("first").alias("first"), F.max("last").alias("last")).first()
    count, first, last = whole.lines or 0, whole.first or 0, whole.last or 0
    part = lambda value, size: F.floor(value * F.lit(1 << BITS) / F.lit(max(size, 1)))
    codes = hosts.select("host", part(F.col("before") + F.col("lines") / 2, count).alias("host_part"))
    time_part = part(F.unix_micros("ingested_at") - F.lit(first), last - first + 1)
    order = ["place", "host", "ingested_at", "line_id"]
    placed = unique_lines(lines.select(*LINE_COLUMNS)).join(codes, "host").withColumn("place", interleaved(F.col("host_part"), time_part))
    files = placed.repartitionByRange(-(-count // lines_per_file) or 1, *order).sortWithinPartitions(*order)
    files.select(*LINE_COLUMNS).write.mode("errorifexists").parquet(root)


def read_clustered_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(root)


def clustered_log_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_folder(spark, "clustered_archive")
    write_clustered_archive(tables.log_lines(spark, tables_dir), root)
    return read_clustered_archive(spark, root)
