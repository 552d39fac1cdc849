"""The four log reports.

1. ``level_counts_in_range`` - per level, lines strictly inside a time-of-day
   range whose message matches a pattern.
2. ``busiest_error_seconds`` - per second, matching lines of one level
   (``ERROR``), busiest first.
3. ``level_counts`` - per level, all well-formed lines.
4. ``longest_matching_message`` - per level, the longest message among lines
   whose message matches a pattern.

Each report reads raw lines (``line_id``, ``value``), skips malformed lines and
counts a re-delivered line once.  Each compiles to one scan, a filter on the
scan, a shuffle of the few projected columns (with the unique ``line_id``)
that removes copies and a partially aggregated shuffle on the report key; no
row passes through Python.

The ``*_report`` functions at the end run a report over the collector's
tables and save it as tab-separated text, the way the reports were always
delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.functions.patterns import require_pattern, require_time_of_day
from logweave.operators.aggregates import count_lines_by_key, max_by_key
from logweave.operators.filters import filter_level, filter_pattern
from logweave.operators.parse import stored_or, valid_lines
from logweave.operators.sorting import count_order, with_position
from logweave.sources import tables
from logweave.sources.results import read_results, write_results
from logweave.sources.workspace import new_folder

# Defaults of the classic report configuration.
DEFAULT_PATTERN = "[0-4a-cN-R]+"
DEFAULT_START = "15:17:40.940"
DEFAULT_END = "15:18:59.280"
DEFAULT_LEVEL = "ERROR"

LEVEL_COUNT_SCHEMA = "level string, n bigint"
LEVEL_LENGTH_SCHEMA = "level string, max_length bigint"
SECOND_COUNT_SCHEMA = "bucket string, n bigint"


def level_counts_in_range(
    lines: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    pattern: str = DEFAULT_PATTERN,
    unique: bool = False,
) -> DataFrame:
    """``(level, n)``: matching lines with ``start < time < end``, per level.

    Both bounds are exclusive and compare as times of day whatever the date;
    ``start >= end`` gives no rows.  Parameters are checked before any read.
    ``unique`` marks input with one row per line (the parsed table).
    """
    lo = require_time_of_day(start, "start")
    hi = require_time_of_day(end, "end")
    require_pattern(lines.sparkSession, pattern)
    t = stored_or(lines, "time_ms", P.time_ms("time_text"))
    kept = valid_lines(lines).filter((t > F.lit(lo)) & (t < F.lit(hi)))
    kept = filter_pattern(kept, pattern)
    return count_lines_by_key(kept, "level", unique=unique).orderBy("level")


def error_second_counts(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN, level: str = DEFAULT_LEVEL, unique: bool = False
) -> DataFrame:
    """``(bucket, n)``: matching lines of ``level`` per ``HH:mm:ss`` second, unordered."""
    require_pattern(lines.sparkSession, pattern)
    kept = filter_pattern(filter_level(valid_lines(lines), level), pattern)
    return count_lines_by_key(kept.withColumn("bucket", stored_or(lines, "bucket", P.second_bucket("time_text"))), "bucket", unique=unique)


def error_seconds_in_time_order(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN, level: str = DEFAULT_LEVEL
) -> DataFrame:
    """``(bucket, n, pos)`` in ascending second order (the report's first stage)."""
    counts = error_second_counts(lines, pattern, level)
    return with_position(counts, [F.col("bucket").asc()]).orderBy("pos")


def rank_second_counts(counts: DataFrame, lexicographic: bool = False) -> DataFrame:
    """Add ``pos`` to ``(bucket, n)`` rows: busiest first, ties by bucket.

    A time of day has at most 86,400 seconds, which bounds the ranked input.
    """
    return with_position(counts, count_order("bucket", "n", lexicographic)).orderBy("pos")


def busiest_error_seconds(
    lines: DataFrame, pattern: str = DEFAULT_PATTERN, level: str = DEFAULT_LEVEL, unique: bool = False
) -> DataFrame:
    """``(bucket, n, pos)``: matching lines of ``level`` per second, busiest first."""
    return rank_second_counts(error_second_counts(lines, pattern, level, unique))


def level_counts(lines: DataFrame, unique: bool = False) -> DataFrame:
    """``(level, n)``: well-formed lines per level, levels taken verbatim."""
    return count_lines_by_key(valid_lines(lines), "level", unique=unique).orderBy("level")


def longest_matching_message(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """``(level, max_length)``: longest whole message among matching lines.

    Lengths are Unicode code points of the whole message, not of the match.
    A maximum does not change with repeated copies, so no de-duplication
    shuffle is needed.
    """
    require_pattern(lines.sparkSession, pattern)
    length = stored_or(lines, "message_length", P.code_point_length("message"))
    kept = filter_pattern(valid_lines(lines), pattern).withColumn("_len", length)
    return max_by_key(kept, "level", "_len", "max_length").orderBy("level")


def max_message_length_by_level(lines: DataFrame) -> DataFrame:
    """``(level, max_length)`` over all well-formed lines, with no pattern."""
    kept = valid_lines(lines).withColumn("_len", P.code_point_length("message"))
    return max_by_key(kept, "level", "_len", "max_length").orderBy("level")


# -- Saving ------------------------------------------------------------------


def save_busiest_error_seconds(
    lines: DataFrame, counts_path: str, output_path: str, pattern: str = DEFAULT_PATTERN, level: str = DEFAULT_LEVEL
) -> DataFrame:
    """Write per-second counts in time order, then the busiest-first ranking.

    The ranking stage reads the saved counts, so it only starts after the
    counting stage has written all of them; a failed count raises and nothing
    further is written.  Returns ``(bucket, n, pos)`` read from the output.
    """
    spark = lines.sparkSession
    counts = error_second_counts(lines, pattern, level)
    write_results(counts.orderBy("bucket"), counts_path)
    saved = read_results(spark, counts_path, SECOND_COUNT_SCHEMA)
    write_results(saved.orderBy(*count_order("bucket", "n")), output_path)
    return rank_second_counts(read_results(spark, output_path, SECOND_COUNT_SCHEMA))


def save_report(result: DataFrame, output_path: str, schema: str) -> DataFrame:
    """Write a per-level result in ascending level order and read it back."""
    write_results(result, output_path)
    return read_results(result.sparkSession, output_path, schema)


# -- Jobs over the collector's tables ----------------------------------------


def level_counts_in_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 with its defaults, saved as ``level<TAB>n``."""
    result = level_counts_in_range(tables.log_lines(spark, tables_dir))
    return save_report(result, new_folder(spark, "level_counts_in_range"), LEVEL_COUNT_SCHEMA)


def busiest_error_seconds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 with its defaults; saves the per-second counts and the ranking."""
    lines = tables.log_lines(spark, tables_dir)
    return save_busiest_error_seconds(
        lines, new_folder(spark, "error_second_counts"), new_folder(spark, "busiest_error_seconds")
    )


def level_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3, saved as ``level<TAB>n``."""
    result = level_counts(tables.log_lines(spark, tables_dir))
    return save_report(result, new_folder(spark, "level_counts"), LEVEL_COUNT_SCHEMA)


def longest_matching_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4 with its defaults, saved as ``level<TAB>max_length``."""
    result = longest_matching_message(tables.log_lines(spark, tables_dir))
    return save_report(result, new_folder(spark, "longest_matching_message"), LEVEL_LENGTH_SCHEMA)


def error_seconds_in_time_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2's first stage: saved per-second counts, read back with positions."""
    lines = tables.log_lines(spark, tables_dir)
    path = new_folder(spark, "error_second_counts")
    write_results(error_second_counts(lines).orderBy("bucket"), path)
    saved = read_results(spark, path, SECOND_COUNT_SCHEMA)
    return with_position(saved, [F.col("bucket").asc()])


def max_message_length_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_message_length_by_level(tables.log_lines(spark, tables_dir))


# Reference SQL (DuckDB) for the reports with their defaults, over the views
# of ``PARSED_LINES_SQL``.
LEVEL_COUNTS_IN_RANGE_SQL = """
SELECT level, count(*) AS n FROM uvalid
WHERE time_ms > 55060940 AND time_ms < 55139280 AND regexp_matches(message, '[0-4a-cN-R]+') GROUP BY level
"""
ERROR_SECOND_COUNTS_SQL = """
SELECT split_part(time_text, '.', 1) AS bucket, count(*) AS n FROM uvalid
WHERE level = 'ERROR' AND regexp_matches(message, '[0-4a-cN-R]+') GROUP BY 1
"""
BUSIEST_ERROR_SECONDS_SQL = (
    "SELECT bucket, n, row_number() OVER (ORDER BY n DESC, bucket) AS pos FROM (" + ERROR_SECOND_COUNTS_SQL + ")"
)
ERROR_SECONDS_IN_TIME_ORDER_SQL = (
    "SELECT bucket, n, row_number() OVER (ORDER BY bucket) AS pos FROM (" + ERROR_SECOND_COUNTS_SQL + ")"
)
LEVEL_COUNTS_SQL = "SELECT level, count(*) AS n FROM uvalid GROUP BY level"
LONGEST_MATCHING_MESSAGE_SQL = """
SELECT level, CAST(max(length(message)) AS BIGINT) AS max_length FROM valid
WHERE regexp_matches(message, '[0-4a-cN-R]+') GROUP BY level
"""


def top_error_seconds(lines: DataFrame, k: int = 10, pattern: str = DEFAULT_PATTERN, level: str = DEFAULT_LEVEL) -> DataFrame:
    """The ``k`` busiest seconds of matching error lines (a top-k report)."""
    return busiest_error_seconds(lines, pattern, level).filter(F.col("pos") <= F.lit(int(k)))


def top_error_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_error_seconds(tables.log_lines(spark, tables_dir))


TOP_ERROR_SECONDS_SQL = "SELECT * FROM (" + BUSIEST_ERROR_SECONDS_SQL + ") WHERE pos <= 10"


def reports_from_parsed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the parsed table once, then answer all four reports from it.

    Returns ``(report, key, value)``.  The reports read only the parsed
    columns they need and skip both parsing and copy removal, because the
    table already holds one parsed row per line.
    """
    from logweave.plans.lines import PARSED_TABLE_SCHEMA, parsed_table
    from logweave.sources.versions import read_current, write_version

    root = new_folder(spark, "parsed_lines")
    write_version(parsed_table(tables.log_lines(spark, tables_dir)), root, PARSED_TABLE_SCHEMA)
    table = read_current(spark, root, PARSED_TABLE_SCHEMA)

    def tagged(name: str, df: DataFrame) -> DataFrame:
        first, second = df.columns[:2]
        return df.select(F.lit(name).alias("report"), F.col(first).alias("key"), F.col(second).cast("long").alias("value"))

    return (
        tagged("level_counts_in_range", level_counts_in_range(table, unique=True))
        .unionByName(tagged("busiest_error_seconds", error_second_counts(table, unique=True)))
        .unionByName(tagged("level_counts", level_counts(table, unique=True)))
        .unionByName(tagged("longest_matching_message", longest_matching_message(table)))
    )


REPORTS_FROM_PARSED_TABLE_SQL = (
    "SELECT 'level_counts_in_range' AS report, level AS key, n AS value FROM (" + LEVEL_COUNTS_IN_RANGE_SQL + ")"
    " UNION ALL SELECT 'busiest_error_seconds', bucket, n FROM (" + ERROR_SECOND_COUNTS_SQL + ")"
    " UNION ALL SELECT 'level_counts', level, n FROM (" + LEVEL_COUNTS_SQL + ")"
    " UNION ALL SELECT 'longest_matching_message', level, max_length FROM (" + LONGEST_MATCHING_MESSAGE_SQL + ")"
)
