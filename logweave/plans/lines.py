"""Line-level jobs: parsing, per-line columns, filters and line tables.

Row-level jobs keep one row per shipped row (copies included), so they are
pure map stages: no shuffle at all.  Jobs that promise one row per
``line_id`` add one shuffle keyed on ``line_id``, which spreads evenly however
skewed hosts or files are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.functions.patterns import require_pattern, require_time_of_day
from logweave.operators.aggregates import count_lines_by_key, unique_lines
from logweave.operators.filters import filter_level, filter_pattern
from logweave.operators.parse import parse_logs, valid_lines
from logweave.plans.reports import DEFAULT_END, DEFAULT_LEVEL, DEFAULT_PATTERN, DEFAULT_START, rank_second_counts
from logweave.sources import tables
from logweave.sources.workspace import new_folder

# The full line layout: time, '[thread]', level, padding, optional logger,
# '-', optional message.  The thread is matched lazily, so it is the
# shortest text that lets the line match and may hold spaces.
FULL_LAYOUT_REGEX = (
    r"(?s)^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}) \[(.*?)\] ([^ ]+) +(?:([^ ]+) -|-)(?: (.*))?$"
)

# Reasons a line is malformed, in the order they are tested.
MALFORMED_REASONS = ("null", "empty", "few_tokens", "bad_time")


def parse_log_lines(spark: SparkSession, tables_dir: str, on_malformed: str = "keep") -> DataFrame:
    """One row per shipped row: time text, level, message and a validity flag."""
    parsed = parse_logs(tables.log_lines(spark, tables_dir), on_malformed=on_malformed)
    return parsed.select("line_id", "time_text", "level", "message", "is_valid")


def time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per shipped row: its time text and milliseconds since midnight."""
    lines = tables.log_lines(spark, tables_dir)
    tt = P.time_text("value")
    return lines.select("line_id", tt.alias("time_text"), P.time_ms(tt).alias("time_ms"))


def second_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per well-formed shipped row: its ``HH:mm:ss`` second."""
    return valid_lines(tables.log_lines(spark, tables_dir)).select(
        "line_id", P.second_bucket("time_text").alias("bucket")
    )


def message_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per well-formed shipped row: its message and code-point length."""
    return valid_lines(tables.log_lines(spark, tables_dir)).select(
        "line_id", "message", P.code_point_length("message").alias("message_length")
    )


def lines_matching_pattern(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Well-formed rows whose message (last token) contains a match."""
    require_pattern(spark, pattern)
    return filter_pattern(valid_lines(tables.log_lines(spark, tables_dir)), pattern).select("line_id", "message")


def lines_in_time_range(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Well-formed rows strictly between two times of day."""
    lo = require_time_of_day(start, "start")
    hi = require_time_of_day(end, "end")
    t = P.time_ms("time_text")
    kept = valid_lines(tables.log_lines(spark, tables_dir)).filter((t > F.lit(lo)) & (t < F.lit(hi)))
    return kept.select("line_id", "time_text")


def lines_of_level(spark: SparkSession, tables_dir: str, level: str = DEFAULT_LEVEL) -> DataFrame:
    """Well-formed rows of one level (exact, case-sensitive)."""
    return filter_level(valid_lines(tables.log_lines(spark, tables_dir)), level).select("line_id", "level")


def second_counts(lines: DataFrame) -> DataFrame:
    """``(bucket, n)``: distinct well-formed lines of every level per second."""
    kept = valid_lines(lines).withColumn("bucket", P.second_bucket("time_text"))
    return count_lines_by_key(kept, "bucket")


def count_lines_by_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return second_counts(tables.log_lines(spark, tables_dir))


def sort_second_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second counts numbered busiest first (counts compared as numbers)."""
    return rank_second_counts(second_counts(tables.log_lines(spark, tables_dir)))


def sort_second_counts_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second counts numbered by their decimal text, descending."""
    return rank_second_counts(second_counts(tables.log_lines(spark, tables_dir)), lexicographic=True)


# -- Full layout ---------------------------------------------------------------


def full_layout_rows(lines: DataFrame, *columns: str) -> DataFrame:
    """``line_id`` and the given ``columns`` of each row in the full layout, copies included.

    The columns are those of ``lines`` and ``time_text``, ``thread``,
    ``level``, ``logger`` and ``message``.  Trailing spaces and carriage
    returns are removed first.  Lines in other layouts, stack-trace lines and
    NULL values give no row.
    """
    clean = F.rtrim(F.col("value"), F.lit(" \r"))

    def group(i: int):
        return F.regexp_extract(F.col("clean"), FULL_LAYOUT_REGEX, i)

    return (
        lines.withColumn("clean", clean)
        .filter(F.col("clean").rlike(FULL_LAYOUT_REGEX))
        .withColumns(
            {
                # A line of this layout starts with its time, so the pattern need not run again for it.
                "time_text": F.substring("clean", 1, 12),
                "thread": group(2),
                "level": group(3),
                "logger": F.nullif(group(4), F.lit("")),
                "message": group(5),
            }
        )
        .select("line_id", *columns)
    )


def parse_full_layout(lines: DataFrame, *columns: str) -> DataFrame:
    """Lines in the full layout: time, thread, level, logger and whole message.

    One row per ``line_id``.  Only ``line_id`` and the given ``columns`` take
    part in removing copies; without any, all do.
    """
    every = ("host", "file_path", "line_no", "time_text", "thread", "level", "logger", "message")
    return unique_lines(full_layout_rows(lines, *(columns or every)))


def parse_full_layout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_full_layout(tables.log_lines(spark, tables_dir)).drop("host", "file_path", "line_no")


# -- Malformed lines -------------------------------------------------------------


def malformed_reason(value: str = "value"):
    """Why a line is malformed ('null', 'empty', 'few_tokens', 'bad_time'), else NULL."""
    v = F.col(value)
    return (
        F.when(v.isNull(), "null")
        .when(v == "", "empty")
        .when(P.level(v).isNull(), "few_tokens")
        .when(~P.is_time_of_day(P.time_text(v)), "bad_time")
    )


def malformed_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(host, reason, lines)``: distinct malformed lines per host and reason."""
    lines = tables.log_lines(spark, tables_dir).select("line_id", "host", malformed_reason().alias("reason"))
    return count_lines_by_key(lines.filter(F.col("reason").isNotNull()), ["host", "reason"], "lines")


# -- Line tables -----------------------------------------------------------------

PARSED_TABLE_SCHEMA = (
    "line_id bigint, host string, file_path string, line_no bigint, time_text string, level string, "
    "message string, is_valid boolean, time_ms bigint, bucket string, message_length bigint, ingested_at timestamp"
)

LINE_COLUMNS = ["line_id", "host", "file_path", "line_no", "value", "ingested_at"]


def parsed_table(lines: DataFrame) -> DataFrame:
    """One typed row per ``line_id``: raw fields plus every parsed column.

    Malformed lines are kept with ``is_valid = false``; their ``bucket`` and
    ``message_length`` are NULL.
    """
    p = parse_logs(unique_lines(lines), on_malformed="keep")
    valid = F.col("is_valid")
    return p.select(
        "line_id",
        "host",
        "file_path",
        "line_no",
        "time_text",
        "level",
        "message",
        "is_valid",
        P.time_ms("time_text").alias("time_ms"),
        F.when(valid, P.second_bucket("time_text")).alias("bucket"),
        F.when(valid, P.code_point_length("message")).alias("message_length"),
        "ingested_at",
    )


def dedupe_log_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` with all six columns; nothing else is removed."""
    return unique_lines(lines.select(*LINE_COLUMNS))


def dedupe_log_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the de-duplicated lines as a Parquet table and read it back."""
    path = new_folder(spark, "unique_lines")
    dedupe_log_lines(tables.log_lines(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def quarantine_malformed_lines(lines: DataFrame, root: str) -> tuple[str, str]:
    """Split distinct lines into a parsed table and a quarantine, in one pass.

    Both come out of one scan and one write, partitioned by ``quarantined``:
    ``<root>/quarantined=false`` is the parsed table of well-formed lines and
    ``<root>/quarantined=true`` holds the malformed ones, raw value kept.
    A line lands in exactly one of them and malformed lines never fail the
    job.  Returns the two folders (parsed, quarantine).
    """
    p = parse_logs(unique_lines(lines), on_malformed="keep")
    valid = F.col("is_valid")
    routed = p.select(
        *LINE_COLUMNS,
        "time_text",
        "level",
        "message",
        P.time_ms("time_text").alias("time_ms"),
        F.when(valid, P.second_bucket("time_text")).alias("bucket"),
        F.when(valid, P.code_point_length("message")).alias("message_length"),
        (~valid).alias("quarantined"),
    )
    routed.write.mode("errorifexists").partitionBy("quarantined").parquet(root)
    return f"{root}/quarantined=false", f"{root}/quarantined=true"


def quarantine_malformed_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_folder(spark, "routed_lines")
    quarantine_malformed_lines(tables.log_lines(spark, tables_dir), root)
    # Read the whole routed folder so an absent shard (no bad lines) is no error.
    routed = spark.read.parquet(root)
    return routed.filter(F.col("quarantined").cast("string") == "true").select("line_id", "host", "file_path", "line_no", "value")


def build_parsed_log_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the parsed table as a new version and read the current version back."""
    from logweave.sources.versions import read_current, write_version

    root = new_folder(spark, "parsed_lines")
    write_version(parsed_table(tables.log_lines(spark, tables_dir)), root, PARSED_TABLE_SCHEMA)
    return read_current(spark, root, PARSED_TABLE_SCHEMA)


# Reference SQL (DuckDB) for the per-line jobs, over the ``parsed`` view of
# ``PARSED_LINES_SQL``.
PARSE_LOG_LINES_SQL = "SELECT line_id, time_text, level, message, is_valid FROM parsed"
TIME_OF_DAY_SQL = "SELECT line_id, time_text, time_ms FROM parsed"
SECOND_BUCKETS_SQL = "SELECT line_id, split_part(time_text, '.', 1) AS bucket FROM valid"
MESSAGE_LENGTHS_SQL = "SELECT line_id, message, CAST(length(message) AS BIGINT) AS message_length FROM valid"
LINES_MATCHING_PATTERN_SQL = "SELECT line_id, message FROM valid WHERE regexp_matches(message, '[0-4a-cN-R]+')"
LINES_IN_TIME_RANGE_SQL = "SELECT line_id, time_text FROM valid WHERE time_ms > 55060940 AND time_ms < 55139280"
LINES_OF_LEVEL_SQL = "SELECT line_id, level FROM valid WHERE level = 'ERROR'"
COUNT_LINES_BY_SECOND_SQL = "SELECT split_part(time_text, '.', 1) AS bucket, count(*) AS n FROM uvalid GROUP BY 1"
MAX_MESSAGE_LENGTH_BY_LEVEL_SQL = (
    "SELECT level, CAST(max(length(message)) AS BIGINT) AS max_length FROM valid GROUP BY level"
)
SORT_SECOND_COUNTS_SQL = (
    "SELECT bucket, n, row_number() OVER (ORDER BY n DESC, bucket) AS pos FROM ("
    + COUNT_LINES_BY_SECOND_SQL
    + ")"
)
SORT_SECOND_COUNTS_AS_TEXT_SQL = (
    "SELECT bucket, n, row_number() OVER (ORDER BY CAST(n AS VARCHAR) DESC, bucket) AS pos FROM ("
    + COUNT_LINES_BY_SECOND_SQL
    + ")"
)
MALFORMED_LINE_SUMMARY_SQL = """
SELECT host, reason, count(*) AS lines FROM (
  SELECT DISTINCT ON (line_id) line_id, host,
    CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty'
         WHEN len(toks) < 3 THEN 'few_tokens' ELSE 'bad_time' END AS reason
  FROM parsed WHERE NOT is_valid)
GROUP BY host, reason
"""
QUARANTINE_MALFORMED_LINES_SQL = (
    "SELECT DISTINCT ON (line_id) line_id, host, file_path, line_no, value FROM parsed WHERE NOT is_valid"
)
DEDUPE_LOG_LINES_SQL = (
    "SELECT DISTINCT ON (line_id) line_id, host, file_path, line_no, value, ingested_at FROM log_lines"
)
PARSE_FULL_LAYOUT_SQL = r"""
SELECT line_id,
  regexp_extract(c, '^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}) \[(.*?)\] ([^ ]+) +(?:([^ ]+) -|-)(?: (.*))?$', 1) AS time_text,
  regexp_extract(c, '^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}) \[(.*?)\] ([^ ]+) +(?:([^ ]+) -|-)(?: (.*))?$', 2) AS thread,
  regexp_extract(c, '^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}) \[(.*?)\] ([^ ]+) +(?:([^ ]+) -|-)(?: (.*))?$', 3) AS level,
  nullif(regexp_extract(c, '^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}) \[(.*?)\] ([^ ]+) +(?:([^ ]+) -|-)(?: (.*))?$', 4), '') AS logger,
  regexp_extract(c, '^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}) \[(.*?)\] ([^ ]+) +(?:([^ ]+) -|-)(?: (.*))?$', 5) AS message
FROM (SELECT DISTINCT ON (line_id) line_id, regexp_replace(value, '[ \r]+$', '') AS c FROM log_lines)
WHERE regexp_matches(c, '^((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}) \[(.*?)\] ([^ ]+) +(?:([^ ]+) -|-)(?: (.*))?$', 's')
"""
BUILD_PARSED_LOG_TABLE_SQL = """
SELECT DISTINCT ON (line_id) line_id, host, file_path, line_no, time_text, level, message, is_valid, time_ms,
  CASE WHEN is_valid THEN split_part(time_text, '.', 1) END AS bucket,
  CASE WHEN is_valid THEN CAST(length(message) AS BIGINT) END AS message_length, ingested_at
FROM parsed
"""
