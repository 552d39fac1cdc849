"""Turn raw log lines into the parsed ``logs`` table.

``parse_logs`` is the one place where a raw ``value`` becomes ``time_text``,
``level``, ``message`` and ``is_valid``; the ``with_*`` helpers add the derived
columns the reports need.  All of them are ``DataFrame -> DataFrame`` so they
compose with :meth:`DataFrame.transform`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import parsing as P

MALFORMED_MODES = ("fail", "drop", "keep")
PARSED_COLUMNS = ("time_text", "level", "message", "is_valid")


def is_parsed(df: DataFrame) -> bool:
    """True when ``df`` already carries the parsed columns (for example the parsed table)."""
    return all(c in df.columns for c in PARSED_COLUMNS)


def stored_or(lines: DataFrame, column: str, computed: Column) -> Column:
    """``column`` where ``lines`` is a parsed table that stores it, so filters reach the scan; else ``computed``."""
    return F.col(column) if is_parsed(lines) and column in lines.columns else computed


def parse_logs(lines: DataFrame, on_malformed: str = "keep", value: str = "value") -> DataFrame:
    """Add ``time_text``, ``level``, ``message`` and ``is_valid`` to raw lines.

    A line is malformed when it is NULL, has fewer than three tokens or its
    first token is not a valid ``HH:mm:ss.SSS`` time of day.

    ``on_malformed`` decides what happens to such lines:
    ``"keep"`` keeps them flagged by ``is_valid = false``, ``"drop"`` removes
    them and ``"fail"`` raises an error as soon as one is read.
    """
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, not {on_malformed!r}")
    v = F.col(value)
    if is_parsed(lines):
        # Already parsed (the parsed table, or the output of this function).
        parsed = lines
    else:
        parsed = lines.select(
            "*",
            P.time_text(v).alias("time_text"),
            P.level(v).alias("level"),
            P.message(v).alias("message"),
        ).withColumn(
            "is_valid",
            v.isNotNull() & F.col("level").isNotNull() & P.is_time_of_day("time_text"),
        )
    if on_malformed == "drop":
        return parsed.filter("is_valid")
    if on_malformed == "fail":
        # A raise_error in a projection would be pruned when the column is
        # unused; inside the filter it always runs.
        shown = v if value in parsed.columns else F.col("time_text")
        return parsed.filter(
            F.when(F.col("is_valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed log line: "), F.coalesce(shown, F.lit("NULL"))))
            )
        )
    return parsed


def valid_lines(lines: DataFrame) -> DataFrame:
    """Parsed well-formed lines only (the common starting point of reports)."""
    return parse_logs(lines, on_malformed="drop")


def with_time_of_day(logs: DataFrame, text: str = "time_text") -> DataFrame:
    """Add ``time_ms``: milliseconds since midnight, NULL for an invalid time."""
    return logs.withColumn("time_ms", P.time_ms(text))


def with_second_bucket(logs: DataFrame, text: str = "time_text") -> DataFrame:
    """Add ``bucket``: the ``HH:mm:ss`` second a line falls in (never rounded)."""
    return logs.withColumn("bucket", P.second_bucket(text))


def with_message_length(logs: DataFrame, msg: str = "message") -> DataFrame:
    """Add ``message_length`` in Unicode code points."""
    return logs.withColumn("message_length", P.code_point_length(msg))


def with_log_date(logs: DataFrame, file_path: str = "file_path") -> DataFrame:
    """Add ``log_date``: the day in the file name after ``app.``."""
    return logs.withColumn("log_date", P.file_date(file_path))


# The same parsing in portable SQL (DuckDB dialect: 1-based lists, RE2), used
# to check the Spark plans.  It defines ``parsed`` over ``log_lines``.
PARSED_LINES_SQL = r"""
parsed AS (
  SELECT *,
         toks[1] AS time_text,
         CASE WHEN len(toks) >= 3 THEN toks[3] END AS level,
         toks[len(toks)] AS message,
         coalesce(value IS NOT NULL AND len(toks) >= 3
           AND regexp_full_match(toks[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}'), false) AS is_valid,
         CASE WHEN regexp_full_match(toks[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
              THEN CAST(substr(toks[1], 1, 2) AS BIGINT) * 3600000 + CAST(substr(toks[1], 4, 2) AS BIGINT) * 60000
                 + CAST(substr(toks[1], 7, 2) AS BIGINT) * 1000 + CAST(substr(toks[1], 10, 3) AS BIGINT) END AS time_ms
  FROM (SELECT *, string_split(rtrim(value, ' '), ' ') AS toks FROM log_lines)
),
valid AS (SELECT * FROM parsed WHERE is_valid),
uvalid AS (SELECT DISTINCT ON (line_id) * FROM valid)
"""


def over_parsed(sql: str, *views: str) -> str:
    """Prefix reference SQL with the ``parsed``/``valid``/``uvalid`` views (and ``views``)."""
    prefix = "WITH " + PARSED_LINES_SQL.strip()
    for v in views:
        prefix += ",\n" + v.strip()
    body = sql.strip()
    if body[:5].upper() == "WITH ":
        return prefix + ",\n" + body[5:]
    return prefix + "\n" + body
