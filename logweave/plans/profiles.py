"""Breakdowns of well-formed lines by host, day, level, thread, logger and message.

All of these are grouped counts over distinct lines: one shuffle on
``line_id`` to drop re-delivered copies, then a partially aggregated shuffle
on the report key.  Results keyed by day and level are tiny, so the
day-over-day comparisons run on those results, not on lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.functions.patterns import require_pattern
from logweave.operators.aggregates import count_lines_by_key, unique_lines
from logweave.operators.parse import valid_lines
from logweave.plans.lines import parse_full_layout
from logweave.operators.filters import filter_level, filter_pattern
from logweave.plans.reports import DEFAULT_LEVEL, DEFAULT_PATTERN
from logweave.sources import tables


def level_counts_by_host(lines: DataFrame) -> DataFrame:
    """``(host, level, n)`` over distinct well-formed lines."""
    return count_lines_by_key(valid_lines(lines), ["host", "level"])


def level_counts_by_host_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_counts_by_host(tables.log_lines(spark, tables_dir))


def level_host_rollup(lines: DataFrame) -> DataFrame:
    """Per host and level, plus per-host subtotals (level NULL) and a grand total."""
    # Counts per host and level are added up, so no line is tripled.
    return level_counts_by_host(lines).rollup("host", "level").agg(F.sum("n").alias("n"))


def level_host_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_host_rollup(tables.log_lines(spark, tables_dir))


def level_share_per_day(lines: DataFrame) -> DataFrame:
    """``(log_date, level, n, share)``: share of the day's lines, by file-name day."""
    d = valid_lines(lines).withColumn("log_date", P.file_date("file_path"))
    counts = count_lines_by_key(d, ["log_date", "level"])
    day = Window.partitionBy("log_date")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(day))


def level_share_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_share_per_day(tables.log_lines(spark, tables_dir))


def level_drift_day_over_day(lines: DataFrame) -> DataFrame:
    """``(log_date, level, share, prev_share, delta)`` for days whose previous day exists."""
    shares = level_share_per_day(lines).filter(F.col("log_date").isNotNull()).select("log_date", "level", "share")
    prev = shares.select(F.date_add("log_date", 1).alias("log_date"), "level", F.col("share").alias("prev_share"))
    days = shares.select("log_date").distinct()
    paired = days.join(days.select(F.date_add("log_date", 1).alias("log_date")), "log_date")
    both = shares.join(prev, ["log_date", "level"], "full_outer").join(paired, "log_date")
    share = F.coalesce(F.col("share"), F.lit(0.0))
    prev_share = F.coalesce(F.col("prev_share"), F.lit(0.0))
    return both.select("log_date", "level", share.alias("share"), prev_share.alias("prev_share"), (share - prev_share).alias("delta"))


def level_drift_day_over_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_drift_day_over_day(tables.log_lines(spark, tables_dir))


def power_of_two_floor(n):
    """Largest power of two not above ``n`` (0 for 0), exact for any length."""
    approx = F.pow(F.lit(2.0), F.floor(F.log2(n))).cast("long")
    fixed = F.when(approx * 2 <= n, approx * 2).when(approx > n, F.floor(approx / 2).cast("long")).otherwise(approx)
    return F.when(n <= 0, F.lit(0).cast("long")).otherwise(fixed)


def message_length_histogram(lines: DataFrame) -> DataFrame:
    """``(level, bin_low, n)`` with power-of-two bins of message length."""
    d = valid_lines(lines).withColumn("bin_low", power_of_two_floor(P.code_point_length("message")))
    return count_lines_by_key(d, ["level", "bin_low"])


def message_length_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_length_histogram(tables.log_lines(spark, tables_dir))


def thread_activity(lines: DataFrame) -> DataFrame:
    """``(thread, lines, error_lines)`` over lines in the full layout."""
    full = parse_full_layout(lines, "thread", "level")
    return full.groupBy("thread").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("level") == "ERROR").alias("error_lines")
    )


def thread_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thread_activity(tables.log_lines(spark, tables_dir))


def logger_error_counts(lines: DataFrame) -> DataFrame:
    """``(logger, error_lines)``: ERROR and FATAL lines per logger."""
    full = parse_full_layout(lines, "logger", "level").filter(F.col("logger").isNotNull() & F.col("level").isin("ERROR", "FATAL"))
    return full.groupBy("logger").agg(F.count(F.lit(1)).alias("error_lines"))


def logger_error_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logger_error_counts(tables.log_lines(spark, tables_dir))


def logger_error_share_per_day(lines: DataFrame) -> DataFrame:
    """``(log_date, logger, error_lines, share)``: each logger's part of a day's failures.

    Counts ERROR and FATAL lines of the full layout per file-name day and
    logger; ``share`` divides by all such lines of that day that name a
    logger, so a logger that starts failing shows as a rising share.  The
    division runs over the per-day, per-logger counts, never over lines.
    """
    full = parse_full_layout(lines, "file_path", "logger", "level").filter(F.col("logger").isNotNull() & F.col("level").isin("ERROR", "FATAL"))
    counts = full.groupBy(P.file_date("file_path").alias("log_date"), "logger").agg(
        F.count(F.lit(1)).alias("error_lines")
    )
    day = Window.partitionBy("log_date")
    return counts.withColumn("share", F.col("error_lines") / F.sum("error_lines").over(day))


def logger_error_share_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logger_error_share_per_day(tables.log_lines(spark, tables_dir))


def repeated_messages(lines: DataFrame) -> DataFrame:
    """``(message, lines, hosts)`` for whole messages carried by two or more lines."""
    full = parse_full_layout(lines, "message", "host")
    counts = full.groupBy("message").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("host").alias("hosts"))
    return counts.filter(F.col("lines") >= 2)


def repeated_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_messages(tables.log_lines(spark, tables_dir))


def match_instances_per_level(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """``(level, matches, lines)``: occurrences of ``pattern`` and lines holding one."""
    require_pattern(lines.sparkSession, pattern)
    d = unique_lines(valid_lines(lines).select("line_id", "level", "message"))
    d = d.withColumn("_k", F.regexp_count(F.col("message"), F.lit(pattern)).cast("long")).filter("_k > 0")
    return d.groupBy("level").agg(F.sum("_k").cast("long").alias("matches"), F.count(F.lit(1)).alias("lines"))


def match_instances_per_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_instances_per_level(tables.log_lines(spark, tables_dir))


def longest_match_message_length(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """``(level, longest_match, message_length)``.

    Per line: the longest occurrence and the message length.  Per level, the
    greatest ``(longest occurrence, message length)`` pair in that order gives
    the longest occurrence and the longest message holding one that long.
    Both lengths fit into one long, so the maximum needs no sorting.  Maxima
    ignore copies, so no de-duplication is needed.
    """
    require_pattern(lines.sparkSession, pattern)
    found = F.regexp_extract_all(F.col("message"), F.lit(pattern), F.lit(0))
    d = valid_lines(lines).select(
        "level",
        F.array_max(F.transform(found, lambda m: F.length(m))).cast("long").alias("_lm"),
        P.code_point_length("message").alias("_len"),
    ).filter("_lm IS NOT NULL")
    both = F.shiftleft("_lm", 32) + F.col("_len")
    best = d.groupBy("level").agg(F.max(both).alias("_b"))
    return best.select("level", F.shiftright("_b", 32).alias("longest_match"), (F.col("_b") % (1 << 32)).alias("message_length"))


def longest_match_message_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_match_message_length(tables.log_lines(spark, tables_dir))


def error_spike_seconds(lines: DataFrame, level: str = "ERROR", z: float = 3.0) -> DataFrame:
    """``(host, bucket, n, z)``: seconds far above the host's usual error count.

    Per-host statistics run over the per-second counts (at most 86,400 rows
    per host), not over lines.
    """
    d = valid_lines(lines).filter(F.col("level") == level).withColumn("bucket", P.second_bucket("time_text"))
    counts = count_lines_by_key(d, ["host", "bucket"])
    host = Window.partitionBy("host")
    stats = counts.withColumn("_mean", F.avg("n").over(host)).withColumn("_sd", F.stddev_pop("n").over(host))
    spikes = stats.filter((F.col("_sd") > 0) & (F.col("n") > F.col("_mean") + F.lit(z) * F.col("_sd")))
    return spikes.select("host", "bucket", "n", ((F.col("n") - F.col("_mean")) / F.col("_sd")).alias("z"))


def error_spike_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_spike_seconds(tables.log_lines(spark, tables_dir))


def error_seconds_by_host(lines: DataFrame, pattern: str = DEFAULT_PATTERN, level: str = DEFAULT_LEVEL) -> DataFrame:
    """``(host, bucket, n, fleet_n, share, pos)``: the busiest error seconds of each host.

    ``n`` counts a host's matching lines of ``level`` in one ``HH:mm:ss``
    second, ``fleet_n`` all hosts' such lines in that second (the busiest
    error seconds report's count) and ``share`` is ``n / fleet_n``: near 1
    the burst is the host's own, small it hit the whole fleet.  ``pos``
    ranks a host's seconds busiest first, ties by ascending second.

    Both windows run over per-second counts, never over lines: a host has at
    most 86,400 seconds and a second at most one row per host.
    """
    require_pattern(lines.sparkSession, pattern)
    kept = filter_pattern(filter_level(valid_lines(lines), level), pattern).withColumn(
        "bucket", P.second_bucket("time_text")
    )
    counts = count_lines_by_key(kept, ["host", "bucket"])
    fleet = F.sum("n").over(Window.partitionBy("bucket"))
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.col("n").desc(), F.col("bucket").asc()))
    return counts.select(
        "host",
        "bucket",
        "n",
        fleet.alias("fleet_n"),
        (F.col("n") / fleet).alias("share"),
        rank.cast("long").alias("pos"),
    )


def error_seconds_by_host_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_seconds_by_host(tables.log_lines(spark, tables_dir))


# Reference SQL (DuckDB), over the views of ``PARSED_LINES_SQL``.
LEVEL_COUNTS_BY_HOST_SQL = "SELECT host, level, count(*) AS n FROM uvalid GROUP BY 1, 2"
LEVEL_HOST_ROLLUP_SQL = "SELECT host, level, count(*) AS n FROM uvalid GROUP BY ROLLUP (host, level)"
LEVEL_SHARE_PER_DAY_SQL = """
SELECT log_date, level, n, n / sum(n) OVER (PARTITION BY log_date) AS share FROM (
  SELECT TRY_CAST(regexp_extract(file_path, 'app\\.([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS log_date, level, count(*) AS n
  FROM uvalid GROUP BY 1, 2)
"""
MESSAGE_LENGTH_HISTOGRAM_SQL = """
WITH l AS (SELECT level, CAST(length(message) AS BIGINT) AS len FROM uvalid),
a AS (SELECT level, len, CAST(pow(2, floor(log2(greatest(len, 1)))) AS BIGINT) AS p FROM l)
SELECT level, CASE WHEN len = 0 THEN 0 WHEN p * 2 <= len THEN p * 2 WHEN p > len THEN p // 2 ELSE p END AS bin_low,
       count(*) AS n FROM a GROUP BY 1, 2
"""
MATCH_INSTANCES_PER_LEVEL_SQL = """
SELECT level, CAST(sum(k) AS BIGINT) AS matches, count(*) AS lines FROM (
  SELECT level, len(regexp_extract_all(message, '[0-4a-cN-R]+')) AS k FROM uvalid) WHERE k > 0 GROUP BY 1
"""
LONGEST_MATCH_MESSAGE_LENGTH_SQL = """
WITH m AS (SELECT level, list_max(list_transform(regexp_extract_all(message, '[0-4a-cN-R]+'), lambda x: length(x))) AS lm,
                  length(message) AS len FROM uvalid),
t AS (SELECT level, max(lm) AS longest FROM m WHERE lm IS NOT NULL GROUP BY 1)
SELECT t.level, t.longest AS longest_match, max(m.len) AS message_length FROM t JOIN m ON m.level = t.level AND m.lm = t.longest
GROUP BY 1, 2
"""
ERROR_SPIKE_SECONDS_SQL = """
WITH c AS (SELECT host, split_part(time_text, '.', 1) AS bucket, count(*) AS n FROM uvalid WHERE level = 'ERROR' GROUP BY 1, 2),
s AS (SELECT *, avg(n) OVER (PARTITION BY host) AS mu, stddev_pop(n) OVER (PARTITION BY host) AS sd FROM c)
SELECT host, bucket, n, (n - mu) / sd AS z FROM s WHERE sd > 0 AND n > mu + 3 * sd
"""

ERROR_SECONDS_BY_HOST_SQL = """
WITH c AS (SELECT host, split_part(time_text, '.', 1) AS bucket, count(*) AS n FROM uvalid
           WHERE level = 'ERROR' AND regexp_matches(message, '[0-4a-cN-R]+') GROUP BY 1, 2)
SELECT host, bucket, n, sum(n) OVER (PARTITION BY bucket) AS fleet_n, n / sum(n) OVER (PARTITION BY bucket) AS share,
       row_number() OVER (PARTITION BY host ORDER BY n DESC, bucket) AS pos FROM c
"""


def full_layout_sql() -> str:
    """The full-layout rows as a DuckDB view named ``full_rows`` (with host and file path)."""
    from logweave.plans.lines import PARSE_FULL_LAYOUT_SQL

    body = PARSE_FULL_LAYOUT_SQL.strip().replace(
        "SELECT line_id,\n", "SELECT line_id, host, file_path,\n", 1
    ).replace(
        "SELECT DISTINCT ON (line_id) line_id, regexp_replace",
        "SELECT DISTINCT ON (line_id) line_id, host, file_path, regexp_replace",
        1,
    )
    return "full_rows AS (" + body + ")"


THREAD_ACTIVITY_SQL = "SELECT thread, count(*) AS lines, count(*) FILTER (WHERE level = 'ERROR') AS error_lines FROM full_rows GROUP BY 1"
LOGGER_ERROR_COUNTS_SQL = (
    "SELECT logger, count(*) AS error_lines FROM full_rows WHERE logger IS NOT NULL AND level IN ('ERROR', 'FATAL') GROUP BY 1"
)
LOGGER_ERROR_SHARE_PER_DAY_SQL = """
SELECT log_date, logger, error_lines, error_lines / sum(error_lines) OVER (PARTITION BY log_date) AS share FROM (
  SELECT TRY_CAST(regexp_extract(file_path, 'app\\.([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS log_date, logger,
         count(*) AS error_lines
  FROM full_rows WHERE logger IS NOT NULL AND level IN ('ERROR', 'FATAL') GROUP BY 1, 2)
"""
REPEATED_MESSAGES_SQL = (
    "SELECT message, count(*) AS lines, count(DISTINCT host) AS hosts FROM full_rows GROUP BY 1 HAVING count(*) >= 2"
)
LEVEL_DRIFT_DAY_OVER_DAY_SQL = """
WITH s AS (""" + LEVEL_SHARE_PER_DAY_SQL + """),
d AS (SELECT DISTINCT log_date FROM s WHERE log_date IS NOT NULL),
pairs AS (SELECT log_date FROM d WHERE log_date - INTERVAL 1 DAY IN (SELECT log_date FROM d)),
lv AS (SELECT p.log_date, s.level FROM pairs p JOIN s ON s.log_date = p.log_date OR s.log_date = p.log_date - INTERVAL 1 DAY
       GROUP BY 1, 2)
SELECT lv.log_date, lv.level, coalesce(c.share, 0) AS share, coalesce(b.share, 0) AS prev_share,
       coalesce(c.share, 0) - coalesce(b.share, 0) AS delta
FROM lv LEFT JOIN s c ON c.log_date = lv.log_date AND c.level = lv.level
        LEFT JOIN s b ON b.log_date = lv.log_date - INTERVAL 1 DAY AND b.level = lv.level
"""
