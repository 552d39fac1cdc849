"""Jobs on the real timeline: full event timestamps, delays, bursts, windows.

A line's time of day carries no date; the date comes from its file name.  A
file that runs past midnight keeps its date while its times wrap to
``00:..``, so early-morning lines of such a file belong to the next day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.functions.patterns import require_pattern, require_time_of_day
from logweave.operators.aggregates import count_lines_by_key, unique_lines
from logweave.operators.filters import filter_level, filter_pattern
from logweave.operators.parse import valid_lines
from logweave.operators.sequences import gap_sessions
from logweave.operators.sorting import with_global_position
from logweave.plans.reports import DEFAULT_LEVEL, DEFAULT_PATTERN
from logweave.sources import tables

# A file "ran past midnight" when it has a line in the last hour of the day;
# its lines in the first hour then belong to the next day.
LATE_EVENING_MS = 23 * 3_600_000
EARLY_MORNING_MS = 3_600_000


def with_event_ts(valid: DataFrame, all_valid: DataFrame | None = None) -> DataFrame:
    """Add ``log_date``, ``time_ms`` and ``event_ts`` to parsed well-formed lines.

    Any well-formed line of a file can show that it ran past midnight.  If
    ``valid`` is only a selection of lines, pass all of them as ``all_valid``.
    Lines whose file name holds no date are dropped.  The per-file check for a
    wrap past midnight is one partially aggregated pass (one row per file) and
    a join on ``file_path``; adaptive execution broadcasts the small side or
    splits a skewed file.
    """
    d = valid.withColumn("log_date", P.file_date("file_path")).filter(F.col("log_date").isNotNull())
    d = d.withColumn("time_ms", P.time_ms("time_text"))
    # Only lines of the last hour decide, so only they reach the aggregation.
    wrapped = (
        (valid if all_valid is None else all_valid)
        .filter(P.time_ms("time_text") >= LATE_EVENING_MS)
        .select("file_path")
        .distinct()
        .withColumn("_wraps", F.lit(True))
    )
    next_day = F.coalesce(F.col("_wraps"), F.lit(False)) & (F.col("time_ms") < EARLY_MORNING_MS)
    ms = F.col("time_ms") + F.when(next_day, F.lit(P.MS_PER_DAY)).otherwise(F.lit(0))
    return d.join(wrapped, "file_path", "left").withColumn("event_ts", P.utc_timestamp("log_date", ms)).drop("_wraps")


def event_timestamps(lines: DataFrame) -> DataFrame:
    """``(line_id, file_path, event_ts)`` for distinct well-formed dated lines."""
    return unique_lines(with_event_ts(valid_lines(lines)).select("line_id", "file_path", "event_ts"))


def event_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_timestamps(tables.log_lines(spark, tables_dir))


def delay_micros():
    return F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("event_ts"))


def late_line_report(lines: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """``(host, log_date, late_lines, max_delay_s)`` for lines written over
    ``threshold_s`` seconds before the collector stored them."""
    d = unique_lines(with_event_ts(valid_lines(lines)).select("line_id", "host", "event_ts", "ingested_at"))
    late = d.withColumn("_delay", delay_micros()).filter(F.col("_delay") > F.lit(int(threshold_s) * 1_000_000))
    return late.groupBy("host", P.utc_date("event_ts").alias("log_date")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


def late_line_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_line_report(tables.log_lines(spark, tables_dir))


def ingest_delay_quantiles(lines: DataFrame) -> DataFrame:
    """``(host, log_date, lines, p50_ms, p99_ms)``: exact delays between writing and collecting.

    Equal delays are counted first, so a window sees one row per distinct
    delay of a host and day, not one per line.
    """
    timed = with_event_ts(valid_lines(lines)).select("line_id", "host", "event_ts", "ingested_at")
    delays = timed.select(
        "line_id", "host", P.utc_date("event_ts").alias("log_date"), F.floor(delay_micros() / F.lit(1000)).alias("delay_ms")
    )
    counts = count_lines_by_key(delays, ["host", "log_date", "delay_ms"])
    day = Window.partitionBy("host", "log_date")
    placed = counts.withColumn("upto", F.sum("n").over(day.orderBy("delay_ms"))).withColumn("lines", F.sum("n").over(day))
    at = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("lines") * percent, F.col("delay_ms"))).cast("long")
    return placed.groupBy("host", "log_date").agg(F.max("lines").alias("lines"), at(50).alias("p50_ms"), at(99).alias("p99_ms"))


def ingest_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_delay_quantiles(tables.log_lines(spark, tables_dir))


def error_seconds_by_date(lines: DataFrame, pattern: str = DEFAULT_PATTERN, level: str = DEFAULT_LEVEL) -> DataFrame:
    """``(second_start, n, pos)``: matching error lines per real second, busiest first.

    The ranked rows grow with the days covered, so positions are numbered
    with a distributed sort rather than in one task.
    """
    require_pattern(lines.sparkSession, pattern)
    valid = valid_lines(lines)
    kept = filter_pattern(filter_level(valid, level), pattern)
    timed = with_event_ts(kept, valid).withColumn("second_start", F.date_trunc("second", F.col("event_ts")))
    counts = count_lines_by_key(timed, "second_start")
    return with_global_position(counts, [F.col("n").desc(), F.col("second_start").asc()])


def error_seconds_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_seconds_by_date(tables.log_lines(spark, tables_dir))


def lines_per_second_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(host, p50, p99)`` of lines per active second, by approximate percentile.

    ``accuracy`` 10,000 keeps the rank error near 1/10,000, well inside the
    1% the sizing question needs; the sketch is merged map-side.
    """
    timed = with_event_ts(valid_lines(lines)).withColumn("second", F.date_trunc("second", F.col("event_ts")))
    per_second = count_lines_by_key(timed.select("line_id", "host", "second"), ["host", "second"], "c")
    q = F.percentile_approx("c", [0.5, 0.99], accuracy)
    return per_second.groupBy("host").agg(q.alias("_q")).select(
        "host", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p99")
    )


def lines_per_second_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_per_second_quantiles(tables.log_lines(spark, tables_dir))


def error_burst_sessions(lines: DataFrame, gap_seconds: int = 5, level: str = "ERROR") -> DataFrame:
    """``(host, burst_start, burst_end, errors)``: runs of errors with < gap between."""
    valid = valid_lines(lines)
    errors = unique_lines(with_event_ts(filter_level(valid, level), valid).select("line_id", "host", "event_ts"))
    bursts = gap_sessions(errors, ["host"], "event_ts", gap_seconds)
    return bursts.select(
        "host",
        F.col("session_start").alias("burst_start"),
        F.col("session_end").alias("burst_end"),
        F.col("events").alias("errors"),
    )


def error_burst_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_burst_sessions(tables.log_lines(spark, tables_dir))


# -- Time-of-day windows ----------------------------------------------------------


def level_counts_per_window(lines: DataFrame, width_s: int = 60) -> DataFrame:
    """``(window_start, level, n)`` in fixed time-of-day windows ``width_s`` wide."""
    if width_s <= 0 or P.MS_PER_DAY % (width_s * 1000) != 0:
        raise ValueError(f"width must be a whole number of seconds dividing a day, got {width_s}")
    w = width_s * 1000
    d = valid_lines(lines).withColumn("_start", F.floor(P.time_ms("time_text") / w) * w)
    counts = count_lines_by_key(d, ["_start", "level"])
    return counts.select(P.ms_to_clock("_start").alias("window_start"), "level", "n")


def level_counts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_counts_per_window(tables.log_lines(spark, tables_dir), 60)


def sliding_error_counts(
    lines: DataFrame, width_s: int = 10, pattern: str = DEFAULT_PATTERN, level: str = DEFAULT_LEVEL
) -> DataFrame:
    """``(window_start, n)``: matching error lines in ``[s, s + width)`` for each second s.

    Counting happens per second first (one row per second); each second's
    count then fans out to the ``width_s`` windows that cover it, so the
    fan-out is on at most 86,400 rows, not on lines.
    """
    require_pattern(lines.sparkSession, pattern)
    kept = filter_pattern(filter_level(valid_lines(lines), level), pattern)
    per_second = count_lines_by_key(kept.withColumn("_sec", F.floor(P.time_ms("time_text") / 1000)), "_sec")
    starts = F.sequence(F.greatest(F.col("_sec") - (width_s - 1), F.lit(0)), F.col("_sec"))
    fanned = per_second.select(F.explode(starts).alias("_start"), "n")
    windows = fanned.groupBy("_start").agg(F.sum("n").cast("long").alias("n"))
    return windows.select(P.ms_to_clock(F.col("_start") * 1000).alias("window_start"), "n")


def sliding_error_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_error_counts(tables.log_lines(spark, tables_dir))


def default_ranges() -> list[tuple[str, str, str]]:
    """Eight three-hour ranges r00 .. r21; the last ends at 23:59:59.999."""
    out = []
    for h in range(0, 24, 3):
        end = f"{h + 3:02d}:00:00.000" if h + 3 < 24 else "23:59:59.999"
        out.append((f"r{h:02d}", f"{h:02d}:00:00.000", end))
    return out


def level_counts_multi_range(
    lines: DataFrame, ranges: list[tuple[str, str, str]] | None = None, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """``(range_name, level, n)``: matching lines per named exclusive range, one pass.

    The ranges are parameters (a short list), so each becomes a conditional
    count in one aggregation: every line is read once however many ranges
    there are, and overlapping ranges each count the line.
    """
    ranges = default_ranges() if ranges is None else ranges
    require_pattern(lines.sparkSession, pattern)
    bounds = [(name, require_time_of_day(s, "start"), require_time_of_day(e, "end")) for name, s, e in ranges]
    kept = unique_lines(filter_pattern(valid_lines(lines), pattern).select("line_id", "level", "time_text"))
    t = P.time_ms("time_text")
    aggs = [F.count_if((t > F.lit(lo)) & (t < F.lit(hi))).alias(f"_r{i}") for i, (_, lo, hi) in enumerate(bounds)]
    wide = kept.groupBy("level").agg(*aggs)
    stacked = wide.select(
        "level",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("range_name"), F.col(f"_r{i}").alias("n")) for i, (name, _, _) in enumerate(bounds)])
        ).alias("_r"),
    )
    return stacked.select("_r.range_name", "level", F.col("_r.n").cast("long").alias("n")).filter("n >= 1")


def level_counts_multi_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_counts_multi_range(tables.log_lines(spark, tables_dir))


# Reference SQL (DuckDB), over the views of ``PARSED_LINES_SQL``.
EVENT_LINES_SQL = """
dated AS (
  SELECT *, TRY_CAST(regexp_extract(file_path, 'app\\.([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS log_date FROM uvalid),
wraps AS (SELECT file_path, max(time_ms) >= 82800000 AS w FROM dated WHERE log_date IS NOT NULL GROUP BY 1),
timed AS (
  SELECT d.*, CAST(d.log_date AS TIMESTAMP) + to_milliseconds(d.time_ms + CASE WHEN wraps.w AND d.time_ms < 3600000 THEN 86400000 ELSE 0 END) AS event_ts
  FROM dated d JOIN wraps USING (file_path) WHERE d.log_date IS NOT NULL)
"""
EVENT_TIMESTAMPS_SQL = "SELECT line_id, file_path, event_ts FROM timed"
LATE_LINE_REPORT_SQL = """
SELECT host, CAST(event_ts AS DATE) AS log_date, count(*) AS late_lines,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM timed WHERE epoch_us(ingested_at) - epoch_us(event_ts) > 3600000000 GROUP BY 1, 2
"""
ERROR_SECONDS_BY_DATE_SQL = """
SELECT second_start, n, row_number() OVER (ORDER BY n DESC, second_start) AS pos FROM (
  SELECT date_trunc('second', event_ts) AS second_start, count(*) AS n FROM timed
  WHERE level = 'ERROR' AND regexp_matches(message, '[0-4a-cN-R]+') GROUP BY 1)
"""
LEVEL_COUNTS_PER_MINUTE_SQL = """
SELECT strftime(TIMESTAMP '2000-01-01' + to_milliseconds((time_ms // 60000) * 60000), '%H:%M:%S') AS window_start,
       level, count(*) AS n FROM uvalid GROUP BY 1, 2
"""
SLIDING_ERROR_COUNTS_SQL = """
WITH s AS (SELECT time_ms // 1000 AS sec, count(*) AS n FROM uvalid
           WHERE level = 'ERROR' AND regexp_matches(message, '[0-4a-cN-R]+') GROUP BY 1),
w AS (SELECT unnest(range(greatest(sec - 9, 0), sec + 1)) AS start, n FROM s)
SELECT strftime(TIMESTAMP '2000-01-01' + to_seconds(start), '%H:%M:%S') AS window_start, CAST(sum(n) AS BIGINT) AS n
FROM w GROUP BY start
"""
LEVEL_COUNTS_MULTI_RANGE_SQL = """
WITH r AS (SELECT 'r' || lpad(CAST(h AS VARCHAR), 2, '0') AS range_name, h * 3600000 AS lo,
                  CASE WHEN h = 21 THEN 86399999 ELSE (h + 3) * 3600000 END AS hi FROM range(0, 24, 3) t(h))
SELECT range_name, level, count(*) AS n FROM uvalid JOIN r ON time_ms > lo AND time_ms < hi
WHERE regexp_matches(message, '[0-4a-cN-R]+') GROUP BY 1, 2
"""
ERROR_BURST_SESSIONS_SQL = """
WITH e AS (SELECT host, event_ts FROM timed WHERE level = 'ERROR'),
g AS (SELECT host, event_ts, CASE WHEN lag(event_ts) OVER (PARTITION BY host ORDER BY event_ts) IS NULL
        OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY host ORDER BY event_ts)) >= 5000000
        THEN 1 ELSE 0 END AS new FROM e),
b AS (SELECT host, event_ts, sum(new) OVER (PARTITION BY host ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT host, min(event_ts) AS burst_start, max(event_ts) AS burst_end, count(*) AS errors FROM b GROUP BY host, burst
"""
