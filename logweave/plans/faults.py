"""What leads to errors: first occurrences, context, warnings and slow operations.

Messages are grouped by kind: the whole message with every word that holds a
digit replaced by ``#``, so one message with different numbers is one kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logweave.functions import parsing as P
from logweave.operators.parse import valid_lines
from logweave.operators.sequences import with_rows_before
from logweave.plans.files import LINE_CHUNK
from logweave.plans.lines import parse_full_layout
from logweave.plans.timeline import with_event_ts
from logweave.sources import tables


def message_kind(message: str = "message") -> Column:
    """The message with every word that holds a digit replaced by ``#``."""
    return F.regexp_replace(message, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#")


def timed_full_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Full-layout lines with their ``event_ts``, each line once."""
    full = parse_full_layout(lines, "file_path", "time_text", *columns)
    return with_event_ts(full, valid_lines(lines))


def first_seen_errors(lines: DataFrame) -> DataFrame:
    """``(kind, first_seen, first_line_id, first_host, error_lines, hosts)`` per kind of ERROR message.

    Counting per kind and host first keeps a frequent kind from gathering in
    one task and makes the number of hosts a plain count.
    """
    errors = timed_full_lines(lines, "host", "level", "message").filter(F.col("level") == "ERROR")
    by_host = errors.groupBy(message_kind().alias("kind"), "host").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct("event_ts", "line_id")).alias("first")
    )
    return by_host.groupBy("kind").agg(F.min(F.struct("first", "host")).alias("f"), F.sum("lines").alias("error_lines"), F.count(F.lit(1)).alias("hosts")).select(
        "kind",
        F.col("f.first.event_ts").alias("first_seen"),
        F.col("f.first.line_id").alias("first_line_id"),
        F.col("f.host").alias("first_host"),
        "error_lines",
        "hosts",
    )


def first_seen_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_seen_errors(tables.log_lines(spark, tables_dir))


def operation_latency_per_day(lines: DataFrame) -> DataFrame:
    """``(operation, log_date, n, p50_ms, p95_ms, max_ms)`` of the durations that messages report.

    A duration is a whole number followed by the word ``ms``; the first one of
    a message counts.  Quantiles are exact.  They come from the number of
    lines per distinct duration, so a frequent operation sorts its distinct
    durations, not its lines.
    """
    duration = F.regexp_extract("message", r"(?<![^ ])([0-9]{1,18}) ms(?![^ ])", 1)
    timed = timed_full_lines(lines, "message").withColumn("ms", duration).filter("ms <> ''")
    key = ["operation", "log_date"]
    counts = timed.groupBy(message_kind().alias("operation"), P.utc_date("event_ts").alias("log_date"), F.col("ms").cast("long").alias("ms")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    per_day = Window.partitionBy(*key)
    placed = counts.withColumn("upto", F.sum("lines").over(per_day.orderBy("ms"))).withColumn("n", F.sum("lines").over(per_day))
    quantile = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("n") * percent, F.col("ms")))
    return placed.groupBy(*key).agg(
        F.max("n").alias("n"), quantile(50).alias("p50_ms"), quantile(95).alias("p95_ms"), F.max("ms").alias("max_ms")
    )


def operation_latency_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operation_latency_per_day(tables.log_lines(spark, tables_dir))


def warnings_before_errors(lines: DataFrame, window_s: int = 60) -> DataFrame:
    """``(kind, warnings, followed, share, lift)`` per kind of WARN message.

    A warning is followed if its host logs an ERROR later than it by at most
    ``window_s`` seconds.  Time is cut into slots as long as the window.  An
    error that follows a warning lies in the warning's slot or the next one,
    so the last error of the one and the first error of the other decide, and
    warnings never meet single errors.
    """
    window = int(window_s) * 1_000_000
    logged = timed_full_lines(lines, "host", "level", "message").withColumn("at", F.unix_micros("event_ts"))
    logged = logged.withColumn("slot", F.floor(F.col("at") / window))
    slots = logged.filter(F.col("level") == "ERROR").groupBy("host", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    decisive = (
        slots.select("host", "slot", "last", F.lit(None).cast("long").alias("next"))
        .unionByName(slots.select("host", (F.col("slot") - 1).alias("slot"), F.lit(None).cast("long").alias("last"), F.col("first").alias("next")))
        .groupBy("host", "slot")
        .agg(F.max("last").alias("last"), F.max("next").alias("next"))
    )
    follows = F.coalesce(F.col("last") > F.col("at"), F.lit(False)) | F.coalesce(F.col("next") <= F.col("at") + window, F.lit(False))
    kinds = (
        logged.filter(F.col("level") == "WARN")
        .join(decisive, ["host", "slot"], "left")
        .groupBy(message_kind().alias("kind"))
        .agg(F.count(F.lit(1)).alias("warnings"), F.count_if(follows).alias("followed"))
        .checkpoint()
    )
    every = kinds.agg(F.sum("warnings").alias("warnings"), F.sum("followed").alias("followed")).first()
    usual = every.followed / every.warnings if every.followed else None
    share = F.col("followed") / F.col("warnings")
    return kinds.select("kind", "warnings", "followed", share.alias("share"), (share / F.lit(usual).cast("double")).alias("lift"))


def warnings_before_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warnings_before_errors(tables.log_lines(spark, tables_dir))


def error_context_lines(lines: DataFrame, before: int = 5) -> DataFrame:
    """``(error_line_id, steps_back, line_id, time_text, level, message)``: what a thread wrote before each ERROR.

    The lines of a file and thread are one sequence.  Only the errors leave
    the window over it, each with the ``before`` lines that it saw.
    """
    thread = ["file_path", "thread"]
    columns = ["line_id", "time_text", "level", "message"]
    full = parse_full_layout(lines, *thread, "line_no", "time_text", "level", "message")
    errors = with_rows_before(full, thread, "line_no", "line_id", F.struct(*columns), "context", before, LINE_CHUNK, F.col("level") == "ERROR")
    steps = errors.select(F.col("line_id").alias("error_line_id"), F.posexplode(F.reverse("context")).alias("pos", "c"))
    return steps.select("error_line_id", (F.col("pos") + 1).alias("steps_back"), "c.*")


def error_context_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_context_lines(tables.log_lines(spark, tables_dir))


# Reference SQL (DuckDB), over the parsed, dated and full-layout views.
FIRST_SEEN_ERRORS_SQL = """
WITH k AS (SELECT f.line_id, f.host, t.event_ts, regexp_replace(f.message, '[^ ]*[0-9][^ ]*', '#', 'g') AS kind
           FROM full_rows f JOIN timed t ON t.line_id = f.line_id WHERE f.level = 'ERROR'),
o AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY event_ts, line_id) AS r FROM k)
SELECT kind, max(event_ts) FILTER (WHERE r = 1) AS first_seen, max(line_id) FILTER (WHERE r = 1) AS first_line_id,
       max(host) FILTER (WHERE r = 1) AS first_host, count(*) AS error_lines, count(DISTINCT host) AS hosts FROM o GROUP BY 1
"""
OPERATION_LATENCY_PER_DAY_SQL = """
WITH d AS (SELECT regexp_replace(f.message, '[^ ]*[0-9][^ ]*', '#', 'g') AS operation, CAST(t.event_ts AS DATE) AS log_date,
                  TRY_CAST(regexp_extract(f.message, '(?:^| )([0-9]{1,18}) ms(?: |$)', 1) AS BIGINT) AS ms
           FROM full_rows f JOIN timed t ON t.line_id = f.line_id),
o AS (SELECT *, row_number() OVER (PARTITION BY operation, log_date ORDER BY ms) AS r,
             count(*) OVER (PARTITION BY operation, log_date) AS n FROM d WHERE ms IS NOT NULL)
SELECT operation, log_date, max(n) AS n, max(ms) FILTER (WHERE r = (n + 1) // 2) AS p50_ms,
       max(ms) FILTER (WHERE r = (95 * n + 99) // 100) AS p95_ms, max(ms) AS max_ms FROM o GROUP BY 1, 2
"""
WARNINGS_BEFORE_ERRORS_SQL = """
WITH l AS (SELECT f.line_id, f.host, f.level, f.message, t.event_ts FROM full_rows f JOIN timed t ON t.line_id = f.line_id),
e AS (SELECT DISTINCT host, event_ts FROM l WHERE level = 'ERROR'),
w AS (SELECT regexp_replace(message, '[^ ]*[0-9][^ ]*', '#', 'g') AS kind, e.event_ts <= l.event_ts + INTERVAL 60 SECOND AS hit
      FROM (SELECT *, event_ts + INTERVAL 1 MICROSECOND AS after FROM l WHERE level = 'WARN') l
      ASOF LEFT JOIN e ON e.host = l.host AND e.event_ts >= l.after),
k AS (SELECT kind, count(*) AS warnings, count(*) FILTER (WHERE hit) AS followed FROM w GROUP BY 1)
SELECT kind, warnings, followed, followed / warnings AS share,
       (followed / warnings) / nullif(sum(followed) OVER () / sum(warnings) OVER (), 0) AS lift FROM k
"""
ERROR_CONTEXT_LINES_SQL = """
WITH s AS (SELECT f.*, row_number() OVER (PARTITION BY f.file_path, f.thread ORDER BY u.line_no, f.line_id) AS place
           FROM full_rows f JOIN uvalid u ON u.line_id = f.line_id)
SELECT e.line_id AS error_line_id, CAST(e.place - c.place AS INTEGER) AS steps_back, c.line_id, c.time_text, c.level, c.message
FROM s e JOIN s c ON c.file_path = e.file_path AND c.thread = e.thread AND c.place BETWEEN e.place - 5 AND e.place - 1
WHERE e.level = 'ERROR'
"""
