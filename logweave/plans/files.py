"""Per-file jobs: ordering inside files, gaps, stack traces and the manifest.

Order inside a file is ``line_no``.  Looking back to the previous line uses
:func:`~logweave.operators.sequences.with_previous`, which splits each file
into chunks of ``LINE_CHUNK`` line numbers, so a very large file is spread
over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.operators.aggregates import count_lines_by_key, unique_lines
from logweave.operators.parse import parse_logs, valid_lines
from logweave.operators.sequences import with_previous
from logweave.sources import tables

LINE_CHUNK = 1 << 16


def valid_timed_lines(lines: DataFrame) -> DataFrame:
    """Distinct well-formed lines with ``file_path``, ``line_no`` and ``time_ms``."""
    v = valid_lines(lines).select("line_id", "file_path", "line_no", P.time_ms("time_text").alias("time_ms"))
    return unique_lines(v)


def with_previous_time(lines: DataFrame) -> DataFrame:
    """Distinct well-formed lines with ``prev_time_ms`` of the previous one in the file."""
    return with_previous(valid_timed_lines(lines), ["file_path"], "line_no", "time_ms", "prev_time_ms", LINE_CHUNK)


def clock_regressions(lines: DataFrame) -> DataFrame:
    """Lines whose time of day is earlier than the previous line of their file."""
    d = with_previous_time(lines).filter(F.col("time_ms") < F.col("prev_time_ms"))
    return d.select(
        "file_path", "line_no", "time_ms", "prev_time_ms", (F.col("prev_time_ms") - F.col("time_ms")).alias("back_ms")
    )


def clock_regressions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clock_regressions(tables.log_lines(spark, tables_dir))


def silent_gaps(lines: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Lines that follow the previous line of their file by at least ``gap_ms``."""
    d = with_previous_time(lines).withColumn("gap_ms", F.col("time_ms") - F.col("prev_time_ms"))
    return d.filter(F.col("gap_ms") >= F.lit(gap_ms)).select("file_path", "line_no", "gap_ms")


def silent_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silent_gaps(tables.log_lines(spark, tables_dir))


def file_time_spans(lines: DataFrame) -> DataFrame:
    """``(file_path, lines, first_time, last_time)`` by line number, not by time.

    Line number and time of day share one whole number while aggregating; texts
    there would make Spark sort all lines.
    """
    place = F.col("line_no") * P.MS_PER_DAY + P.time_ms("time_text")
    d = unique_lines(valid_lines(lines).select("line_id", "file_path", place.alias("place")))
    spans = d.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"), F.max("place").alias("last"))
    time = lambda c: P.ms_to_time_text(F.pmod(F.col(c), F.lit(P.MS_PER_DAY)))
    return spans.select("file_path", "lines", time("first").alias("first_time"), time("last").alias("last_time"))


def file_time_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_time_spans(tables.log_lines(spark, tables_dir))


def is_continuation(value: str = "value"):
    """A stack-trace continuation: starts with a TAB or with 'Caused by:'."""
    v = F.col(value)
    return v.isNotNull() & (v.startswith("\t") | v.startswith("Caused by:"))


def multiline_event_assembly(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, level, continuation_lines)`` for lines that own a stack trace.

    A continuation belongs to the nearest well-formed line above it in the same
    file; continuations with no such line are ignored.  Levels are looked up
    for the lines that own one only.
    """
    p = parse_logs(unique_lines(lines.select("line_id", "file_path", "line_no", "value")), on_malformed="keep")
    p = p.filter(F.col("is_valid") | is_continuation("value")).select(
        "file_path", "line_no", "is_valid", "level", is_continuation("value").alias("_cont")
    )
    anchored = with_previous(p.drop("level"), ["file_path"], "line_no", F.when(F.col("is_valid"), F.col("line_no")), "_owner", LINE_CHUNK)
    conts = anchored.filter(F.col("_cont") & ~F.col("is_valid") & F.col("_owner").isNotNull())
    owners = conts.groupBy("file_path", F.col("_owner").alias("line_no")).agg(F.count(F.lit(1)).alias("continuation_lines"))
    levels = valid_lines(lines).select("file_path", "line_no", "level")
    return levels.join(owners, ["file_path", "line_no"]).select("file_path", "line_no", "level", "continuation_lines").distinct()


def multiline_event_assembly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multiline_event_assembly(tables.log_lines(spark, tables_dir))


# -- Manifest ---------------------------------------------------------------------


def reconcile_file_manifest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compare the manifest with received lines; one row per known file path.

    ``status`` is the first of: unlisted, missing, open, short, over, ok.
    """
    received = count_lines_by_key(lines.select("line_id", "file_path"), "file_path", "received_lines")
    manifest = files.select("file_path", F.col("declared_lines").cast("long"), F.lit(True).alias("_listed"))
    j = manifest.join(received, "file_path", "full_outer")
    rec = F.coalesce(F.col("received_lines"), F.lit(0)).cast("long")
    decl = F.col("declared_lines")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(rec == 0, "missing")
        .when(decl.isNull(), "open")
        .when(rec < decl, "short")
        .when(rec > decl, "over")
        .otherwise("ok")
    )
    return j.select("file_path", "declared_lines", rec.alias("received_lines"), status.alias("status"))


def reconcile_file_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_file_manifest(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def missing_line_numbers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(file_path, first_missing, last_missing)``: runs of line numbers never received.

    Only closed files (``declared_lines`` set) are checked, over 1..declared.
    Each file gets a sentinel at ``declared + 1``; a run is the gap between a
    received number (or the sentinel) and the previous received number.
    Repeated deliveries only add equal numbers, which never open a run.
    """
    closed = files.filter(F.col("declared_lines").isNotNull()).select(
        "file_path", F.col("declared_lines").cast("long").alias("_declared")
    )
    got = lines.select("file_path", "line_no").join(closed, "file_path")
    got = got.filter((F.col("line_no") >= 1) & (F.col("line_no") <= F.col("_declared"))).select("file_path", "line_no")
    sentinels = closed.select("file_path", (F.col("_declared") + 1).alias("line_no"))
    numbered = with_previous(got.unionByName(sentinels), ["file_path"], "line_no", "line_no", "_prev", LINE_CHUNK)
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    runs = numbered.filter(F.col("line_no") - prev > 1)
    return runs.select("file_path", (prev + 1).alias("first_missing"), (F.col("line_no") - 1).alias("last_missing"))


def missing_line_numbers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_line_numbers(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


# Reference SQL (DuckDB), over the views of ``PARSED_LINES_SQL``.
PREVIOUS_LINES_SQL = """
prevd AS (
  SELECT file_path, line_no, time_ms,
         lag(time_ms) OVER (PARTITION BY file_path ORDER BY line_no) AS prev_time_ms FROM uvalid)
"""
CLOCK_REGRESSIONS_SQL = """
SELECT file_path, line_no, time_ms, prev_time_ms, prev_time_ms - time_ms AS back_ms
FROM prevd WHERE time_ms < prev_time_ms
"""
SILENT_GAPS_SQL = "SELECT file_path, line_no, time_ms - prev_time_ms AS gap_ms FROM prevd WHERE time_ms - prev_time_ms >= 60000"
FILE_TIME_SPANS_SQL = """
SELECT file_path, count(*) AS lines, arg_min(time_text, line_no) AS first_time, arg_max(time_text, line_no) AS last_time
FROM uvalid GROUP BY 1
"""
MULTILINE_EVENT_ASSEMBLY_SQL = """
WITH u AS (SELECT DISTINCT ON (line_id) * FROM parsed),
k AS (SELECT file_path, line_no, is_valid, level,
             value IS NOT NULL AND (starts_with(value, chr(9)) OR starts_with(value, 'Caused by:')) AS cont FROM u),
o AS (SELECT *, last_value(CASE WHEN is_valid THEN line_no END IGNORE NULLS) OVER (
        PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS owner FROM k
      WHERE is_valid OR cont)
SELECT o.file_path, o.owner AS line_no, v.level, count(*) AS continuation_lines
FROM o JOIN k v ON v.file_path = o.file_path AND v.line_no = o.owner AND v.is_valid
WHERE o.cont AND NOT o.is_valid AND o.owner IS NOT NULL GROUP BY 1, 2, 3
"""
RECONCILE_FILE_MANIFEST_SQL = """
WITH r AS (SELECT file_path, count(DISTINCT line_id) AS received FROM log_lines GROUP BY 1)
SELECT coalesce(f.file_path, r.file_path) AS file_path, f.declared_lines, coalesce(r.received, 0) AS received_lines,
  CASE WHEN f.file_path IS NULL THEN 'unlisted' WHEN coalesce(r.received, 0) = 0 THEN 'missing'
       WHEN f.declared_lines IS NULL THEN 'open' WHEN r.received < f.declared_lines THEN 'short'
       WHEN r.received > f.declared_lines THEN 'over' ELSE 'ok' END AS status
FROM log_files f FULL OUTER JOIN r ON f.file_path = r.file_path
"""
MISSING_LINE_NUMBERS_SQL = """
WITH c AS (SELECT file_path, declared_lines AS d FROM log_files WHERE declared_lines IS NOT NULL),
g AS (SELECT DISTINCT l.file_path, l.line_no FROM log_lines l JOIN c USING (file_path) WHERE l.line_no BETWEEN 1 AND c.d
      UNION ALL SELECT file_path, d + 1 FROM c),
p AS (SELECT file_path, line_no, coalesce(lag(line_no) OVER (PARTITION BY file_path ORDER BY line_no), 0) AS prev FROM g)
SELECT file_path, prev + 1 AS first_missing, line_no - 1 AS last_missing FROM p WHERE line_no - prev > 1
"""
