"""Keeping published reports right and old logs small."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.functions.patterns import require_time_of_day
from logweave.operators.aggregates import unique_lines
from logweave.operators.parse import valid_lines
from logweave.plans.faults import error_context_lines
from logweave.plans.lines import parse_full_layout
from logweave.plans.reports import DEFAULT_END, DEFAULT_LEVEL, DEFAULT_PATTERN, DEFAULT_START
from logweave.sources import tables
from logweave.sources.versions import read_together, write_together
from logweave.sources.workspace import exists, new_folder

FIGURES_SCHEMA = "key string, value bigint, log_date date, report int"
FIGURE_KEY = ["log_date", "report", "key"]

# -- Daily reports ------------------------------------------------------------------------------


def daily_figures(lines: DataFrame) -> DataFrame:
    """``(log_date, report, key, value)``: reports 1 to 4 with their defaults on each day's lines.

    A line adds to at most four figures.  They are summed before they are
    shuffled, so a day costs one row per figure and task.
    """
    day = valid_lines(lines).withColumn("log_date", P.file_date("file_path")).filter("log_date is not null")
    seen = unique_lines(
        day.select(
            "line_id",
            "log_date",
            "level",
            P.time_ms("time_text").alias("time_ms"),
            P.second_bucket("time_text").alias("bucket"),
            P.code_point_length("message").alias("length"),
            F.col("message").rlike(DEFAULT_PATTERN).alias("matches"),
        )
    )
    in_range = (F.col("time_ms") > require_time_of_day(DEFAULT_START, "start")) & (F.col("time_ms") < require_time_of_day(DEFAULT_END, "end"))
    reports = (
        (F.col("matches") & in_range, "level", F.lit(1)),
        (F.col("matches") & (F.col("level") == DEFAULT_LEVEL), "bucket", F.lit(1)),
        (F.lit(True), "level", F.lit(1)),
        (F.col("matches"), "level", F.col("length")),
    )
    figures = [F.when(part, F.struct(F.lit(n).alias("report"), F.col(key).alias("key"), value.cast("long").alias("value"))) for n, (part, key, value) in enumerate(reports, 1)]
    each = seen.select("log_date", F.explode(F.array_compact(F.array(*figures))).alias("f")).select("log_date", "f.*")
    summed = each.groupBy(*FIGURE_KEY).agg(F.sum("value").alias("total"), F.max("value").alias("longest"))
    return summed.select(*FIGURE_KEY, F.when(F.col("report") == 4, F.col("longest")).otherwise(F.col("total")).alias("value"))


def publish_daily_reports(figures: DataFrame, path: str) -> None:
    """Write each day's reports to a folder of their own below ``path``, in place of those already there."""
    placed = figures.select("key", "value", "log_date", "report").hint("rebalance", "log_date", "report")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date", "report").parquet(path)


def in_time(lines: DataFrame, grace_s: int) -> DataFrame:
    """The lines that had arrived ``grace_s`` seconds after their file's day was over."""
    closed = (F.unix_date(P.file_date("file_path")) + 1).cast("long") * P.MICROS_PER_DAY + grace_s * 1_000_000
    return lines.filter(F.unix_micros("ingested_at") < closed)


def restate_daily_reports(lines: DataFrame, path: str) -> DataFrame:
    """Correct the reports at ``path``; returns ``(log_date, report, key, published, corrected)`` for every changed figure.

    Only the reports with a changed figure are written again.  Without new
    lines nothing is.
    """
    spark = lines.sparkSession
    figures = daily_figures(lines).checkpoint()
    published = spark.read.schema(FIGURES_SCHEMA).parquet(path).select(*FIGURE_KEY, F.col("value").alias("published"))
    compared = figures.withColumnRenamed("value", "corrected").join(published, FIGURE_KEY, "left")
    changed = compared.filter(~F.col("published").eqNullSafe(F.col("corrected"))).select(*FIGURE_KEY, "published", "corrected").checkpoint()
    if changed.limit(1).count():
        publish_daily_reports(figures.join(changed.select("log_date", "report").distinct(), ["log_date", "report"]), path)
    return changed


def restate_daily_reports_job(spark: SparkSession, tables_dir: str, grace_s: int = 3600) -> DataFrame:
    """Publish each day's reports from the lines that came in time, then correct them by all lines."""
    lines, path = tables.log_lines(spark, tables_dir), new_folder(spark, "daily_reports")
    publish_daily_reports(daily_figures(in_time(lines, grace_s)), path)
    return restate_daily_reports(lines, path)


# -- Retention ----------------------------------------------------------------------------------

LINE_COLUMNS = ["line_id", "host", "file_path", "line_no", "value", "ingested_at"]
#: Levels whose old lines are only counted, unless they led up to an error.
ROUTINE_LEVELS = ("INFO", "DEBUG", "TRACE")
RETAINED = {
    "removed": "log_date date, host string, level string, lines bigint",
    "lines": "line_id bigint, host string, file_path string, line_no bigint, value string, ingested_at timestamp",
}


def apply_log_retention(lines: DataFrame, root: str, keep_from: str = "2024-05-15") -> DataFrame:
    """Thin out lines of files from before ``keep_from``; returns the lines that stay.

    Routine lines go unless they are among the last lines that a thread wrote
    before an error.  What stays is written to ``root`` as table ``lines``,
    and ``removed`` counts the rest per day, host and level, those of earlier
    runs included.  Both appear together, so a stopped run can be repeated.
    """
    spark = lines.sparkSession
    old = lines.filter(P.file_date("file_path") < F.lit(dt.date.fromisoformat(keep_from)))
    routine = parse_full_layout(old, "file_path", "host", "level").filter(F.col("level").isin(*ROUTINE_LEVELS))
    removed = routine.join(error_context_lines(old).select("line_id"), "line_id", "left_anti").checkpoint()
    counts = removed.groupBy(P.file_date("file_path").alias("log_date"), "host", "level").agg(F.count(F.lit(1)).alias("lines"))
    before = read_together(spark, root, RETAINED) if exists(spark, root) else None
    if before:
        counts = counts.unionByName(before["removed"]).groupBy("log_date", "host", "level").agg(F.sum("lines").alias("lines"))
    kept = unique_lines(lines.select(*LINE_COLUMNS)).join(removed.select("line_id"), "line_id", "left_anti")
    write_together({"removed": counts, "lines": kept}, root)
    return read_together(spark, root, RETAINED)["lines"]


def apply_log_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_log_retention(tables.log_lines(spark, tables_dir), new_folder(spark, "retained_lines"))


# Reference SQL (DuckDB), over the parsed and full-layout views.
RESTATE_DAILY_REPORTS_SQL = """
WITH d AS (SELECT *, regexp_matches(message, '[0-4a-cN-R]+') AS hit, epoch_us(ingested_at) < epoch_us(CAST(log_date AS TIMESTAMP)) + 90000000000 AS early
           FROM (SELECT *, TRY_CAST(regexp_extract(file_path, 'app\\.([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS log_date FROM uvalid) WHERE log_date IS NOT NULL),
f AS (SELECT log_date, 1 AS report, level AS key, count(*) FILTER (WHERE early) AS published, count(*) AS corrected FROM d
      WHERE hit AND time_ms > 55060940 AND time_ms < 55139280 GROUP BY 1, 3
      UNION ALL SELECT log_date, 2, split_part(time_text, '.', 1), count(*) FILTER (WHERE early), count(*) FROM d WHERE hit AND level = 'ERROR' GROUP BY 1, 3
      UNION ALL SELECT log_date, 3, level, count(*) FILTER (WHERE early), count(*) FROM d GROUP BY 1, 3
      UNION ALL SELECT log_date, 4, level, max(length(message)) FILTER (WHERE early), max(length(message)) FROM d WHERE hit GROUP BY 1, 3)
SELECT log_date, report, key, CASE WHEN report = 4 OR published > 0 THEN published END AS published, corrected
FROM f WHERE corrected IS DISTINCT FROM CASE WHEN report = 4 OR published > 0 THEN published END
"""
APPLY_LOG_RETENTION_SQL = """
WITH s AS (SELECT f.*, row_number() OVER (PARTITION BY f.file_path, f.thread ORDER BY u.line_no, f.line_id) AS place
           FROM full_rows f JOIN uvalid u ON u.line_id = f.line_id),
c AS (SELECT DISTINCT c.line_id FROM s e JOIN s c ON c.file_path = e.file_path AND c.thread = e.thread AND c.place BETWEEN e.place - 5 AND e.place - 1 WHERE e.level = 'ERROR'),
gone AS (SELECT line_id FROM s WHERE level IN ('INFO', 'DEBUG', 'TRACE') AND line_id NOT IN (FROM c)
         AND TRY_CAST(regexp_extract(file_path, 'app\\.([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) < DATE '2024-05-15')
SELECT DISTINCT ON (line_id) line_id, host, file_path, line_no, value, ingested_at FROM log_lines WHERE line_id NOT IN (FROM gone)
"""
