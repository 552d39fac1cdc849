"""Daily upkeep of the log tables: the morning digest and one common line layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.operators.aggregates import unique_lines
from logweave.operators.parse import parse_logs
from logweave.plans.files import RECONCILE_FILE_MANIFEST_SQL, reconcile_file_manifest
from logweave.plans.lines import LINE_COLUMNS
from logweave.sources import tables
from logweave.sources.workspace import new_folder

# ``yyyy-MM-dd HH:mm:ss,SSS LEVEL [thread] logger: message``
DATED_LAYOUT_REGEX = (
    r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2}) ((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]),([0-9]{3}) (\S+) \[(.*?)\] (\S+): (.*)\z"
)


def daily_log_digest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per day: files received and incomplete, lines, malformed lines, errors and their busiest second.

    Lines belong to the day in their file's name.  They are counted per
    second with errors first, so a day is a sum over at most 86,400 seconds.
    """
    parsed = parse_logs(lines, on_malformed="keep").withColumn("log_date", P.file_date("file_path")).filter("log_date is not null")
    error_second = F.when(F.col("is_valid") & (F.col("level") == "ERROR"), P.second_bucket("time_text"))
    per_second = (
        unique_lines(parsed.select("line_id", "log_date", "is_valid", error_second.alias("second")))
        .groupBy("log_date", "is_valid", "second")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    has_errors = F.col("second").isNotNull()
    by_day = per_second.groupBy("log_date").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(~F.col("is_valid"), F.col("n"))).alias("malformed_lines"),
        F.sum(F.when(has_errors, F.col("n"))).alias("error_lines"),
        F.min(F.when(has_errors, F.struct((-F.col("n")).alias("less"), "second"))).alias("peak"),
    )
    status = reconcile_file_manifest(lines, files).select("file_path", "status")
    manifest = files.select("file_path", "log_date").join(status, "file_path").groupBy("log_date").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("status").isin("short", "missing")).alias("incomplete_files")
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return manifest.join(by_day, "log_date", "full_outer").select(
        "log_date",
        *map(count, ["files", "incomplete_files", "lines", "malformed_lines", "error_lines"]),
        F.col("peak.second").alias("busiest_second"),
        F.coalesce(-F.col("peak.less"), F.lit(0)).alias("busiest_errors"),
    )


def daily_log_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_log_digest(tables.log_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def unify_log_layouts(lines: DataFrame) -> DataFrame:
    """Distinct lines with those of the dated layout rewritten as ``time [thread] LEVEL logger - message``.

    ``converted`` marks the rewritten ones.  All other values stay as they are.
    """
    part = lambda i: F.regexp_extract("value", DATED_LAYOUT_REGEX, i)
    converted = F.coalesce(F.col("value").rlike(DATED_LAYOUT_REGEX) & part(1).try_cast("date").isNotNull(), F.lit(False))
    level = F.concat(part(4), F.repeat(F.lit(" "), 5 - F.length(part(4))))
    value = F.concat(part(2), F.lit("."), part(3), F.lit(" ["), part(5), F.lit("] "), level, F.lit(" "), part(6), F.lit(" - "), part(7))
    marked = unique_lines(lines.select(*LINE_COLUMNS)).withColumn("converted", converted)
    return marked.withColumn("value", F.when(F.col("converted"), value).otherwise(F.col("value")))


def unify_log_layouts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unified lines as a table that the reports can read, and read it back."""
    path = new_folder(spark, "unified_lines")
    unify_log_layouts(tables.log_lines(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB), over the views of ``PARSED_LINES_SQL``.
DAILY_LOG_DIGEST_SQL = (
    "WITH st AS ("
    + RECONCILE_FILE_MANIFEST_SQL
    + r"""),
f AS (SELECT log_date, count(*) AS files, count(*) FILTER (WHERE status IN ('short', 'missing')) AS incomplete
      FROM log_files JOIN st USING (file_path) GROUP BY 1),
u AS (SELECT DISTINCT ON (line_id) line_id, is_valid, is_valid AND level = 'ERROR' AS bad, split_part(time_text, '.', 1) AS second,
             TRY_CAST(regexp_extract(file_path, 'app\.([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS log_date FROM parsed),
l AS (SELECT log_date, count(*) AS lines, count(*) FILTER (WHERE NOT is_valid) AS malformed, count(*) FILTER (WHERE bad) AS errors
      FROM u WHERE log_date IS NOT NULL GROUP BY 1),
s AS (SELECT log_date, second, count(*) AS n FROM u WHERE bad GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY n DESC, second) AS r FROM s)
SELECT coalesce(f.log_date, l.log_date) AS log_date, coalesce(files, 0) AS files, coalesce(incomplete, 0) AS incomplete_files,
       coalesce(lines, 0) AS lines, coalesce(malformed, 0) AS malformed_lines, coalesce(errors, 0) AS error_lines,
       p.second AS busiest_second, coalesce(p.n, 0) AS busiest_errors
FROM f FULL JOIN l ON f.log_date = l.log_date LEFT JOIN p ON p.log_date = l.log_date AND p.r = 1
"""
)
UNIFY_LOG_LAYOUTS_SQL = r"""
WITH u AS (SELECT DISTINCT ON (line_id) line_id, host, file_path, line_no, value, ingested_at,
             regexp_extract(value, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]),([0-9]{3}) (\S+) \[(.*?)\] (\S+): (.*)$',
                            ['day', 'time', 'ms', 'level', 'thread', 'logger', 'message'], 's') AS p FROM log_lines)
SELECT line_id, host, file_path, line_no,
       CASE WHEN TRY_CAST(p.day AS DATE) IS NOT NULL
            THEN p.time || '.' || p.ms || ' [' || p.thread || '] ' || rpad(p.level, greatest(5, length(p.level))::INTEGER, ' ') || ' ' || p.logger || ' - ' || p.message
            ELSE value END AS value,
       ingested_at, TRY_CAST(p.day AS DATE) IS NOT NULL AS converted
FROM u
"""
