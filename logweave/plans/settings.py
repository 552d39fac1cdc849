"""Report runs driven by the ``report_settings`` table.

Settings are read and validated on the driver in slices of ``SLICE`` rows
(patterns are compiled by the JVM), so the table may have any length.

The runs of a slice are answered together: every run becomes one conditional
aggregate inside a single aggregation per report key (level or second).  With
more than one slice the parsed lines without copies are saved once and each
slice reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.functions.patterns import parse_time_of_day, pattern_error
from logweave.operators.aggregates import unique_lines
from logweave.operators.parse import valid_lines
from logweave.plans import reports
from logweave.sources import tables
from logweave.sources.results import read_results, tab_writer, write_results
from logweave.sources.text import read_log_lines
from logweave.sources.workspace import exists, hadoop_fs, new_folder

REPORTS = ("level_counts_in_range", "busiest_error_seconds", "level_counts", "longest_matching_message")
SLICE = 200


@dataclass(frozen=True)
class Setting:
    setting_name: str
    report: str | None
    start_time: str | None
    end_time: str | None
    string_pattern: str | None
    level: str | None
    reason: str | None = None

    @property
    def is_valid(self) -> bool:
        return self.reason is None


def normalise_report(name: str | None) -> str | None:
    return None if name is None else name.strip().lower()


def check_setting(spark: SparkSession, row) -> Setting:
    """Validate one settings row; ``reason`` is None when it may run."""
    report = normalise_report(row["report"])
    reason = None
    if report not in REPORTS:
        reason = "unknown report"
    elif report == "level_counts_in_range" and any(
        t is not None and parse_time_of_day(t) is None for t in (row["start_time"], row["end_time"])
    ):
        reason = "time is not HH:mm:ss.SSS"
    elif row["string_pattern"] is not None:
        err = pattern_error(spark, row["string_pattern"])
        if err is not None:
            reason = f"pattern does not compile: {err}"
    return Setting(
        row["setting_name"], report, row["start_time"], row["end_time"], row["string_pattern"], row["level"], reason
    )


def setting_slices(spark: SparkSession, settings: DataFrame, size: int = SLICE) -> Iterator[list[Setting]]:
    """Validate every settings row, in setting name order, ``size`` rows at a time."""
    rows = settings.orderBy("setting_name").toLocalIterator()
    while part := [check_setting(spark, r) for r in islice(rows, size)]:
        yield part


def _all_of(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _saved_if(needed: bool, lines: DataFrame) -> DataFrame:
    return lines.checkpoint(eager=True) if needed else lines


def validate_report_settings(spark: SparkSession, settings: DataFrame, size: int = SLICE) -> DataFrame:
    """``(setting_name, report, is_valid, reason)`` for every settings row."""
    schema = "setting_name string, report string, is_valid boolean, reason string"
    parts = [
        spark.createDataFrame([(s.setting_name, s.report, s.is_valid, s.reason) for s in checked], schema)
        for checked in setting_slices(spark, settings, size)
    ]
    return _all_of(parts, spark, schema)


def validate_report_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_report_settings(spark, tables.report_settings(spark, tables_dir))


def _run_condition(s: Setting, time_ms: Column) -> Column:
    """The predicate a line must meet to count for setting ``s``."""
    cond = F.lit(True)
    if s.report == "level_counts_in_range":
        lo = parse_time_of_day(s.start_time or reports.DEFAULT_START)
        hi = parse_time_of_day(s.end_time or reports.DEFAULT_END)
        cond = (time_ms > F.lit(lo)) & (time_ms < F.lit(hi))
    if s.report == "busiest_error_seconds":
        cond = F.col("level") == F.lit(s.level if s.level is not None else reports.DEFAULT_LEVEL)
    if s.report != "level_counts":
        cond = cond & F.col("message").rlike(s.string_pattern if s.string_pattern is not None else reports.DEFAULT_PATTERN)
    return cond


def _stack(wide: DataFrame, key: str, names: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(n).alias("setting_name"), F.col(f"_s{i}").cast("long").alias("value")) for i, n in enumerate(names)])
    return wide.select(F.col(key).alias("key"), F.explode(cells).alias("_c")).select(
        "_c.setting_name", "key", "_c.value"
    )


def run_settings(base: DataFrame, accepted: list[Setting]) -> DataFrame:
    """``(setting_name, key, value)`` for every accepted run, in two aggregations.

    ``base`` holds distinct well-formed lines: ``level, message, time_text``.
    """
    spark = base.sparkSession
    t = P.time_ms("time_text")
    by_level = [s for s in accepted if s.report != "busiest_error_seconds"]
    by_second = [s for s in accepted if s.report == "busiest_error_seconds"]
    parts = []
    if by_level:
        aggs = []
        for i, s in enumerate(by_level):
            cond = _run_condition(s, t)
            if s.report == "longest_matching_message":
                aggs.append(F.max(F.when(cond, P.code_point_length("message"))).alias(f"_s{i}"))
            else:
                aggs.append(F.count_if(cond).alias(f"_s{i}"))
        parts.append(_stack(base.groupBy("level").agg(*aggs), "level", [s.setting_name for s in by_level]))
    if by_second:
        aggs = [F.count_if(_run_condition(s, t)).alias(f"_s{i}") for i, s in enumerate(by_second)]
        keyed = base.withColumn("bucket", P.second_bucket("time_text"))
        parts.append(_stack(keyed.groupBy("bucket").agg(*aggs), "bucket", [s.setting_name for s in by_second]))
    if not parts:
        return spark.createDataFrame([], "setting_name string, key string, value bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A count of zero or a maximum over no matching line means "no row".
    return out.filter(F.col("value").isNotNull() & (F.col("value") >= 1))


def run_reports_from_settings(
    spark: SparkSession, lines: DataFrame, settings: DataFrame, root: str, size: int = SLICE
) -> DataFrame:
    """Validate all settings, then run the accepted ones and save each run.

    Rejected settings go to ``<root>/rejected`` with their reason; results go
    to ``<root>/results/setting_name=<name>``, one folder per run, which is
    empty if no line counts.
    """
    slices = list(setting_slices(spark, settings, size))
    schema = "setting_name string, reason string"
    rejected = [spark.createDataFrame(r, schema) for c in slices if (r := [(s.setting_name, s.reason) for s in c if not s.is_valid])]
    write_results(_all_of(rejected, spark, schema), f"{root}/rejected")
    base = unique_lines(valid_lines(lines).select("line_id", "level", "message", "time_text"))
    base = _saved_if(len(slices) > 1, base)
    runs = [run_settings(base, accepted) for c in slices if (accepted := [s for s in c if s.is_valid])]
    results = _all_of(runs, spark, "setting_name string, key string, value bigint")
    tab_writer(results, "errorifexists").partitionBy("setting_name").csv(f"{root}/results")
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for setting in (s for c in slices for s in c if s.is_valid):
        folder = f"{root}/results/setting_name={escape(setting.setting_name)}"
        if not exists(spark, folder):
            fs, path = hadoop_fs(spark, folder)
            fs.mkdirs(path)
    saved = read_results(spark, f"{root}/results", "key string, value bigint, setting_name string")
    return saved.select("setting_name", "key", "value")


def run_reports_from_settings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_reports_from_settings(
        spark,
        tables.log_lines(spark, tables_dir),
        tables.report_settings(spark, tables_dir),
        new_folder(spark, "settings_runs"),
    )


def pattern_hit_counts(spark: SparkSession, lines: DataFrame, settings: DataFrame, size: int = SLICE) -> DataFrame:
    """``(setting_name, level, n)``: matching lines per level for every valid pattern."""
    rows = settings.filter(F.col("string_pattern").isNotNull()).select("setting_name", "string_pattern").toLocalIterator()
    usable = [(r[0], r[1]) for r in rows if pattern_error(spark, r[1]) is None]
    base = unique_lines(valid_lines(lines).select("line_id", "level", "message"))
    base = _saved_if(len(usable) > size, base)
    parts = []
    for at in range(0, len(usable), size):
        some = usable[at : at + size]
        hits = [F.count_if(F.col("message").rlike(p)).alias(f"_s{i}") for i, (_, p) in enumerate(some)]
        parts.append(_stack(base.groupBy("level").agg(*hits), "level", [name for name, _ in some]))
    stacked = _all_of(parts, spark, "setting_name string, key string, value bigint")
    return stacked.select("setting_name", F.col("key").alias("level"), F.col("value").alias("n")).filter("n >= 1")


def pattern_hit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pattern_hit_counts(spark, tables.log_lines(spark, tables_dir), tables.report_settings(spark, tables_dir))


# -- Numbered entry point --------------------------------------------------------------------


def run_report(
    spark: SparkSession,
    number: int,
    input_path: str | None,
    output_path: str | None,
    counts_path: str | None = None,
    text_logs: bool = False,
) -> DataFrame:
    """Run report ``number`` (1-4) with its defaults over the lines at ``input_path``.

    The input is a Parquet table of lines or, with ``text_logs``, a folder
    whose files are all read as text logs, subfolders included.

    Writes the report's files and returns ``(key, value)``.  An unknown
    number or a missing location raises before anything is read or written.
    """
    if number not in (1, 2, 3, 4):
        raise ValueError(f"unknown report number {number!r}; expected 1, 2, 3 or 4")
    if not input_path or not output_path or (number == 2 and not counts_path):
        raise ValueError("report needs an input and an output location (and a counts location for report 2)")
    lines = read_log_lines(spark, input_path, recursive=True) if text_logs else spark.read.parquet(input_path)
    if number == 1:
        out = reports.save_report(reports.level_counts_in_range(lines), output_path, reports.LEVEL_COUNT_SCHEMA)
    elif number == 2:
        out = reports.save_busiest_error_seconds(lines, counts_path, output_path).drop("pos")
    elif number == 3:
        out = reports.save_report(reports.level_counts(lines), output_path, reports.LEVEL_COUNT_SCHEMA)
    else:
        out = reports.save_report(reports.longest_matching_message(lines), output_path, reports.LEVEL_LENGTH_SCHEMA)
    first, second = out.columns[:2]
    return out.select(F.col(first).alias("key"), F.col(second).cast("long").alias("value"))


def reports_from_text_logs(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """``(report, key, value)``: all four numbered reports over a folder of text logs, each saved below ``output``."""
    runs = [
        run_report(spark, number, folder, f"{output}/report_{number}", f"{output}/report_{number}_counts", text_logs=True)
        for number in (1, 2, 3, 4)
    ]
    return reduce(DataFrame.unionByName, [run.select(F.lit(i).alias("report"), "key", "value") for i, run in enumerate(runs, 1)])


def run_report_by_number_job(spark: SparkSession, tables_dir: str, number: int = 3) -> DataFrame:
    """Report ``number`` (default 3, per-level counts) over the collector's lines."""
    return run_report(
        spark,
        number,
        f"{tables_dir.rstrip('/')}/{tables.LOG_LINES}.parquet",
        new_folder(spark, f"report_{number}"),
        new_folder(spark, f"report_{number}_counts"),
    )
