"""What threads write in which order: frequent series of messages and unlikely steps.

A sequence holds the multi-word messages of one file and thread in the order
of their lines.  Messages count by their kind, with words that hold a digit
replaced by ``#``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.sequences import with_place, with_previous
from logweave.plans.faults import message_kind
from logweave.plans.files import LINE_CHUNK
from logweave.plans.lines import parse_full_layout
from logweave.sources import tables

THREAD = ["file_path", "thread"]


def thread_messages(lines: DataFrame) -> DataFrame:
    """``(line_id, file_path, thread, place, kind)``: every multi-word message with its place in its sequence."""
    rows = parse_full_layout(lines, *THREAD, "line_no", "message").filter(F.contains("message", F.lit(" ")))
    kinds = rows.select("line_id", *THREAD, "line_no", message_kind().alias("kind"))
    return with_place(kinds, THREAD, "line_no", "line_id", "place", LINE_CHUNK).drop("line_no")


def _frequent(runs: DataFrame, least_files: float) -> DataFrame:
    """``(run, left, right, files, occurrences)`` of the runs that occur in enough files."""
    per_file = runs.groupBy("run", "left", "right", "file_path").agg(F.count(F.lit(1)).alias("n"))
    counts = per_file.groupBy("run", "left", "right").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("occurrences"))
    return counts.filter(F.col("files") >= least_files).checkpoint()


def frequent_kind_sequences(lines: DataFrame, min_percent: float = 10.0) -> DataFrame:
    """``(kinds, files, occurrences)``: series of kinds that follow directly on each other in many files.

    Series grow by one message per round.  A series can only be frequent if the
    one without its last message and the one without its first are, so only
    places where both begin, one after the other, are looked at.  Rounds end
    when no longer series is frequent.
    """
    messages = thread_messages(lines).select(*THREAD, "place", "kind").checkpoint()
    least_files = messages.select("file_path").distinct().count() * min_percent / 100
    single = messages.select(*THREAD, "place", F.xxhash64("kind").alias("run"), F.lit(0).cast("long").alias("left"), F.lit(0).cast("long").alias("right"), "kind")
    frequent = _frequent(single, least_files)
    names = single.join(frequent, "run", "left_semi").groupBy("run").agg(F.array(F.min("kind")).alias("kinds"))
    results: list[DataFrame] = []
    runs = single
    while frequent.limit(1).count():
        runs = runs.join(frequent.select("run"), "run", "left_semi").select(*THREAD, "place", "run").checkpoint()
        next_runs = runs.select(*THREAD, (F.col("place") - 1).alias("place"), F.col("run").alias("right"))
        runs = runs.withColumnRenamed("run", "left").join(next_runs, [*THREAD, "place"]).withColumn("run", F.xxhash64("left", "right"))
        frequent = _frequent(runs, least_files)
        of = lambda side: names.select(F.col("run").alias(side), F.col("kinds").alias(f"{side}_kinds"))
        grown = frequent.join(of("left"), "left").join(of("right"), "right")
        grown = grown.select("run", F.concat("left_kinds", F.slice("right_kinds", -1, 1)).alias("kinds"), "files", "occurrences").checkpoint()
        results.append(grown.select("kinds", "files", "occurrences"))
        names = grown.select("run", "kinds")
    if not results:
        return frequent.select(F.array(F.lit("")).alias("kinds"), "files", "occurrences")
    every = results[0]
    for longer in results[1:]:
        every = every.unionByName(longer)
    return every


def frequent_kind_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_kind_sequences(tables.log_lines(spark, tables_dir))


def unlikely_message_successions(lines: DataFrame, limit: float = 0.001) -> DataFrame:
    """``(line_id, prev_line_id, kind, prev_kind, probability)``: messages that hardly ever follow the one before.

    The probability of a step is its share of all steps from the same kind.
    """
    before = F.struct("line_id", "kind")
    steps = with_previous(thread_messages(lines), THREAD, "place", before, "before", LINE_CHUNK).filter("before is not null")
    steps = steps.select("line_id", F.col("before.line_id").alias("prev_line_id"), "kind", F.col("before.kind").alias("prev_kind")).checkpoint()
    pairs = steps.groupBy("prev_kind", "kind").agg(F.count(F.lit(1)).alias("n"))
    every = pairs.groupBy("prev_kind").agg(F.sum("n").alias("every"))
    unlikely = pairs.join(every, "prev_kind").withColumn("probability", F.col("n") / F.col("every")).filter(F.col("probability") < limit)
    return steps.join(unlikely.drop("n", "every"), ["prev_kind", "kind"]).select("line_id", "prev_line_id", "kind", "prev_kind", "probability")


def unlikely_message_successions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unlikely_message_successions(tables.log_lines(spark, tables_dir))


# Reference SQL (DuckDB), over the parsed and full-layout views.
UNLIKELY_MESSAGE_SUCCESSIONS_SQL = """
WITH k AS (SELECT f.line_id, f.file_path, f.thread, u.line_no, regexp_replace(f.message, '[^ ]*[0-9][^ ]*', '#', 'g') AS kind
           FROM full_rows f JOIN (SELECT DISTINCT line_id, line_no FROM log_lines) u ON u.line_id = f.line_id WHERE contains(f.message, ' ')),
s AS (SELECT *, lag(line_id) OVER w AS prev_line_id, lag(kind) OVER w AS prev_kind FROM k WINDOW w AS (PARTITION BY file_path, thread ORDER BY line_no, line_id)),
p AS (SELECT *, count(*) OVER (PARTITION BY prev_kind, kind) / count(*) OVER (PARTITION BY prev_kind) AS probability FROM s WHERE prev_line_id IS NOT NULL)
SELECT line_id, prev_line_id, kind, prev_kind, probability FROM p WHERE probability < 0.001
"""
