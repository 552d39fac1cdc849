"""Tables saved once that answer later questions about messages without the log lines.

The word index finds the lines that hold given words.  The day tables tell how
many different messages occurred in any span of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.plans.lines import parse_full_layout
from logweave.sources import tables
from logweave.sources.workspace import new_folder

WORD_INDEX_SCHEMA = "word string, file_path string, line_ids array<bigint>, lines bigint"
DAY_MESSAGES_SCHEMA = "message binary, log_date date"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def write_word_index(lines: DataFrame, root: str) -> None:
    """Write one row per word and file: the ids of the lines that hold the word, ascending.

    Words are the pieces of a message between spaces, with A to Z in lower
    case.  The index is sorted by word, so a search reads few row groups.
    """
    words = F.array_remove(F.array_distinct(F.split(F.translate("message", UPPER, LOWER), " ")), "")
    found = parse_full_layout(lines, "file_path", "message").select("line_id", "file_path", F.explode(words).alias("word"))
    index = found.groupBy("word", "file_path").agg(F.array_sort(F.collect_list("line_id")).alias("line_ids"), F.count(F.lit(1)).alias("lines"))
    index.repartitionByRange("word", "file_path").sortWithinPartitions("word", "file_path").write.parquet(root)


def read_word_index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(WORD_INDEX_SCHEMA).parquet(root)


def lines_with_words(index: DataFrame, words: Sequence[str]) -> DataFrame:
    """``(file_path, line_id)`` of the lines that hold all of ``words``, from the index alone."""
    wanted = sorted({word.translate(str.maketrans(UPPER, LOWER)) for word in words})
    if not wanted or any(" " in word or not word for word in wanted):
        raise ValueError("give at least one word; words hold no spaces")
    held = index.filter(F.col("word").isin(wanted)).groupBy("file_path").agg(F.collect_list("line_ids").alias("lists"))
    in_every = F.aggregate(F.slice("lists", 2, len(wanted)), F.get("lists", F.lit(0)), F.array_intersect)
    return held.filter(F.size("lists") == len(wanted)).select("file_path", F.explode(in_every).alias("line_id"))


def message_word_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_folder(spark, "word_index")
    write_word_index(tables.log_lines(spark, tables_dir), root)
    return read_word_index(spark, root)


def save_day_messages(lines: DataFrame, root: str) -> None:
    """Save each day's different messages, as digests, in a folder of the day.

    The day is the one in the file name.  Only days in ``lines`` are written,
    so a new day needs its own lines only, and saving a day again replaces it.
    """
    dated = parse_full_layout(lines, "file_path", "message").withColumn("log_date", P.file_date("file_path")).filter("log_date is not null")
    different = dated.select(F.unhex(F.sha2("message", 256)).alias("message"), "log_date").distinct()
    different.hint("rebalance", "log_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(root)


def distinct_messages_of_spans(saved: DataFrame) -> DataFrame:
    """``(first_day, last_day, messages)`` for every span between two of the saved days.

    A message counts in a span at its first day there, which is a day whose
    previous occurrence lies before the span.  So it is enough to count the
    messages per day and previous day.  That table is small, and every span is
    a sum over it.
    """
    by_day = Window.partitionBy("message").orderBy("log_date")
    counts = saved.withColumn("previous", F.lag("log_date").over(by_day)).groupBy("log_date", "previous").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    days = counts.select("log_date").distinct()
    spans = days.select(F.col("log_date").alias("first_day")).join(days.select(F.col("log_date").alias("last_day")), F.col("first_day") <= F.col("last_day"))
    inside = F.col("log_date").between(F.col("first_day"), F.col("last_day")) & (F.col("previous").isNull() | (F.col("previous") < F.col("first_day")))
    return spans.join(counts, inside).groupBy("first_day", "last_day").agg(F.sum("n").alias("messages"))


def distinct_messages_any_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_folder(spark, "day_messages")
    save_day_messages(tables.log_lines(spark, tables_dir), root)
    return distinct_messages_of_spans(spark.read.schema(DAY_MESSAGES_SCHEMA).parquet(root))


# Reference SQL (DuckDB), over the parsed and full-layout views.
MESSAGE_WORD_INDEX_SQL = """
WITH w AS (SELECT DISTINCT line_id, file_path, unnest(string_split(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')) AS word FROM full_rows)
SELECT word, file_path, list(line_id ORDER BY line_id) AS line_ids, count(*) AS lines FROM w WHERE word <> '' GROUP BY 1, 2
"""
DISTINCT_MESSAGES_ANY_DAYS_SQL = """
WITH m AS (SELECT DISTINCT message, TRY_CAST(regexp_extract(file_path, 'app\\.([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day FROM full_rows),
d AS (SELECT DISTINCT day FROM m WHERE day IS NOT NULL)
SELECT a.day AS first_day, b.day AS last_day, count(DISTINCT m.message) AS messages
FROM d a JOIN d b ON a.day <= b.day JOIN m ON m.day BETWEEN a.day AND b.day GROUP BY 1, 2
"""
