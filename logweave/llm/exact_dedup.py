"""Exact de-duplication by merging sorted digest runs up a tree.

Every partition first reduces its documents to a run: one row per distinct
text digest with the smallest document id and the number of copies.  Runs
then meet in rounds.  In each round ``FAN_IN`` neighbouring runs merge into
one, and a digest keeps its smallest id.  A digest that a third of all
documents share therefore reaches the top as a handful of rows per round,
never as one large group.  The answer goes back down to the documents through
the same runs, so no join meets all copies under one key either.

A digest is the SHA-256 of the normalised text.  Every merge also compares the
text's length and an independent 64-bit hash, so two texts count as equal
only when all three agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import tables

FAN_IN = 16
_KEY = ["digest", "check"]


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(id, digest, check, run)`` per document; null text counts as empty."""
    text = F.regexp_replace(tables.text_of(text_column), tables.WHITE_SPACE, " ")
    return (
        docs.select(F.col(id_column).alias("id"), text.alias("text"))
        .select(
            "id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.xxhash64("text", F.length("text")).alias("check"),
            F.spark_partition_id().alias("run"),
        )
    )


def merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge each ``fan_in`` neighbouring runs; a digest keeps its smallest id and all its copies."""
    return (
        runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        .groupBy(*_KEY, "run")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))
    )


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Returns one row per input row: ``id, keep_id, group_size, digest``.
    ``keep_id`` is the smallest id of the group; null ids sort last and an
    all-null group keeps null.  Repeated rows each count.  An empty table
    gives an empty result.  Other columns of ``docs`` are ignored.
    """
    documents = tables.saved(digests(docs, id_column, text_column))
    leaves = documents.groupBy(*_KEY, "run").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    last_run = documents.agg(F.max("run")).first()[0] or 0
    top = leaves
    while last_run > 0:
        top = merge_runs(top, fan_in)
        last_run //= fan_in
    winners = top.select(*_KEY, "keep_id", F.col("copies").alias("group_size"))
    answers = leaves.select(*_KEY, "run").join(winners, _KEY)
    return documents.join(answers, [*_KEY, "run"]).select("id", "keep_id", "group_size", "digest")


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, one per distinct text, with all their columns.

    Of repeated rows with the same id and text one stays.
    """
    groups = exact_groups(docs, id_column, text_column)
    kept_id, kept_digest, own_digest = (tables.free_name(docs, c) for c in ("_kept_id", "_kept_digest", "_digest"))
    kept = groups.filter(F.col("id").eqNullSafe(F.col("keep_id"))).select(F.col("id").alias(kept_id), F.col("digest").alias(kept_digest)).distinct()
    same = F.col(id_column).eqNullSafe(F.col(kept_id))
    if not groups.groupBy("id").count().filter("count > 1").limit(1).count():
        return docs.join(kept, same, "left_semi")
    digest = F.unhex(F.sha2(F.regexp_replace(tables.text_of(text_column), tables.WHITE_SPACE, " "), 256))
    first = docs.withColumn(own_digest, digest).join(kept, same & (F.col(own_digest) == F.col(kept_digest)), "left_semi")
    return first.dropDuplicates([id_column, own_digest]).drop(own_digest)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, the group's size and the text's SHA-256."""
    groups = exact_groups(tables.read(spark, tables_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
