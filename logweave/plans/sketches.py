"""Approximate answers from mergeable sketches.

HyperLogLog (``approx_count_distinct``) and quantile summaries
(``percentile_approx``) are built per task and merged, so neither the
distinct values nor the full distributions ever meet in one place.  The
stratified sample decides per line from a hash of ``line_id`` and a seed, so
it is reproducible whatever the partitioning and needs no shuffle until the
few sampled lines are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.operators.aggregates import count_lines_by_key, unique_lines
from logweave.operators.parse import valid_lines
from logweave.sources import tables

# Relative standard deviation of the distinct-count sketches; 5% is five
# standard deviations away.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_messages_per_level(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(level, approx_distinct)``: estimated distinct messages per level."""
    d = valid_lines(lines)
    return d.groupBy("level").agg(F.approx_count_distinct("message", rsd).cast("double").alias("approx_distinct"))


def approx_distinct_messages_per_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_messages_per_level(tables.log_lines(spark, tables_dir))


def approx_length_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(level, p50, p90, p99)`` of message length, rank error about 1/accuracy."""
    d = unique_lines(valid_lines(lines).select("line_id", "level", P.code_point_length("message").alias("len")))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("level").agg(q.alias("_q")).select(
        "level", *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def approx_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_length_quantiles(tables.log_lines(spark, tables_dir))


#: Buckets that messages are hashed to before frequent ones are looked for.
MESSAGE_BUCKETS = 1 << 16


def frequent_messages(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """``(message, approx_lines)`` for messages on at least ``support`` of all lines.

    The first pass counts lines per hash bucket, which moves numbers only.  A
    frequent message makes its bucket frequent, and at most one in ``support``
    buckets can be.  The second pass counts the messages in those buckets, so
    the many rare messages are never grouped.  The counts are exact.
    """
    logged = valid_lines(lines).withColumn("_bucket", F.pmod(F.xxhash64("message"), F.lit(MESSAGE_BUCKETS)))
    buckets = count_lines_by_key(logged, "_bucket", "_n").checkpoint()
    least = support * (buckets.agg(F.sum("_n")).first()[0] or 0)
    # At most 1 / support buckets.
    heavy = F.broadcast(buckets.filter(F.col("_n") >= F.lit(least)).select("_bucket"))
    counts = count_lines_by_key(logged.join(heavy, "_bucket"), "message", "_n")
    return counts.filter(F.col("_n") >= F.lit(least)).select("message", F.col("_n").cast("double").alias("approx_lines"))


def approx_frequent_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_messages(tables.log_lines(spark, tables_dir))


def sample_fraction_hash(key: str, seed: int):
    """A uniform number in [0, 1) from ``key`` and ``seed``, stable across runs."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def stratified_line_sample(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """``(line_id, level)``: each distinct well-formed line kept with probability ``fraction``.

    The same fraction applies to every level, so each level is represented in
    proportion; the decision hashes ``line_id`` with the seed, so copies of a
    line agree and the sample does not depend on partitioning.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must be within [0, 1], got {fraction}")
    d = valid_lines(lines).filter(sample_fraction_hash("line_id", seed) < F.lit(fraction))
    return unique_lines(d.select("line_id", "level"))


def stratified_line_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_line_sample(tables.log_lines(spark, tables_dir))


def approx_distinct_error_seconds(lines: DataFrame, level: str = "ERROR", rsd: float = DISTINCT_RSD) -> DataFrame:
    """``(host, approx_seconds)``: estimated distinct seconds of day with an error."""
    d = valid_lines(lines).filter(F.col("level") == level).withColumn("bucket", P.second_bucket("time_text"))
    return d.groupBy("host").agg(F.approx_count_distinct("bucket", rsd).cast("double").alias("approx_seconds"))


def approx_distinct_error_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_error_seconds(tables.log_lines(spark, tables_dir))
