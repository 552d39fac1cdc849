"""Ordering of ``(key, count)`` results.

``sort_by_count`` orders busiest first and keeps every row.  ``with_position``
and ``with_global_position`` number rows 1..N in a given order, so the order
survives as data (for example when a result is re-read from files whose order
is not kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_order(key: str = "bucket", count: str = "n", lexicographic: bool = False) -> list[Column]:
    """Busiest first, ties by ascending key.

    With ``lexicographic`` the counts compare as decimal text, so 9 sorts
    before 2, 100 and 10, which is how the original text-keyed sort behaved.
    """
    c = F.col(count).cast("string") if lexicographic else F.col(count)
    return [c.desc(), F.col(key).asc()]


def sort_by_count(df: DataFrame, key: str = "bucket", count: str = "n", lexicographic: bool = False) -> DataFrame:
    """Global sort by count, descending; every row is kept."""
    return df.orderBy(*count_order(key, count, lexicographic))


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order).

    The numbering needs one ordered pass over the rows, so it runs in one task.
    Use it only on results with a fixed bound on their size: a time-of-day
    result has at most 86,400 seconds and a per-level result a handful of rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


# monotonically_increasing_id() keeps the partition index above bit 33 and
# the row's index within its partition below it.
_ROW_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position in ``order`` (a total order) to a result of any size.

    The rows are sorted with a range-partitioned sort, so every task sorts one
    slice of the order, and each row is tagged with its slice and its index in
    the slice.  The sorted, tagged rows are checkpointed: the range bounds
    come from a sample, so a re-run could cut the slices differently.  The
    position is then the row's index plus the rows in all earlier slices,
    taken from a table with one row per slice (small enough to broadcast
    whatever the data size).
    """
    tagged = df.orderBy(*order).withColumn("_pos_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_pos_id"), _ROW_BITS)
    index = F.col("_pos_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + index + F.lit(1)).cast("long"))
        .drop("_part", "_offset", "_pos_id")
    )
