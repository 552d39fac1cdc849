"""Order-dependent operators that survive hot groups.

A plain ``Window.partitionBy(file).orderBy(line_no)`` sends a whole file to one
task; one host or file can hold a large share of all lines.  These operators
split every group into fixed-size chunks of the ordering key, work inside the
chunks in parallel and then repair the chunk boundaries from a small table
with one row per chunk.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str | Column,
    out: str,
    chunk_size: int,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` strictly before each row.

    Rows are ordered by the numeric column ``order`` within ``group``; rows
    whose ``value`` is NULL are skipped when looking back (so ``value`` can
    be ``when(is_valid, x)`` to look back to the previous valid row only).
    ``order`` must not repeat within a group when the answer should not
    depend on how ties are broken.
    """
    group = list(group)
    v = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_seq_value", v).withColumn("_seq_chunk", F.floor(F.col(order) / F.lit(chunk_size)))
    inside = Window.partitionBy(*group, "_seq_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_seq_inside", F.last("_seq_value", ignorenulls=True).over(inside))
    tails = d.groupBy(*group, "_seq_chunk").agg(
        F.max_by("_seq_value", F.when(F.col("_seq_value").isNotNull(), F.col(order))).alias("_seq_tail")
    )
    before = Window.partitionBy(*group).orderBy("_seq_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(
        *group, "_seq_chunk", F.last("_seq_tail", ignorenulls=True).over(before).alias("_seq_carry")
    )
    return (
        d.join(carry, [*group, "_seq_chunk"], "left")
        .withColumn(out, F.coalesce(F.col("_seq_inside"), F.col("_seq_carry")))
        .drop("_seq_value", "_seq_chunk", "_seq_inside", "_seq_carry")
    )


def with_place(df: DataFrame, group: Sequence[str], order: str, tie: str, out: str, chunk_size: int) -> DataFrame:
    """Add ``out``: each row's place within ``group``, counted from 1, by ``order`` and then ``tie``."""
    group = list(group)
    d = df.withColumn("_place_chunk", F.floor(F.col(order) / F.lit(chunk_size)))
    before = Window.partitionBy(*group).orderBy("_place_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        d.groupBy(*group, "_place_chunk")
        .agg(F.count(F.lit(1)).alias("_place_rows"))
        .select(*group, "_place_chunk", F.coalesce(F.sum("_place_rows").over(before), F.lit(0)).alias("_place_before"))
    )
    inside = F.row_number().over(Window.partitionBy(*group, "_place_chunk").orderBy(order, tie))
    numbered = d.withColumn("_place_inside", inside).join(earlier, [*group, "_place_chunk"])
    return numbered.withColumn(out, F.col("_place_before") + F.col("_place_inside")).drop("_place_chunk", "_place_inside", "_place_before")


def with_rows_before(
    df: DataFrame, group: Sequence[str], order: str, tie: str, value: Column, out: str, rows: int, chunk_size: int, where: Column
) -> DataFrame:
    """The rows that satisfy ``where``, with ``out``: ``value`` of the up to ``rows`` rows before each, farthest first.

    Rows are ordered by ``order`` and then ``tie`` within ``group``.  A window
    over each chunk serves all rows but the first ``rows`` of the chunk.  What
    stands before those lies within the first and last ``rows`` rows of
    chunks, so only these are windowed again over the whole group.
    """
    group = list(group)
    chunk = Window.partitionBy(*group, "_before_chunk")
    d = df.withColumn("_before_chunk", F.floor(F.col(order) / F.lit(chunk_size)))
    inside = chunk.orderBy(order, tie)
    d = d.withColumn("_before_value", value).withColumn("_before_wanted", F.coalesce(where, F.lit(False)))
    d = (
        d.withColumn("_before_place", F.row_number().over(inside))
        .withColumn("_before_size", F.count(F.lit(1)).over(chunk))
        .withColumn(out, F.collect_list("_before_value").over(inside.rowsBetween(-rows, -1)))
    )
    head = F.col("_before_place") <= rows
    border = head | (F.col("_before_place") > F.col("_before_size") - rows)
    kept = d.filter(border | F.col("_before_wanted")).withColumn("_before_chunk", F.when(~border, F.col("_before_chunk")))
    across = Window.partitionBy(*group, "_before_chunk").orderBy(order, tie).rowsBetween(-rows, -1)
    return (
        kept.withColumn("_before_across", F.collect_list("_before_value").over(across))
        .filter("_before_wanted")
        .withColumn(out, F.when(head, F.col("_before_across")).otherwise(F.col(out)))
        .drop("_before_chunk", "_before_value", "_before_wanted", "_before_place", "_before_size", "_before_across")
    )


def gap_sessions(
    df: DataFrame,
    group: Sequence[str],
    ts: str,
    gap_seconds: int,
    chunk_seconds: int = 60,
) -> DataFrame:
    """Sessions of events separated by at least ``gap_seconds`` of quiet.

    Returns ``(*group, session_start, session_end, events)``; an event joins
    the current session when it follows the previous event by less than the
    gap, so equal timestamps always stay together.

    Events are first sessionised inside ``(group, chunk)`` cells with
    ``session_window`` (a hot group is spread over many cells), and the
    partial sessions are then merged across cell borders.  Sessions are at
    least ``gap_seconds`` apart, so the merge step handles at most one row per
    gap of time per group, however many events there are.
    """
    group = list(group)
    # session_window joins events up to and including the gap apart; one
    # microsecond less makes it "less than the gap" at timestamp precision.
    gap = f"{int(gap_seconds) * 1_000_000 - 1} microseconds"
    cells = df.withColumn("_cell", F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)))
    partial = cells.groupBy(*group, "_cell", F.session_window(F.col(ts), gap).alias("_sw")).agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*group).orderBy("_start", "_end")
    gap_us = int(gap_seconds) * 1_000_000
    prev_end = F.max(F.unix_micros(F.col("_end"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_session = F.when(prev_end.isNull() | (F.unix_micros(F.col("_start")) - prev_end >= gap_us), 1).otherwise(0)
    numbered = partial.withColumn("_new", new_session).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*group, "_sid").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").cast("long").alias("events"),
    ).drop("_sid")
