"""Grouped aggregations over de-duplicated lines.

The collector re-delivers some lines; copies share every column, including
``line_id``.  ``unique_lines`` removes them with a shuffle keyed on the whole
projected row, which holds the unique ``line_id`` and so spreads evenly
however skewed hosts, levels or seconds are.  The grouped aggregations that follow use partial (map-side)
aggregation, so a hot key sends one partial row per task, not its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per ``line_id``.  Project to the needed columns first.

    Copies are identical in every column, so a plain ``distinct`` over the
    projected columns removes them.  It plans as a hash aggregation with a
    map-side combine; dropping duplicates on the key alone would keep
    ``first()`` of every other column, whose string buffers force a
    sort-based aggregation of all lines.
    """
    if key not in df.columns:
        raise ValueError(f"unique_lines needs the {key!r} column among {df.columns}")
    return df.distinct()


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def count_by_key(df: DataFrame, key: str | Sequence[str], alias: str = "n") -> DataFrame:
    """Row count per key, as a 64-bit integer.  Keys without rows give no row."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(alias))


def max_by_key(df: DataFrame, key: str | Sequence[str], column: str, alias: str) -> DataFrame:
    """Greatest ``column`` per key, as a 64-bit integer."""
    return df.groupBy(*_keys(key)).agg(F.max(F.col(column)).cast("long").alias(alias))


def count_lines_by_key(
    lines: DataFrame, key: str | Sequence[str], alias: str = "n", line_id: str = "line_id", unique: bool = False
) -> DataFrame:
    """Count distinct ``line_id`` per key.

    Copies of a line carry the same key, so removing copies on
    ``(key, line_id)`` equals removing them on ``line_id``; this keeps the
    de-duplicating shuffle narrow (only the key and the id move).  With
    ``unique`` (input known to hold one row per line, like the parsed table)
    that shuffle is skipped and only partial counts move.
    """
    keys = _keys(key)
    if unique:
        return count_by_key(lines, keys, alias)
    return count_by_key(lines.select(*keys, line_id).dropDuplicates([*keys, line_id]), keys, alias)
