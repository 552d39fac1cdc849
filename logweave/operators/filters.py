"""Row filters of the reports.  Predicates combine by chaining ``filter``.

Write the cheap equality and range predicates before the regular expression:
Spark keeps conjuncts in the written order, so the regex then runs only on
rows that survived the cheaper tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.parsing import time_ms as parse_time_ms
from logweave.functions.patterns import require_time_of_day


def filter_pattern(logs: DataFrame, pattern: str, column: str = "message") -> DataFrame:
    """Keep rows whose ``column`` contains a match of the Java regex ``pattern``.

    Matching is unanchored and case-sensitive; a row with several matches is
    kept once.
    """
    return logs.filter(F.col(column).rlike(pattern))


def filter_time_range(logs: DataFrame, start: str, end: str, column: str = "time_ms") -> DataFrame:
    """Keep rows with ``start < time < end``; both bounds are exclusive.

    ``start`` and ``end`` are ``HH:mm:ss.SSS`` texts and are checked before any
    data is read.  The range never wraps past midnight, so ``start >= end``
    keeps nothing.
    """
    lo = require_time_of_day(start, "start")
    hi = require_time_of_day(end, "end")
    return logs.filter((F.col(column) > F.lit(lo)) & (F.col(column) < F.lit(hi)))


def filter_level(logs: DataFrame, level: str = "ERROR", column: str = "level") -> DataFrame:
    """Keep one level by exact, case-sensitive equality."""
    return logs.filter(F.col(column) == F.lit(level))


__all__ = ["filter_pattern", "filter_time_range", "filter_level", "parse_time_ms"]
