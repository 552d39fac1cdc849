"""Checks of report parameters, run on the driver before any data is read.

Patterns are Java regular expressions (what ``rlike`` uses).  They are checked
with the JVM's own compiler, so a pattern accepted here is accepted by every
executor, and a bad one fails fast instead of after a full scan.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_TIME_TEXT = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}")


def parse_time_of_day(text: str | None) -> int | None:
    """Milliseconds since midnight of ``HH:mm:ss.SSS``, or None if invalid."""
    if text is None or not _TIME_TEXT.fullmatch(text):
        return None
    h, m, rest = text.split(":")
    s, ms = rest.split(".")
    return int(h) * 3_600_000 + int(m) * 60_000 + int(s) * 1_000 + int(ms)


def require_time_of_day(text: str, name: str = "time") -> int:
    """Like :func:`parse_time_of_day` but raises ``ValueError`` when invalid."""
    ms = parse_time_of_day(text)
    if ms is None:
        raise ValueError(f"{name} must be HH:mm:ss.SSS with hour 00-23, got {text!r}")
    return ms


def pattern_error(spark: SparkSession, pattern: str | None) -> str | None:
    """Why ``pattern`` is not a valid Java regex, or None when it compiles."""
    if pattern is None:
        return "pattern is NULL"
    jvm = getattr(spark, "_jvm", None) or getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        try:
            jvm.java.util.regex.Pattern.compile(pattern)
            return None
        except Exception as exc:  # py4j wraps PatternSyntaxException
            return _first_line(str(exc))
    # Without a JVM gateway (for example a remote session) let Spark compile it.
    try:
        spark.range(1).select(F.lit("").rlike(pattern)).collect()
        return None
    except Exception as exc:
        return _first_line(str(exc))


def require_pattern(spark: SparkSession, pattern: str) -> str:
    """Return ``pattern`` or raise ``ValueError`` if it does not compile."""
    err = pattern_error(spark, pattern)
    if err is not None:
        raise ValueError(f"invalid pattern {pattern!r}: {err}")
    return pattern


def _first_line(text: str) -> str:
    for line in text.splitlines():
        line = line.strip()
        if "PatternSyntaxException" in line or "Unclosed" in line or "Dangling" in line:
            return line
    return (text.strip().splitlines() or ["does not compile"])[0]
