"""How rates develop: a fading error load, lasting changes, and what differs between two periods."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.plans.faults import message_kind, timed_full_lines
from logweave.sources import tables

#: Half-lives per stretch of time that one task adds up, and stretches after which nothing is left of a load.
CHUNK_HALF_LIVES = 16
FADED_CHUNKS = 68
HOUR_US = 3_600_000_000
#: Splits whose costs differ by less are equally good.
SAME_COST = 1e-6


def decayed_error_rate(lines: DataFrame, half_life_s: float = 300) -> DataFrame:
    """``(host, event_ts, errors, load)`` for each time at which a host logged errors.

    Every ERROR line adds 1 to the load, which halves every ``half_life_s``
    seconds.  Time is cut into chunks.  Within one, the load is a running sum
    on a scale that grows as fast as loads fade.  What earlier chunks leave
    comes from a table with one row per host and chunk, so a host with very
    many errors is spread over many tasks.
    """
    half_us = round(half_life_s * 1_000_000)
    chunk_us = half_us * CHUNK_HALF_LIVES
    errors = timed_full_lines(lines, "host", "level").filter(F.col("level") == "ERROR").groupBy("host", "event_ts").agg(F.count(F.lit(1)).alias("errors"))
    at = F.unix_micros("event_ts")
    # Whole numbers up to here: a fraction of the time since 1970 would be too coarse.
    into = F.pmod(at, F.lit(chunk_us))
    placed = errors.withColumn("chunk", ((at - into) / chunk_us).cast("long")).withColumn("into", into / half_us)
    # Scales are powers of two, so taking them in and out loses nothing.
    grown = F.col("errors") * F.pow(F.lit(2.0), "into")
    left = placed.groupBy("host", "chunk").agg((F.sum(grown) * 2.0**-CHUNK_HALF_LIVES).alias("left"))
    earlier = Window.partitionBy("host").orderBy("chunk").rangeBetween(-FADED_CHUNKS, -1)
    fade = lambda total, e: total + e["left"] * F.pow(F.lit(2.0), (e["chunk"] + 1 - F.col("chunk")) * CHUNK_HALF_LIVES)
    carried = left.withColumn("before", F.collect_list(F.struct("chunk", "left")).over(earlier)).select("host", "chunk", F.aggregate("before", F.lit(0.0), fade).alias("carried"))
    so_far = F.sum(grown).over(Window.partitionBy("host", "chunk").orderBy("event_ts"))
    summed = placed.withColumn("so_far", so_far).join(carried, ["host", "chunk"])
    return summed.select("host", "event_ts", "errors", ((F.col("so_far") + F.col("carried")) * F.pow(F.lit(2.0), -F.col("into"))).alias("load"))


def decayed_error_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decayed_error_rate(tables.log_lines(spark, tables_dir))


def best_segments(lines: np.ndarray, errors: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Split a series of (lines, errors) into runs of constant error share; returns each run's first and last index.

    The split has the least sum of misfit and ``penalty`` per run.  Of equally
    good ones it is the one with the fewest runs, then with the longest first run.
    Costs are worked out from the end, so each start needs one pass over the later ends.
    """
    n = len(lines)
    total, wrong = (np.append(0, np.cumsum(v)) for v in (lines, errors))
    least, runs, ends = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)

    def misfit(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return -part * np.log(np.where(part > 0, part / whole, 1.0))

    for start in range(n - 1, -1, -1):
        count, bad = total[start + 1 :] - total[start], wrong[start + 1 :] - wrong[start]
        costs = misfit(bad, count) + misfit(count - bad, count) + penalty + least[start + 1 :]
        least[start] = costs.min()
        good = np.flatnonzero(costs <= least[start] + SAME_COST)
        few = 1 + runs[start + 1 + good]
        runs[start] = few.min()
        ends[start] = start + 1 + good[few == runs[start]][-1]
    segments, at = [], 0
    while at < n:
        segments.append((at, int(ends[at]) - 1))
        at = int(ends[at])
    return segments


def level_change_points(lines: DataFrame, penalty: float = 10.0) -> DataFrame:
    """``(host, segment_start, last_hour, lines, errors, error_share)``: stretches of hours with a steady error share.

    Lines are first counted per host and hour.  One task then splits the hours
    of a host, which are bounded by time, however many lines it writes.
    """
    hour = F.floor(F.unix_micros("event_ts") / HOUR_US)
    hourly = (
        timed_full_lines(lines, "host", "level")
        .groupBy("host", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("level") == "ERROR").alias("errors"))
    )

    def split(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour", ignore_index=True)
        rows = [
            (hours["host"][0], hours["hour"][a], hours["hour"][b], hours["lines"][a : b + 1].sum(), hours["errors"][a : b + 1].sum())
            for a, b in best_segments(hours["lines"].to_numpy(), hours["errors"].to_numpy(), penalty)
        ]
        return pd.DataFrame(rows, columns=["host", "first", "last", "lines", "errors"])

    segments = hourly.groupBy("host").applyInPandas(split, "host string, first long, last long, lines long, errors long")
    time = lambda c: F.timestamp_micros(F.col(c) * HOUR_US)
    return segments.select("host", time("first").alias("segment_start"), time("last").alias("last_hour"), "lines", "errors", (F.col("errors") / F.col("lines")).alias("error_share"))


def level_change_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return level_change_points(tables.log_lines(spark, tables_dir))


def compare_log_periods(
    lines: DataFrame,
    before: tuple[str, str] = ("2024-05-01", "2024-05-14"),
    after: tuple[str, str] = ("2024-05-15", "2024-05-28"),
) -> DataFrame:
    """``(level, kind, lines_before, lines_after, factor)``: how often each kind of message came in two spans of days.

    ``factor`` compares shares of all lines of a span, so a busier period does
    not raise it.  It is null for kinds that are new.
    """
    day = P.utc_date("event_ts")
    within = lambda span: day.between(*(F.lit(dt.date.fromisoformat(d)) for d in span))
    counts = (
        timed_full_lines(lines, "level", "message")
        .filter(within(before) | within(after))
        .groupBy("level", message_kind().alias("kind"))
        .agg(F.count_if(within(before)).alias("lines_before"), F.count_if(within(after)).alias("lines_after"))
        .checkpoint()
    )
    total = counts.agg(F.sum("lines_before").alias("before"), F.sum("lines_after").alias("after")).first()
    share = lambda column, whole: F.try_divide(F.col(column), F.lit(whole).cast("double"))
    return counts.withColumn("factor", F.try_divide(share("lines_after", total.after), share("lines_before", total.before)))


def compare_log_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_log_periods(tables.log_lines(spark, tables_dir))


# Reference SQL (DuckDB), over the parsed, dated and full-layout views.
DECAYED_ERROR_RATE_SQL = """
WITH e AS (SELECT f.host, t.event_ts, count(*) AS errors FROM full_rows f JOIN timed t ON t.line_id = f.line_id WHERE f.level = 'ERROR' GROUP BY 1, 2)
SELECT a.host, a.event_ts, a.errors, sum(b.errors * pow(0.5, (epoch_us(a.event_ts) - epoch_us(b.event_ts)) / 300e6)) AS load
FROM e a JOIN e b ON b.host = a.host AND b.event_ts <= a.event_ts GROUP BY 1, 2, 3
"""
COMPARE_LOG_PERIODS_SQL = """
WITH k AS (SELECT f.level, regexp_replace(f.message, '[^ ]*[0-9][^ ]*', '#', 'g') AS kind, CAST(t.event_ts AS DATE) <= DATE '2024-05-14' AS early
           FROM full_rows f JOIN timed t ON t.line_id = f.line_id WHERE CAST(t.event_ts AS DATE) BETWEEN DATE '2024-05-01' AND DATE '2024-05-28'),
c AS (SELECT level, kind, count(*) FILTER (WHERE early) AS lines_before, count(*) FILTER (WHERE NOT early) AS lines_after FROM k GROUP BY 1, 2)
SELECT level, kind, lines_before, lines_after,
       (lines_after / nullif(sum(lines_after) OVER (), 0)) / nullif(lines_before / nullif(sum(lines_before) OVER (), 0), 0) AS factor FROM c
"""
