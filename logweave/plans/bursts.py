"""Bursts of errors compared by the kinds of messages in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.sequences import gap_sessions
from logweave.operators.similarity import most_in_common, presence_bits
from logweave.plans.faults import message_kind, timed_full_lines
from logweave.sources import tables

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
BLOCK_ROWS = 2000
ANY_LIKENESS = 1e-9  # below that of any two sets with a kind in common


def burst_kinds(lines: DataFrame, min_kinds: int, gap_seconds: int = 5) -> DataFrame:
    """``(host, start, end, kinds)``: each host's bursts of ERROR lines with at least ``min_kinds`` kinds of messages.

    Messages of one word have no kind.  Errors find their burst within the
    minutes it lasts, so a host with very many errors is spread over many tasks.
    """
    kind = F.when(F.contains("message", F.lit(" ")), message_kind())
    errors = timed_full_lines(lines, "host", "level", "message").filter(F.col("level") == "ERROR").select("host", "event_ts", kind.alias("kind")).distinct().checkpoint()
    minute = lambda c: F.floor(F.unix_micros(c) / MINUTE_US)
    bursts = gap_sessions(errors, ["host"], "event_ts", gap_seconds).withColumnsRenamed({"session_start": "start", "session_end": "end"})
    minutes = bursts.select("host", "start", "end", F.explode(F.sequence(minute("start"), minute("end"))).alias("minute"))
    held = errors.filter("kind is not null").withColumn("minute", minute("event_ts")).join(minutes, ["host", "minute"])
    by_burst = held.filter(F.col("event_ts").between(F.col("start"), F.col("end"))).groupBy("host", "start", "end")
    return by_burst.agg(F.sort_array(F.collect_set("kind")).alias("kinds")).filter(F.size("kinds") >= min_kinds)


def compared(asked: DataFrame, sets: DataFrame) -> DataFrame:
    """``(set, start, past_set, likeness)``: earlier sets at least ``bound`` alike, with any kind in common.

    A bit per kind tells most sets below the bound without looking at their
    kinds.  Pairs are made and dropped one by one within blocks of both sides.
    """
    share = lambda common: common / (F.col("size") + F.col("past_size") - common)
    most = most_in_common(*map(F.col, ("size", "bits", "past_size", "past_bits")))
    common = F.size(F.array_intersect("kinds", "past_kinds"))
    past = sets.select(*[F.col(c).alias(f"past_{c}") for c in ("set", "kinds", "size", "bits")], "first_end")
    pairs = asked.join(past, (F.col("first_end") < F.col("start")) & (share(most) >= F.col("bound")))
    # Within the array the kinds in common are worked out once, not at each mention.
    likeness = F.transform(F.array(common), share)[0]
    return pairs.select("set", "start", "past_set", "bound", likeness.alias("likeness")).filter("likeness >= bound").drop("bound")


def closest_sets(bursts: DataFrame) -> DataFrame:
    """``(set, start, past_set, likeness)``: for bursts ``(set, start, end, kinds)`` the sets most alike among those seen before.

    A burst whose own set was seen before needs no search.  The others search
    a part of the sets first, for a bound that spares them most of the rest.
    """
    hashed = bursts.groupBy("set").agg(F.any_value("kinds").alias("kinds"), F.min("end").alias("first_end"))
    hashed = hashed.withColumn("kinds", F.transform("kinds", lambda k: F.xxhash64(k)))
    sets = hashed.withColumn("size", F.size("kinds")).withColumn("bits", presence_bits("kinds")).checkpoint()
    begun = bursts.select("set", "start").distinct().join(sets, "set")
    again = begun.filter("first_end < start").select("set", "start", F.col("set").alias("past_set"), F.lit(1.0).alias("likeness"))
    new = begun.filter("first_end >= start").drop("first_end").checkpoint()
    # Few rows make many pairs, so blocks are cut by rows and not by bytes.
    asked = new.repartition(max(32, new.count() // BLOCK_ROWS)).withColumn("bound", F.lit(ANY_LIKENESS))
    past = sets.repartition(1 + sets.count() // (10 * BLOCK_ROWS))
    for part in (past.filter(F.col("set") % 32 == 0), past):
        best = compared(asked, part).groupBy("set", "start").agg(F.max("likeness").alias("best")).checkpoint()
        bounded = asked.drop("bound").join(best, ["set", "start"], "left").withColumn("bound", F.coalesce("best", F.lit(ANY_LIKENESS))).drop("best").checkpoint()
        asked = bounded.repartition(max(32, new.count() // BLOCK_ROWS))
    return again.unionByName(compared(asked.filter(F.col("bound") > ANY_LIKENESS), past))


def latest_start_before(asked: DataFrame, bursts: DataFrame) -> DataFrame:
    """``asked`` ``(past_set, at)`` with ``past_start``, the last start among the set's bursts that ended before ``at``.

    Hours are searched on their own, after adding up what earlier hours leave.
    """
    moments = asked.select("past_set", "at", F.lit(0).alias("ended"), F.lit(None).cast("timestamp").alias("began")).unionByName(
        bursts.select(F.col("set").alias("past_set"), F.col("end").alias("at"), F.lit(1).alias("ended"), F.col("start").alias("began"))
    )
    moments = moments.withColumn("hour", F.floor(F.unix_micros("at") / HOUR_US))
    earlier = Window.partitionBy("past_set").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("past_set", "hour").agg(F.max("began").alias("began")).select("past_set", "hour", F.max("began").over(earlier).alias("carried"))
    # At equal times questions come first: a burst must have ended before.
    within = Window.partitionBy("past_set", "hour").orderBy("at", "ended").rowsBetween(Window.unboundedPreceding, 0)
    found = moments.withColumn("within", F.max("began").over(within)).filter("ended = 0").join(carried, ["past_set", "hour"])
    return found.select("past_set", "at", F.greatest("within", "carried").alias("past_start"))


def similar_past_bursts(lines: DataFrame, min_kinds: int = 3) -> DataFrame:
    """``(host, burst_start, past_host, past_start, likeness)``: for each burst of errors the most similar one before it.

    Bursts with the same kinds of messages form one set, and only different
    sets are compared, of which there are as many as faults show different
    faces.  A burst finds the sets most like its own among those that have
    occurred before it, and then the last burst that has one of them.  Ties go
    to the lowest host.
    """
    bursts = burst_kinds(lines, min_kinds).withColumn("set", F.xxhash64("kinds")).checkpoint()
    partners = bursts.select("host", "start", "set").join(closest_sets(bursts), ["set", "start"]).checkpoint()
    bursts = bursts.drop("kinds")
    starts = latest_start_before(partners.select("past_set", F.col("start").alias("at")).distinct(), bursts)
    own = ["host", "start", "likeness"]
    dated = partners.join(starts.withColumnRenamed("at", "start"), ["past_set", "start"]).filter("past_start is not null")
    latest = dated.groupBy(*own).agg(F.max("past_start").alias("past_start"))
    past = bursts.select(F.col("set").alias("past_set"), F.col("start").alias("past_start"), F.col("end").alias("past_end"), F.col("host").alias("past_host"))
    named = partners.join(latest, own).join(past, ["past_set", "past_start"]).filter(F.col("past_end") < F.col("start"))
    return named.groupBy("host", F.col("start").alias("burst_start"), "past_start", "likeness").agg(F.min("past_host").alias("past_host")).select(
        "host", "burst_start", "past_host", "past_start", "likeness"
    )


def similar_past_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_past_bursts(tables.log_lines(spark, tables_dir))


# Reference SQL (DuckDB), over the parsed, dated and full-layout views.
SIMILAR_PAST_BURSTS_SQL = """
WITH e AS (SELECT f.host, t.event_ts, CASE WHEN contains(f.message, ' ') THEN regexp_replace(f.message, '[^ ]*[0-9][^ ]*', '#', 'g') END AS kind
           FROM full_rows f JOIN timed t ON t.line_id = f.line_id WHERE f.level = 'ERROR'),
g AS (SELECT *, coalesce(epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY host ORDER BY event_ts)) < 5000000, false) AS goes_on FROM e),
b AS (SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY host ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS burst FROM g),
k AS (SELECT host, min(event_ts) AS first, max(event_ts) AS last, list(DISTINCT kind) FILTER (WHERE kind IS NOT NULL) AS kinds FROM b GROUP BY host, burst),
p AS (SELECT n.host, n.first AS burst_start, o.host AS past_host, o.first AS past_start,
             len(list_intersect(n.kinds, o.kinds)) / len(list_distinct(list_concat(n.kinds, o.kinds))) AS likeness
      FROM k n JOIN k o ON o.last < n.first WHERE len(n.kinds) >= 3 AND len(o.kinds) >= 3)
SELECT * FROM p WHERE likeness > 0 QUALIFY row_number() OVER (PARTITION BY host, burst_start ORDER BY likeness DESC, past_start DESC, past_host) = 1
"""
