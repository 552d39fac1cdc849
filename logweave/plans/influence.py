"""Which hosts faults start on: ranks on the graph of hosts whose errors precede those of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.sequences import with_previous
from logweave.plans.timeline import error_burst_sessions
from logweave.sources import tables

#: Time that one task looks through, in microseconds.
CHUNK_US = 3_600_000_000
#: Steps between two looks at whether ranks still move, and how far they may.
STEPS = 8
SETTLED = 1e-5


def preceding_hosts(bursts: DataFrame, window_s: int = 60) -> DataFrame:
    """``(host, before)`` per burst: the other host whose burst started last before it, or null.

    It must have started at most ``window_s`` seconds earlier; of several at
    that time it is the lowest.  Bursts are reduced to one row per start time
    with its two lowest hosts, one of which is another host.  Only times at
    which the burst's own host was alone are passed over, and these stand in
    a row, so the time before such a row is looked up once for all.
    """
    hosts = bursts.select("host", F.unix_micros("burst_start").alias("at")).distinct()
    ends = hosts.groupBy("at").agg(F.min("host").alias("low"), F.max("host").alias("high"))
    second = hosts.join(ends.filter("low <> high"), "at").filter("host <> low").groupBy("at").agg(F.min("host").alias("second"))
    times = ends.select("at", "low").join(second, "at", "left")
    here = F.struct("at", "low", "second")
    linked = with_previous(times, [], "at", here, "last", CHUNK_US)
    alone = lambda low, second: F.when(second.isNull(), low)
    # A time continues a row if one and the same host was alone then and the time before.
    goes_on = F.coalesce(alone(F.col("low"), F.col("second")) == alone(F.col("last.low"), F.col("last.second")), F.lit(False))
    rows = linked.withColumn("entered", F.when(~goes_on, F.struct(F.col("last").alias("from"))))
    rows = with_previous(rows, [], "at", "entered", "earlier", CHUNK_US)
    rows = rows.withColumn("other", F.when(F.col("entered").isNotNull(), F.col("entered.from")).otherwise(F.col("earlier.from")))
    found = with_previous(rows, [], "at", F.struct("at", "low", "second", "other"), "seen", CHUNK_US).select("at", "seen")
    different = lambda time: F.when(time["low"] != F.col("host"), time["low"]).otherwise(time["second"])
    at_once = different(F.col("seen"))
    before = F.when(at_once.isNotNull(), F.struct(F.col("seen.at").alias("at"), at_once.alias("host"))).otherwise(
        F.struct(F.col("seen.other.at").alias("at"), different(F.col("seen.other")).alias("host"))
    )
    near = F.col("before.at") >= F.col("at") - int(window_s) * 1_000_000
    return hosts.join(found, "at").withColumn("before", before).select("host", F.when(near, F.col("before.host")).alias("before"))


def host_influence_ranks(lines: DataFrame, window_s: int = 60, damping: float = 0.85) -> DataFrame:
    """``(host, influence, followers)``: how much a host's error bursts precede those of others.

    Each burst passes on the influence of its host to the host that it follows,
    as a link passes on a page's rank; ``damping`` is the share passed on.
    Hosts that follow nobody give theirs to all alike.  That only scales the
    ranks, so it is left to the final division by their sum.
    """
    pairs = preceding_hosts(error_burst_sessions(lines), window_s).groupBy("host", "before").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    links = pairs.filter("before is not null")
    given = links.groupBy("host").agg(F.sum("n").alias("given"))
    shares = links.join(given, "host").select("host", "before", (damping * F.col("n") / F.col("given")).alias("share")).checkpoint()
    followers = links.groupBy(F.col("before").alias("host")).agg(F.sum("n").alias("followers"))
    hosts = pairs.select("host").distinct().join(followers, "host", "left").select("host", F.coalesce("followers", F.lit(0)).alias("followers"))
    ranks = hosts.withColumn("rank", F.lit(1.0)).checkpoint()
    while True:
        later = ranks.withColumnRenamed("rank", "old").withColumn("rank", F.col("old"))
        for _ in range(STEPS):
            received = later.join(shares, "host").groupBy(F.col("before").alias("host")).agg(F.sum(F.col("rank") * F.col("share")).alias("received"))
            later = later.drop("rank").join(received, "host", "left").withColumn("rank", 1 + F.coalesce("received", F.lit(0.0))).drop("received")
        later = later.checkpoint()
        moved, total = later.agg(F.max(F.col("rank") / F.col("old") - 1), F.sum("rank")).first()
        ranks = later.drop("old")
        if moved is None or moved < SETTLED:
            return ranks.select("host", (F.col("rank") / F.lit(total).cast("double")).alias("influence"), "followers")


def host_influence_ranks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_influence_ranks(tables.log_lines(spark, tables_dir))
