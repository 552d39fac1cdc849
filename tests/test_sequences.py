import datetime as dt
import random

from pyspark.sql import functions as F

from logweave.operators.sequences import gap_sessions, with_previous, with_rows_before


def brute_previous(rows):
    """Last non-null value strictly before each row within its group, by order."""
    out = {}
    by_group = {}
    for g, o, v in rows:
        by_group.setdefault(g, []).append((o, v))
    for g, items in by_group.items():
        last = None
        for o, v in sorted(items):
            out[(g, o)] = last
            if v is not None:
                last = v
    return out


def test_with_previous_matches_brute_force_across_chunks(spark):
    rnd = random.Random(5)
    rows = []
    for g in ["hot", "a", "b"]:
        size = 3000 if g == "hot" else 40
        orders = rnd.sample(range(1, 20 * size), size)
        rows += [(g, o, rnd.choice([None, rnd.randint(0, 99)])) for o in orders]
    df = spark.createDataFrame(rows, "g string, o bigint, v bigint")
    got = with_previous(df, ["g"], "o", "v", "prev", chunk_size=97).collect()
    want = brute_previous(rows)
    assert len(got) == len(rows)
    assert {(r.g, r.o): r.prev for r in got} == want


def brute_sessions(events, gap_s):
    out = []
    by_host = {}
    for h, ts in events:
        by_host.setdefault(h, []).append(ts)
    for h, tss in by_host.items():
        tss.sort()
        start = prev = tss[0]
        n = 1
        for t in tss[1:]:
            if (t - prev).total_seconds() < gap_s:
                n += 1
            else:
                out.append((h, start, prev, n))
                start, n = t, 1
            prev = t
        out.append((h, start, prev, n))
    return sorted(out)


def test_gap_sessions_match_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 5, 3, 23, 58, 0)
    events = []
    for h in ["h1", "h2"]:
        t = base
        for _ in range(400):
            t += dt.timedelta(milliseconds=rnd.choice([0, 300, 1500, 4999, 5000, 5001, 20000]))
            events.append((h, t))
    df = spark.createDataFrame(events, "host string, ts timestamp_ntz").withColumn("ts", F.col("ts").cast("timestamp"))
    got = gap_sessions(df, ["host"], "ts", 5, chunk_seconds=7).collect()
    got = sorted((r.host, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.events) for r in got)
    assert got == brute_sessions(events, 5)


def test_rows_before_match_brute_force_across_chunks(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.randint(1, 4 * size), i, rnd.random() < 0.3) for g, size in (("hot", 900), ("a", 60), ("b", 3)) for i in range(size)]
    want = {}
    for g in ("hot", "a", "b"):
        items = sorted((o, i, hit) for name, o, i, hit in rows if name == g)
        want |= {(g, i): [j for _, j, _ in items[max(0, n - 3) : n]] for n, (_, i, hit) in enumerate(items) if hit}
    df = spark.createDataFrame(rows, "g string, o int, i int, hit boolean")
    for chunk in (2, 7, 50, 10_000):
        got = with_rows_before(df, ["g"], "o", "i", F.col("i"), "seen", 3, chunk, F.col("hit")).collect()
        assert len(got) == len(want) and {(r.g, r.i): r.seen for r in got} == want
