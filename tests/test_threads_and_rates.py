"""Series of messages, error rates over time and host ranks, against brute force on small tables."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np

from logweave.plans import influence, message_index, rates, threads

SCHEMA = "line_id long, host string, file_path string, line_no long, value string, ingested_at timestamp"
DAY = dt.datetime(2024, 5, 2)


def log_lines(spark, made):
    """Made-up lines from (host, seconds into the day, thread, level, message); copies of some are added."""
    rows = []
    for i, (host, second, thread, level, message) in enumerate(made):
        at = DAY + dt.timedelta(seconds=second)
        rows.append((i, host, f"/{host}/app.{at:%Y-%m-%d}.0.log", i, f"{at:%H:%M:%S}.{at.microsecond // 1000:03d} [{thread}] {level:<5} lib - {message}", at))
    return spark.createDataFrame(rows + rows[::7], SCHEMA)


def test_frequent_series(spark):
    rng = random.Random(3)
    steps = ["open door", "read 5 books", "read 7 books", "close door", "single"]
    made = [(f"h{i % 6}", i, f"t {i // 6 % 2}", "INFO", rng.choice(steps[: 2 + i % 4])) for i in range(240)]
    kind = {"read 5 books": "read # books", "read 7 books": "read # books"}
    sequences = {}
    for host, _, thread, _, message in made:
        if " " in message:
            sequences.setdefault((host, thread), []).append(kind.get(message, message))
    places = [(tuple(s[a:b]), host) for (host, _), s in sequences.items() for a in range(len(s)) for b in range(a + 2, len(s) + 1)]
    files, counts = Counter(run for run, _ in set(places)), Counter(run for run, _ in places)
    want = sorted((run, n, counts[run]) for run, n in files.items() if n * 100 >= 60 * 6)
    got = threads.frequent_kind_sequences(log_lines(spark, made), min_percent=60)
    assert max(len(w[0]) for w in want) > 3
    assert sorted((tuple(r.kinds), r.files, r.occurrences) for r in got.collect()) == want
    assert threads.frequent_kind_sequences(log_lines(spark, made).filter("line_id < 0")).count() == 0


def best_split(lines, errors, penalty):
    """The wanted split among all splits."""
    n, best = len(lines), []
    cost = lambda e, k: sum(-x * math.log(x / k) for x in (e, k - e) if x)
    for mask in range(1 << (n - 1)):
        edges = [0, *(i + 1 for i in range(n - 1) if mask >> i & 1), n]
        parts = list(zip(edges, edges[1:]))
        total = sum(cost(sum(errors[a:b]), sum(lines[a:b])) + penalty for a, b in parts)
        best.append((total, len(parts), [a - b for a, b in parts], parts))
    least = min(b[0] for b in best)
    return min((b for b in best if b[0] <= least + 1e-6), key=lambda b: b[1:3])[3]


def test_change_points_are_the_best_split():
    rng = np.random.default_rng(2)
    for _ in range(60):
        lines = rng.integers(1, 60, 9)
        errors = rng.binomial(lines, np.repeat(rng.random(3), 3))
        got = [(a, b + 1) for a, b in rates.best_segments(lines, errors, 3.0)]
        assert got == best_split(lines.tolist(), errors.tolist(), 3.0)
    assert rates.best_segments(np.full(8, 5), np.zeros(8, int), 0.0) == [(0, 7)]


def test_change_points_of_hosts(spark):
    made = [("a", 3600 * hour + i, "t", "ERROR" if i % 2 and hour > 4 else "INFO", "x") for hour in (0, 1, 3, 4, 5, 6, 9) for i in range(40)]
    got = sorted(tuple(r) for r in rates.level_change_points(log_lines(spark, [*made, ("b", 5, "t", "WARN", "x")])).collect())
    hour = lambda h: DAY + dt.timedelta(hours=h)
    assert got == [("a", hour(0), hour(4), 160, 0, 0.0), ("a", hour(5), hour(9), 120, 60, 0.5), ("b", hour(0), hour(0), 1, 0, 0.0)]


def test_error_load_fades(spark):
    seconds = [0, 0, 0.001, 299, 300, 4799.999, 4800, 4801, 9700, 60_000]
    made = [("a", s, "t", "ERROR", "x") for s in seconds] + [("b", 7, "t", "ERROR", "x"), ("a", 8, "t", "WARN", "x")]
    got = {(r.host, (r.event_ts - DAY).total_seconds()): (r.errors, r.load) for r in rates.decayed_error_rate(log_lines(spark, made)).collect()}
    assert got.pop(("b", 7.0)) == (1, 1.0)
    assert set(got) == {("a", float(s)) for s in seconds}
    for (_, at), (errors, load) in got.items():
        assert errors == seconds.count(at) and math.isclose(load, sum(0.5 ** ((at - s) / 300) for s in seconds if s <= at), rel_tol=1e-12)


def test_influence_solves_its_equations(spark):
    rng = random.Random(8)
    made = [(f"h{rng.randrange(6)}", rng.randrange(0, 7000) / 2, "t", "ERROR", "x") for _ in range(300)]
    made += [("h7", 80_000, "t", "ERROR", "x")] + [("h8", 40_000 + 20 * i, "t", "ERROR", "x") for i in range(5)] + [("h3", 40_090, "t", "ERROR", "x")]
    lines = log_lines(spark, made)
    bursts = [(r.burst_start, r.host) for r in influence.error_burst_sessions(lines).collect()]
    points = []
    for start, host in bursts:
        earlier = [(s, h) for s, h in bursts if h != host and s < start and s >= start - dt.timedelta(seconds=60)]
        latest = max((s for s, _ in earlier), default=None)
        points.append((host, min((h for s, h in earlier if s == latest), default=None)))
    names = sorted({h for _, h in bursts})
    links = np.zeros((len(names), len(names)))
    for a, b in points:
        if b:
            links[names.index(a), names.index(b)] += 1
    followers = links.sum(0)
    given = links.sum(1, keepdims=True)
    ranks = np.full(len(names), 1 / len(names))
    for _ in range(300):
        ranks = 0.15 / len(names) + 0.85 * (ranks @ np.divide(links, given, where=given > 0, out=np.zeros_like(links)) + ranks[given[:, 0] == 0].sum() / len(names))
    got = {r.host: r for r in influence.host_influence_ranks(lines).collect()}
    assert sorted(got) == names and (given == 0).any()
    for name, rank, n in zip(names, ranks, followers):
        assert got[name].followers == n and math.isclose(got[name].influence, rank, rel_tol=1e-4)
    assert influence.host_influence_ranks(lines.filter("line_id < 0")).count() == 0


def test_search_in_the_word_index(spark, scratch):
    made = [("a", 1, "t", "INFO", "The cat, the dog"), ("a", 2, "t", "INFO", "the  Cat, É"), ("b", 3, "t", "WARN", "cat, é the"), ("b", 4, "t", "WARN", "")]
    message_index.write_word_index(log_lines(spark, made), f"{scratch}/index")
    index = message_index.read_word_index(spark, f"{scratch}/index")
    found = lambda *words: sorted(r.line_id for r in message_index.lines_with_words(index, words).collect())
    assert found("CAT,") == [0, 1, 2] and found("the", "cat,", "The") == [0, 1, 2] and found("é") == [2] and found("É", "the") == [1] and found("cat") == []


def test_a_new_day_adds_to_saved_messages(spark, scratch):
    made = [("a", 86_400 * day + i, "t", "INFO", m) for day, messages in enumerate(["xy", "yz", "", "xw"]) for i, m in enumerate(messages)]
    lines, root = log_lines(spark, made), f"{scratch}/days"
    for day in (0, 3, 1, 1):
        message_index.save_day_messages(lines.filter(f"file_path like '%2024-05-0{2 + day}%'"), root)
    spans = message_index.distinct_messages_of_spans(spark.read.schema(message_index.DAY_MESSAGES_SCHEMA).parquet(root))
    assert sorted((r.first_day.day, r.last_day.day, r.messages) for r in spans.collect()) == [(2, 2, 2), (2, 3, 3), (2, 5, 4), (3, 3, 2), (3, 5, 4), (5, 5, 2)]
