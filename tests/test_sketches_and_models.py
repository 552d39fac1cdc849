import math

import pytest
from log_samples import lines_df
from pyspark.sql import functions as F

from logweave.operators.aggregates import unique_lines
from logweave.operators.parse import valid_lines
from logweave.plans import sketches, timeline
from logweave.plans import text_mining as TM
from logweave.sources import tables


@pytest.fixture(scope="module")
def lines01(spark, data_root):
    return tables.log_lines(spark, f"{data_root}/sf0.01")


def exact_lines(lines):
    return unique_lines(valid_lines(lines).select("line_id", "host", "level", "message", "time_text"))


def test_distinct_messages_within_five_percent(lines01):
    exact = {r.level: r.n for r in exact_lines(lines01).groupBy("level").agg(F.countDistinct("message").alias("n")).collect()}
    for r in sketches.approx_distinct_messages_per_level(lines01).collect():
        assert abs(r.approx_distinct - exact[r.level]) <= 0.05 * exact[r.level]


def test_length_quantiles_rank_error(lines01):
    lens = {}
    for r in exact_lines(lines01).select("level", F.length("message").alias("n")).collect():
        lens.setdefault(r.level, []).append(r.n)
    for r in sketches.approx_length_quantiles(lines01).collect():
        vals = lens[r.level]
        n = len(vals)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_frequent_messages_bounds(lines01):
    d = exact_lines(lines01)
    total = d.count()
    exact = {r.message: r.n for r in d.groupBy("message").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.message: r.approx_lines for r in sketches.frequent_messages(lines01).collect()}
    for m, c in exact.items():
        if c >= 0.001 * total:
            assert m in got
    for m, est in got.items():
        assert exact[m] >= 0.0005 * total
        assert abs(est - exact[m]) <= 0.0005 * total


def test_sample_is_reproducible_and_proportional(lines01):
    a = sketches.stratified_line_sample(lines01, 0.01, seed=3)
    b = sketches.stratified_line_sample(lines01.repartition(7), 0.01, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r.level: r.n for r in exact_lines(lines01).groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    sampled = {r.level: r.n for r in a.groupBy("level").count().withColumnRenamed("count", "n").collect()}
    for level, n in sizes.items():
        k = sampled.get(level, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_templates_cover_every_line(lines01):
    mined = TM.message_template_mining(lines01)
    total = mined.agg(F.sum("lines")).first()[0]
    assert total == TM.message_counts(lines01).agg(F.sum("lines")).first()[0]
    templates = {r.template for r in mined.collect()}
    assert "request <*> served in <*> ms" in templates


def test_near_duplicates_group_one_template(lines01):
    groups = TM.near_duplicate_messages(lines01)
    by_message = {r.message: r.group_id for r in groups.collect()}
    sessions = [
        m for m in by_message
        if m.startswith("user session ") and m.endswith(" opened") and any(ch.isdigit() for ch in m)
    ]
    assert len(sessions) > 10
    assert len({by_message[m] for m in sessions}) == 1


def test_near_duplicates_are_similar(spark):
    layout = "12:00:00.000 [main] INFO  web - {}"
    texts = ["parsed 0 headers", "parsed 7 headers", "request 999162 served in 4387 ms", "request 1 served in 2 ms", "nothing like it"]
    texts += ["the disk sda of the old main server room is nearly full now", "the disk sdb of the old main server room is nearly full now"]
    groups = {r.message: r for r in TM.near_duplicate_messages(lines_df(spark, [layout.format(t) for t in texts])).collect()}
    assert len(groups) == 6 and all(r.group_messages == r.group_lines == 2 for r in groups.values())
    assert groups[texts[0]].group_id == groups[texts[1]].group_id != groups[texts[2]].group_id == groups[texts[3]].group_id


def test_near_duplicates_connect_over_a_third_message(spark):
    """The middle of three messages is two thirds alike to both others, which are not alike."""
    word = lambda i, k: "".join(chr(97 + int(d)) for d in f"{i:02}{k:02}")
    texts = [" ".join(word(i, k) for k in range(first, first + 10)) for i in range(40) for first in (0, 2, 4)]
    rows = TM.near_duplicate_messages(lines_df(spark, [f"12:00:00.000 [main] INFO  web - {t}" for t in texts])).collect()
    assert len(rows) == 120 and all(r.group_messages == 3 for r in rows)


def test_large_bands_are_compared_in_slices(spark, monkeypatch):
    """Every pair of a band that is alike is linked, however many tasks share the band."""
    monkeypatch.setattr(TM, "BAND_SLICE", 2)
    # One lowest set alike to none of the others, which form pairs.
    made = [(-1, ["same", "x"])] + [(10 * i + j, ["same", *(f"w{i}.{k}" for k in range(8)), f"end{j}"]) for i in range(6) for j in range(2)]
    monkeypatch.setattr(TM, "band_keys", lambda words, bands, rows: F.array(F.lit(7).cast("long")))
    links = TM.similar_sets(spark.createDataFrame(made, "set_id long, words array<string>"), 1, 1, 0.64)
    assert sorted(map(tuple, links.collect())) == [(10 * i + 1, 10 * i) for i in range(6)]


def test_templates_of_small_table(spark):
    layout = "12:00:00.000 [main] INFO  web - {}"
    texts = ["user ann opened door", "user bob opened door", "id77", "id78", "alone"]
    got = {tuple(r) for r in TM.message_template_mining(lines_df(spark, [layout.format(t) for t in texts])).collect()}
    assert ("user <*> opened door", 2, 2, "user ann opened door") in got
    assert sum(r[1] for r in got) == 5


def test_distinct_error_seconds_within_five_percent(lines01):
    errors = exact_lines(lines01).filter("level = 'ERROR'").withColumn("second", F.substring_index("time_text", ".", 1))
    exact = {r.host: r.n for r in errors.groupBy("host").agg(F.countDistinct("second").alias("n")).collect()}
    got = {r.host: r.approx_seconds for r in sketches.approx_distinct_error_seconds(lines01).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[h] - n) <= 0.05 * n for h, n in exact.items())


def test_lines_per_second_quantiles_rank_error(lines01):
    seconds = timeline.event_timestamps(lines01).join(exact_lines(lines01).select("line_id", "host"), "line_id")
    counts = {}
    for r in seconds.groupBy("host", F.date_trunc("second", "event_ts")).count().collect():
        counts.setdefault(r.host, []).append(r["count"])
    got = timeline.lines_per_second_quantiles(lines01).collect()
    assert {r.host for r in got} == counts.keys()
    for r in got:
        values = counts[r.host]
        for q, v in [(0.5, r.p50), (0.99, r.p99)]:
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * len(values)
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
