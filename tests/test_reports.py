import pytest
from log_samples import lines_df

from logweave.plans import reports as R

# A hand-written log covering bounds, padding, quoting and case.
HAND_LOG = [
    "15:17:40.940 [t-1] INFO  app.Main$ - a",
    "15:17:40.941 [t-1] INFO  app.Main$ - zza",
    "15:18:59.279 [t-1] WARN  app.Main$ - N",
    "15:18:59.280 [t-1] WARN  app.Main$ - zzzzR",
    "15:18:00.000 [t-2] ERROR app.Main$ - abc012",
    "15:18:00.999 [t-2] ERROR app.Main$ - zzzzzzz4",
    '15:18:01.000 [t-2] ERROR app.Main$ - x,"b\\',
    "15:18:01.500 [t-2] ERROR app.Main$ - ZZZZZZZZZZZZ",
    "15:18:02.000 [t-2] ERROR app.Main$ - abc zzz",
    "15:16:00.000 [t-2] ERROR app.Main$ - c",
    "15:18:03.000 [t-3] error app.Main$ - a",
    "15:18:04.000 [t-3] DEBUG app.Main$ - xyz",
    "15:18:05.000 [t-3] INFO  - bb",
]


@pytest.fixture()
def hand(spark):
    # Every line twice, as a re-delivering collector would ship it.
    once = lines_df(spark, HAND_LOG)
    return once.unionByName(once)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_level_counts_in_range(hand):
    assert rows(R.level_counts_in_range(hand)) == [("ERROR", 3), ("INFO", 2), ("WARN", 1), ("error", 1)]


def test_busiest_error_seconds(hand):
    got = rows(R.busiest_error_seconds(hand).select("bucket", "n", "pos"))
    assert got == [("15:18:00", 2, 1), ("15:16:00", 1, 2), ("15:18:01", 1, 3)]


def test_level_counts(hand):
    assert rows(R.level_counts(hand)) == [("DEBUG", 1), ("ERROR", 6), ("INFO", 3), ("WARN", 2), ("error", 1)]


def test_longest_matching_message(hand):
    assert rows(R.longest_matching_message(hand)) == [("ERROR", 8), ("INFO", 3), ("WARN", 5), ("error", 1)]


def test_empty_input_gives_no_rows(spark):
    empty = lines_df(spark, [])
    for df in [R.level_counts_in_range(empty), R.busiest_error_seconds(empty), R.level_counts(empty), R.longest_matching_message(empty)]:
        assert df.count() == 0
    assert R.level_counts(empty).columns == ["level", "n"]


def test_bad_parameters_fail_before_reading(spark):
    from pyspark.sql import functions as F

    # Reading these lines would raise a different error, so a ValueError
    # shows the parameters were checked first.
    missing = spark.range(1).select(F.col("id").alias("line_id"), F.raise_error("read").cast("string").alias("value"))
    with pytest.raises(ValueError):
        R.level_counts_in_range(missing, start="7:05:00")
    with pytest.raises(ValueError):
        R.longest_matching_message(missing, pattern="([a-z")


def test_inverted_range_is_empty(hand):
    assert R.level_counts_in_range(hand, start="16:00:00.000", end="15:00:00.000").count() == 0


def test_counts_as_text_order(spark):
    counts = spark.createDataFrame([("a", 9), ("b", 10), ("c", 100), ("d", 2)], "bucket string, n bigint")
    assert [r.n for r in R.rank_second_counts(counts).collect()] == [100, 10, 9, 2]
    assert [r.n for r in R.rank_second_counts(counts, lexicographic=True).collect()] == [9, 2, 100, 10]


def test_top_error_seconds_is_prefix_of_ranking(hand):
    assert rows(R.top_error_seconds(hand, k=2)) == rows(R.busiest_error_seconds(hand))[:2]


def test_error_seconds_by_host_splits_the_fleet_count(spark):
    from logweave.plans import profiles

    a = lines_df(
        spark,
        [
            "10:00:00.100 [t] ERROR app.A - x1",
            "10:00:00.200 [t] ERROR app.A - x2",
            "10:00:01.000 [t] ERROR app.A - x3",
            "10:00:01.000 [t] WARN  app.A - x4",
        ],
        host="h1",
        file_path="/srv/logs/h1/app.2024-05-03.0.log",
    )
    b = lines_df(
        spark,
        ["10:00:00.900 [t] ERROR app.B - y1", "10:00:02.000 [t] ERROR app.B - zz"],
        start_id=100,
        host="h2",
        file_path="/srv/logs/h2/app.2024-05-03.0.log",
    )
    lines = a.unionByName(b).unionByName(a)  # h1's lines arrive twice
    got = sorted(tuple(r) for r in profiles.error_seconds_by_host(lines).collect())
    assert got == [
        ("h1", "10:00:00", 2, 3, 2 / 3, 1),
        ("h1", "10:00:01", 1, 1, 1.0, 2),
        ("h2", "10:00:00", 1, 3, 1 / 3, 1),
    ]
