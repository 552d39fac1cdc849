"""The archive ordered by host and time together."""

from pyspark.sql import functions as F

from logweave.plans import clustered_archive as C
from logweave.sources import tables


def test_bits_are_interleaved(spark):
    rows = [(0, 0), (1, 0), (0, 1), (5, 3), (1023, 1023), (1000, 77)]
    got = spark.createDataFrame(rows, "a bigint, b bigint").select("a", "b", C.interleaved(F.col("a"), F.col("b")).alias("z")).collect()
    for r in got:
        assert r.z == int("".join(x + y for x, y in zip(f"{r.a:010b}", f"{r.b:010b}")), 2)


def test_a_host_or_an_hour_lies_in_few_files(spark, data_root, scratch):
    lines, root = tables.log_lines(spark, f"{data_root}/sf0.01"), f"{scratch}/archive"
    C.write_clustered_archive(lines, root, lines_per_file=250)
    archive = C.read_clustered_archive(spark, root)
    assert sorted(archive.collect()) == sorted(lines.select(archive.columns).distinct().collect())
    spans = archive.groupBy(F.col("_metadata.file_path")).agg(
        F.min("host").alias("h0"), F.max("host").alias("h1"), F.min("ingested_at").alias("t0"), F.max("ingested_at").alias("t1"), F.count("*").alias("n")
    )
    files = spans.collect()
    assert len(files) > 40 and max(f.n for f in files) < 1000
    mean = lambda wanted, hit: sum(hit(f, w) for w in wanted for f in files) / len(wanted) / len(files)
    hosts = [r[0] for r in archive.select("host").distinct().collect()]
    times = [r[0] for r in archive.filter("line_id % 50 = 0").select("ingested_at").collect()]
    assert mean(hosts, lambda f, h: f.h0 <= h <= f.h1) < 0.4
    assert mean(times, lambda f, t: f.t0 <= t <= f.t1) < 0.4


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    C.write_clustered_archive(spark.createDataFrame([], C.ARCHIVE_SCHEMA), f"{scratch}/archive")
    assert C.read_clustered_archive(spark, f"{scratch}/archive").count() == 0
