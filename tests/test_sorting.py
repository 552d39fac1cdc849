"""Position numbering: the distributed numbering equals a one-task row_number."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators.sorting import with_global_position, with_position


def test_global_position_matches_row_number(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    # Many ties in n, broken by the unique key; spread over many input partitions.
    df = spark.range(0, 20_000, numPartitions=13).select(
        F.col("id").alias("key"), (F.hash("id") % 37).cast("long").alias("n")
    )
    order = [F.col("n").desc(), F.col("key").asc()]
    got = {(r.key, r.pos) for r in with_global_position(df, order).collect()}
    want = {(r.key, r.pos) for r in df.withColumn("pos", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert len(got) == 20_000


def test_global_position_of_empty_and_single_row(spark):
    empty = spark.range(0).select(F.col("id").alias("key"))
    assert with_global_position(empty, [F.col("key")]).collect() == []
    one = spark.range(5, 6).select(F.col("id").alias("key"))
    assert [(r.key, r.pos) for r in with_global_position(one, [F.col("key")]).collect()] == [(5, 1)]


def test_small_position_matches_global(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "bucket string, n bigint")
    order = [F.col("n").desc(), F.col("bucket").asc()]
    small = sorted((r.bucket, r.pos) for r in with_position(df, order).collect())
    big = sorted((r.bucket, r.pos) for r in with_global_position(df, order).collect())
    assert small == big == [("a", 2), ("b", 3), ("c", 1), ("d", 4)]
