from log_samples import lines_df
from pyspark.sql import functions as F

from logweave.functions import parsing as P
from logweave.functions.patterns import parse_time_of_day
from logweave.operators.parse import parse_logs
from logweave.plans.daily import unify_log_layouts
from logweave.plans.lines import full_layout_rows

# Single parsing cases: (line, level, message, is_valid).
CASES = [
    ("15:18:00.000 [t] INFO  L - abc  ", "INFO", "abc", True),
    ("15:18:00.000 [t] INFO  L - ", "INFO", "-", True),
    ("15:18:00.000 [pool 1] INFO  L - a", "1]", "a", True),
    ("15:18:00.000 [t] WARN", "WARN", "WARN", True),
    (" 15:18:00.000 [t] INFO  L - a", "[t]", "a", False),
    ("15:18:00.9 [t] INFO  L - a", "INFO", "a", False),
    ("24:00:00.000 [t] INFO  L - a", "INFO", "a", False),
    ("15:18:00.000 [t]", None, "[t]", False),
    ("Caused by: some failure", "some", "failure", False),
    ("", None, "", False),
    (None, None, None, False),
    ("15:18:00.000 [t] INFO  L - a\r", "INFO", "a\r", True),
]


def test_parse_cases(spark):
    df = lines_df(spark, [c[0] for c in CASES])
    got = parse_logs(df).orderBy("line_id").select("level", "message", "is_valid").collect()
    assert [tuple(r) for r in got] == [c[1:] for c in CASES]


def test_time_of_day(spark):
    texts = ["00:00:00.000", "23:59:59.999", "15:18:00.9", "24:00:00.000", "15:60:00.000", "ab:cd:ef.ghi", None, "15:18:00.000\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(P.time_ms("t")).collect()]
    assert got == [0, 86_399_999, None, None, None, None, None, None]
    assert [parse_time_of_day(t) for t in texts] == got


def test_bucket_truncates_and_length_counts_code_points(spark):
    df = spark.createDataFrame([("15:18:00.999", "a\U0001f600")], "t string, m string")
    row = df.select(P.second_bucket("t"), P.code_point_length("m")).first()
    assert tuple(row) == ("15:18:00", 2)


def test_fail_mode_raises_and_drop_mode_drops(spark):
    import pytest

    df = lines_df(spark, ["15:18:00.000 [t] INFO  L - a", "junk"])
    assert parse_logs(df, on_malformed="drop").count() == 1
    with pytest.raises(Exception, match="malformed log line"):
        parse_logs(df, on_malformed="fail").count()
    with pytest.raises(ValueError):
        parse_logs(df, on_malformed="ignore")


def test_file_date_and_utc_helpers(spark):
    df = spark.createDataFrame(
        [("/srv/logs/h/app.2024-05-03.0.log",), ("/srv/logs/h/app.2024-05-03.0.log.1",), ("/srv/other.log",)], "p string"
    )
    got = [r[0] for r in df.select(P.file_date("p").cast("string")).collect()]
    assert got == ["2024-05-03", "2024-05-03", None]
    ts = df.select(P.utc_timestamp(F.lit("2024-05-03").cast("date"), F.lit(3_600_000)).alias("ts")).first()["ts"]
    assert ts.strftime("%Y-%m-%d %H:%M:%S") == "2024-05-03 01:00:00"


def test_full_layout_times(spark):
    # Made-up lines, some of them damaged.
    values = [
        "15:18:00.000 [t 1] INFO  L - a b",
        "23:59:59.999 [t] WARN  - \U0001f600 \r ",
        "15:18:00.000 [t 1] INFO  L - a b",
        " 15:18:00.000 [t] INFO  L - a",
        "15:18:00.0000 [t] INFO  L - a",
        "24:00:00.000 [t] INFO  L - a",
        "15:18:00.000",
        "",
        None,
    ]
    got = full_layout_rows(lines_df(spark, values), "time_text", "level").collect()
    assert sorted(map(tuple, got)) == [(1, "15:18:00.000", "INFO"), (2, "23:59:59.999", "WARN"), (3, "15:18:00.000", "INFO")]


def test_reading_the_time_does_not_match_the_layout_again(spark, capsys):
    """The optimizer repeats a column's expression wherever it is used, and the layout's pattern is slow."""
    rows = full_layout_rows(lines_df(spark, ["15:18:00.000 [t] INFO  L - a"]), "time_text")
    rows.select("line_id", P.time_ms("time_text").alias("ms")).filter("ms > 0").explain()
    assert capsys.readouterr().out.count(r"\[(.*?)\]") == 1


def test_dated_layout_is_unified(spark):
    # Made-up lines of the dated layout, some with a date, time or separator that does not fit.
    values = [
        "2024-05-03 10:11:12,013 WARN [pool [1] a] web: took 5 ms ",
        "2024-05-03 10:11:12,013 CRITICAL [t] web: ",
        "2024-02-30 10:11:12,013 WARN [t] web: no such day",
        "2024-05-03 24:11:12,013 WARN [t] web: no such hour",
        "10:11:12.013 [t] WARN  web - as it is",
        None,
    ]
    got = {r.line_id: r for r in unify_log_layouts(lines_df(spark, values)).collect()}
    assert got[1].value == "10:11:12.013 [pool [1] a] WARN  web - took 5 ms "
    assert got[2].value == "10:11:12.013 [t] CRITICAL web - "
    assert [got[i].value for i in range(3, 7)] == values[2:]
    assert [got[i].converted for i in range(1, 7)] == [True, True, False, False, False, False]
