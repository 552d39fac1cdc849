import datetime as dt

from log_samples import lines_df

from logweave.plans import files as FL
from logweave.plans import timeline as TL


def manifest(spark, rows):
    return spark.createDataFrame(
        [(p, "h", dt.date(2024, 5, 3), 0, dt.datetime(2024, 5, 3), None, d) for p, d in rows],
        "file_path string, host string, log_date date, rotation int, opened_at timestamp, closed_at timestamp, declared_lines bigint",
    )


def test_missing_line_numbers_runs(spark):
    p = "/srv/logs/h/app.2024-05-03.0.log"
    lines = lines_df(spark, ["x"] * 10, file_path=p).filter("line_no NOT IN (1, 4, 5, 9)")
    extra = lines_df(spark, ["x"], start_id=100, file_path=p).selectExpr(
        "line_id", "host", "file_path", "15 AS line_no", "value", "ingested_at"
    )
    files = manifest(spark, [(p, 12), ("/srv/logs/h/app.2024-05-04.0.log", 3), ("/srv/logs/h/open.log", None)])
    got = sorted(tuple(r) for r in FL.missing_line_numbers(lines.unionByName(extra), files).collect())
    assert got == [
        ("/srv/logs/h/app.2024-05-03.0.log", 1, 1),
        ("/srv/logs/h/app.2024-05-03.0.log", 4, 5),
        ("/srv/logs/h/app.2024-05-03.0.log", 9, 9),
        ("/srv/logs/h/app.2024-05-03.0.log", 11, 12),
        ("/srv/logs/h/app.2024-05-04.0.log", 1, 3),
    ]


def test_reconcile_statuses(spark):
    a, b, c, d, e = (f"/srv/logs/h/app.2024-05-0{i}.0.log" for i in range(1, 6))
    lines = (
        lines_df(spark, ["x", "y"], file_path=a)
        .unionByName(lines_df(spark, ["x"], start_id=10, file_path=b))
        .unionByName(lines_df(spark, ["x"], start_id=20, file_path=c))
        .unionByName(lines_df(spark, ["x", "x"], start_id=30, file_path=e + ".1"))
    )
    files = manifest(spark, [(a, 2), (b, 5), (c, None), (d, 4)])
    got = {r.file_path: (r.declared_lines, r.received_lines, r.status) for r in FL.reconcile_file_manifest(lines, files).collect()}
    assert got == {a: (2, 2, "ok"), b: (5, 1, "short"), c: (None, 1, "open"), d: (4, 0, "missing"), e + ".1": (None, 2, "unlisted")}


def test_clock_regressions_skip_malformed_and_gaps(spark):
    vals = [
        "10:00:00.000 [t] INFO  L - a",
        "\tat stack.Frame(F.java:1)",
        "09:59:59.000 [t] INFO  L - b",
        "10:02:00.000 [t] INFO  L - c",
    ]
    lines = lines_df(spark, vals)
    got = [tuple(r) for r in FL.clock_regressions(lines).collect()]
    assert got == [("/srv/logs/app-node-001/app.2024-05-03.0.log", 3, 35_999_000, 36_000_000, 1000)]
    gaps = [tuple(r) for r in FL.silent_gaps(lines).collect()]
    assert gaps == [("/srv/logs/app-node-001/app.2024-05-03.0.log", 4, 121_000)]


def test_multiline_attaches_to_previous_valid_line(spark):
    vals = [
        "\tat orphan(F.java:1)",
        "10:00:00.000 [t] ERROR L - boom",
        "\tat a(F.java:1)",
        "Caused by: x",
        "junk",
        "\tat b(F.java:2)",
        "10:00:01.000 [t] INFO  L - fine",
    ]
    got = [tuple(r) for r in FL.multiline_event_assembly(lines_df(spark, vals)).collect()]
    assert got == [("/srv/logs/app-node-001/app.2024-05-03.0.log", 2, "ERROR", 3)]


def test_event_timestamps_wrap_past_midnight(spark):
    vals = ["23:59:59.000 [t] INFO  L - a", "00:00:01.000 [t] INFO  L - b"]
    lines = lines_df(spark, vals).unionByName(
        lines_df(spark, ["00:00:01.000 [t] INFO  L - c"], start_id=10, file_path="/srv/logs/h/app.2024-05-04.0.log")
    )
    got = {r.line_id: r.event_ts.strftime("%Y-%m-%d %H:%M:%S") for r in TL.event_timestamps(lines).collect()}
    assert got == {1: "2024-05-03 23:59:59", 2: "2024-05-04 00:00:01", 10: "2024-05-04 00:00:01"}


def test_sliding_windows_sum_ten_seconds(spark):
    vals = [f"00:00:{s:02d}.500 [t] ERROR L - a1" for s in [0, 3, 3, 12]]
    got = {r.window_start: r.n for r in TL.sliding_error_counts(lines_df(spark, vals)).collect()}
    want = {}
    for s in [0, 3, 3, 12]:
        for w in range(max(s - 9, 0), s + 1):
            want[f"00:00:{w:02d}"] = want.get(f"00:00:{w:02d}", 0) + 1
    assert got == want


def test_any_line_shows_that_a_file_ran_past_midnight(spark):
    lines = lines_df(spark, ["23:59:59.000 [t] INFO  L - a", "00:00:01.000 [t] ERROR L - abc012"])
    assert [str(r.burst_start) for r in TL.error_burst_sessions(lines).collect()] == ["2024-05-04 00:00:01"]
    assert [str(r.second_start) for r in TL.error_seconds_by_date(lines, "a").collect()] == ["2024-05-04 00:00:01"]


def test_ingest_delay_quantiles_are_delays_that_occur(spark):
    # Ten lines a second apart, all collected at 23:00:00: delays of 3591 to 3600 seconds.
    lines = lines_df(spark, [f"22:00:0{i}.000 [t] INFO  L - a" for i in range(10)])
    row = TL.ingest_delay_quantiles(lines.union(lines)).first()
    assert (row.lines, row.p50_ms, row.p99_ms) == (10, 3_595_000, 3_600_000)
