import pytest
from log_samples import lines_df

from logweave.plans import reports as R
from logweave.plans import settings as ST

# Made-up settings covering each rejection rule and every report.
SETTINGS = [
    ("range_ok", " Level_Counts_In_Range", "15:00:00.000", "16:00:00.000", "[a-c]", None),
    ("range_bad_time", "level_counts_in_range", "7:05:00", "08:00:00.000", "x", None),
    ("busy_bad_regex", "busiest_error_seconds", None, None, "([a-z", "ERROR"),
    ("busy_default", "BUSIEST_ERROR_SECONDS", None, None, None, None),
    ("counts", "level_counts", None, None, None, None),
    ("longest", "longest_matching_message", None, None, "z+", None),
    ("unknown", "level_histogram", None, None, "a", None),
]
LOG = [
    "15:18:00.000 [t] ERROR L - abc012",
    "15:18:00.500 [t] ERROR L - zz4",
    "15:30:00.000 [t] INFO  L - zzzz",
    "17:00:00.000 [t] WARN  L - b",
]


@pytest.fixture()
def settings_df(spark):
    return spark.createDataFrame(
        SETTINGS, "setting_name string, report string, start_time string, end_time string, string_pattern string, level string"
    )


def test_validation(spark, settings_df):
    got = {r.setting_name: (r.report, r.is_valid, r.reason is None) for r in ST.validate_report_settings(spark, settings_df).collect()}
    assert got["range_ok"] == ("level_counts_in_range", True, True)
    assert got["range_bad_time"][1:] == (False, False)
    assert got["busy_bad_regex"][1:] == (False, False)
    assert got["unknown"][1:] == (False, False)
    assert got["busy_default"] == ("busiest_error_seconds", True, True)


def test_runs_equal_single_reports(spark, settings_df, scratch):
    lines = lines_df(spark, LOG)
    got = {}
    for r in ST.run_reports_from_settings(spark, lines, settings_df, scratch + "/runs").collect():
        got.setdefault(r.setting_name, set()).add((r.key, r.value))
    assert got["range_ok"] == {tuple(r) for r in R.level_counts_in_range(lines, "15:00:00.000", "16:00:00.000", "[a-c]").collect()}
    assert got["busy_default"] == {(r.bucket, r.n) for r in R.busiest_error_seconds(lines).collect()}
    assert got["counts"] == {tuple(r) for r in R.level_counts(lines).collect()}
    assert got["longest"] == {tuple(r) for r in R.longest_matching_message(lines, "z+").collect()}
    assert set(got) == {"range_ok", "busy_default", "counts", "longest"}


def test_pattern_hits(spark, settings_df):
    import re

    lines = lines_df(spark, LOG)
    got = {(r.setting_name, r.level): r.n for r in ST.pattern_hit_counts(spark, lines, settings_df).collect()}
    want = {}
    for name, _, _, _, pattern, _ in SETTINGS:
        if pattern is None or name == "busy_bad_regex":
            continue
        for line in LOG:
            level, message = line.split(" ")[2], line.split(" ")[-1]
            if re.search(pattern, message):
                want[(name, level)] = want.get((name, level), 0) + 1
    assert got == want


def test_run_report_by_number_rejects_unknown(spark, scratch):
    with pytest.raises(ValueError):
        ST.run_report(spark, 5, scratch + "/in", scratch + "/out")
    with pytest.raises(ValueError):
        ST.run_report(spark, 2, scratch + "/in", scratch + "/out", None)


def test_slices_of_any_size_give_the_same_rows(spark, settings_df, scratch):
    lines = lines_df(spark, LOG)
    for run in (
        lambda size, out: ST.run_reports_from_settings(spark, lines, settings_df, out, size),
        lambda size, out: ST.pattern_hit_counts(spark, lines, settings_df, size),
        lambda size, out: ST.validate_report_settings(spark, settings_df, size),
    ):
        whole = sorted(map(str, run(100, f"{scratch}/{id(run)}-whole").collect()))
        assert whole == sorted(map(str, run(2, f"{scratch}/{id(run)}-slices").collect()))


def test_every_accepted_run_has_a_folder(spark, scratch):
    import os

    # Made-up setting whose pattern no line holds.
    columns = "setting_name string, report string, start_time string, end_time string, string_pattern string, level string"
    settings = spark.createDataFrame([("nothing", "longest_matching_message", None, None, "Q{9}", None), ("all", "level_counts", None, None, None, None)], columns)
    rows = ST.run_reports_from_settings(spark, lines_df(spark, LOG), settings, scratch + "/r").collect()
    assert {r.setting_name for r in rows} == {"all"}
    assert sorted(f for f in os.listdir(scratch + "/r/results") if "=" in f) == ["setting_name=all", "setting_name=nothing"]


def test_numbered_reports_on_a_folder_of_text_logs(spark, scratch):
    import os

    os.makedirs(scratch + "/logs/sub")
    with open(scratch + "/logs/sub/a.log", "w") as file:
        file.write("\n".join([*LOG, "not a log line"]) + "\n")
    got = {(r.report, r.key, r.value) for r in ST.reports_from_text_logs(spark, scratch + "/logs", scratch + "/out").collect()}
    assert {(3, "ERROR", 2), (3, "INFO", 1), (3, "WARN", 1)} <= got
    with pytest.raises(Exception):
        ST.reports_from_text_logs(spark, scratch + "/logs", scratch + "/out")
