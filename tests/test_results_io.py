import glob
import os

import pytest


def part_bytes(path):
    out = b""
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, "rb") as fh:
            out += fh.read()
    return out


def test_reports_run_on_plain_text_files(spark, scratch):
    from logweave.plans import reports
    from logweave.sources.text import read_log_lines

    root = os.path.join(scratch, "plain")
    os.makedirs(root)
    with open(os.path.join(root, "a.log"), "wb") as fh:
        fh.write(b"10:00:00.000 [t] INFO  app.A - ok\r\n10:00:01.000 [t] ERROR app.A - b1\n")
    with open(os.path.join(root, "b.log"), "wb") as fh:
        # The same text in two files is two lines; the last line is malformed.
        fh.write(b"10:00:01.000 [t] ERROR app.A - b1\rnot a log line\n")
    lines = read_log_lines(spark, root)
    assert lines.count() == 4
    assert lines.select("line_id").distinct().count() == 4
    assert sorted(tuple(r) for r in reports.level_counts(lines).collect()) == [("ERROR", 2), ("INFO", 1)]
    assert [tuple(r) for r in reports.busiest_error_seconds(lines).collect()] == [("10:00:01", 2, 1)]
