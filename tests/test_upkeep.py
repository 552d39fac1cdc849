"""Correcting published reports and thinning out old logs, run more than once."""

import datetime as dt

from pyspark.sql import functions as F

from logweave.plans import upkeep
from logweave.sources import tables
from logweave.sources.versions import read_together
from logweave.sources.workspace import hadoop_fs


def files_below(spark, path):
    """Every file with the time of its last change."""
    fs, root = hadoop_fs(spark, path)
    found, each = {}, fs.listFiles(root, True)
    while each.hasNext():
        status = each.next()
        found[status.getPath().toString()] = status.getModificationTime()
    return found


def test_only_changed_reports_are_written_again(spark, scratch):
    day = dt.datetime(2024, 5, 3)
    row = lambda i, n, value, hours: (i, "a", f"/a/app.{(day + dt.timedelta(days=n)):%Y-%m-%d}.0.log", i, value, day + dt.timedelta(days=n, hours=hours))
    early = [row(1, 0, "10:00:00.000 [t] INFO  - one", 11), row(2, 0, "10:00:00.000 [t] ERROR - two2", 24.5), row(3, 1, "10:00:00.000 [t] INFO  - xyz", 11)]
    late = [row(4, 0, "10:00:00.000 [t] INFO  - c", 25), row(5, 0, "11:00:00.000 [t] WARN  - z", 70)]
    table = lambda rows: spark.createDataFrame(rows, upkeep.RETAINED["lines"])
    path, lines = f"{scratch}/reports", table(early + late + late)
    upkeep.publish_daily_reports(upkeep.daily_figures(upkeep.in_time(lines, 3600)), path)
    assert upkeep.restate_daily_reports(table(early), path).count() == 0
    before = files_below(spark, path)
    changed = upkeep.restate_daily_reports(lines, path)
    assert sorted(tuple(r)[1:] for r in changed.collect()) == [(3, "INFO", 1, 2), (3, "WARN", None, 1), (4, "INFO", None, 1)]
    after = files_below(spark, path)
    kept = lambda files: {f: t for f, t in files.items() if "/log_date=" in f and not ("log_date=2024-05-03" in f and ("report=3" in f or "report=4" in f))}
    assert kept(before) == kept(after) and before != after
    assert upkeep.restate_daily_reports(lines, path).count() == 0
    assert files_below(spark, path) == after


def test_retention_loses_no_line_and_settles(spark, data_root, scratch):
    lines = tables.log_lines(spark, f"{data_root}/sf0.01")
    ids = lines.select("line_id").distinct().count()
    removed = lambda: read_together(spark, scratch, upkeep.RETAINED)["removed"]
    kept = upkeep.apply_log_retention(lines, scratch)
    counts = sorted(removed().collect())
    assert 0 < kept.count() < ids and kept.count() + sum(r.lines for r in counts) == ids
    again = upkeep.apply_log_retention(kept, scratch)
    assert again.count() == kept.count() and sorted(removed().collect()) == counts
    later = upkeep.apply_log_retention(again, scratch, keep_from="2024-05-20")
    assert later.count() + removed().agg(F.sum("lines")).first()[0] == ids and later.count() < kept.count()
