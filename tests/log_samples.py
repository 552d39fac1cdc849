"""Small log tables that tests build."""

import datetime as dt


def lines_df(spark, values, start_id=1, file_path="/srv/logs/app-node-001/app.2024-05-03.0.log", host="app-node-001"):
    """A log_lines DataFrame holding ``values`` as consecutive lines of one file."""
    rows = [
        (start_id + i, host, file_path, i + 1, v, dt.datetime(2024, 5, 3, 23, 0, tzinfo=dt.timezone.utc))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "line_id bigint, host string, file_path string, line_no bigint, value string, ingested_at timestamp"
    )
