"""A table replaced as a whole by writing versions side by side.

Each write goes to ``<root>/version=<n>`` and is complete once Spark has
written its ``_SUCCESS`` marker.  Readers take the highest complete version,
so a replacement becomes visible all at once and a stopped write is simply
never read.  Nothing is deleted; old versions can be pruned by the owner.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from logweave.sources.workspace import hadoop_fs

VERSION_PREFIX = "version="


def _versions(spark: SparkSession, root: str, complete_only: bool = True) -> list[int]:
    fs, jroot = hadoop_fs(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if complete_only and not fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def write_version(df: DataFrame, root: str, schema: str | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path."""
    spark = df.sparkSession
    if schema is not None:
        df = df.select(*[f.name for f in spark.createDataFrame([], schema).schema]).to(
            spark.createDataFrame([], schema).schema
        )
    existing = _versions(spark, root, complete_only=False)
    version = max([int(time.time() * 1000), *(v + 1 for v in existing)])
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Read the newest complete version of the table at ``root``."""
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version of the table at {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{VERSION_PREFIX}{versions[-1]}")


def write_together(tables: dict[str, DataFrame], root: str) -> None:
    """Write several tables as one version; the last one completes it."""
    spark = next(iter(tables.values())).sparkSession
    taken = [v for name in tables for v in _versions(spark, f"{root.rstrip('/')}/{name}", complete_only=False)]
    version = max([int(time.time() * 1000), *(v + 1 for v in taken)])
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}/{VERSION_PREFIX}{version}")


def read_together(spark: SparkSession, root: str, schemas: dict[str, str]) -> dict[str, DataFrame] | None:
    """The tables of the newest version that :func:`write_together` completed, or None; names come in the order written."""
    versions = _versions(spark, f"{root.rstrip('/')}/{list(schemas)[-1]}")
    if not versions:
        return None
    return {name: spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}/{VERSION_PREFIX}{versions[-1]}") for name, schema in schemas.items()}
