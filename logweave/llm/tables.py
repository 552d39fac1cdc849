"""Reading the corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of characters other than ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the session's checkpoint folder that does not exist yet."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that every executor can reach")
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written below the session's checkpoint folder.

    Later steps read the files, which survive lost executors.
    """
    path = new_folder(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


#: Rows up to which a joined table is sent to every executor.
SMALL_ROWS = 20_000


def join_small(rows: DataFrame, small: DataFrame, condition: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table that is usually small, such as one row per source.

    It is broadcast only if it holds at most ``SMALL_ROWS`` rows.  Beyond that
    both sides are shuffled and adaptive execution splits large keys.
    """
    if small.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        small = F.broadcast(small)
    return rows.join(small, condition, how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, followed by underscores as long as ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_ids(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is among ``ids`` (one column), with all their columns."""
    kept = free_name(docs, "_kept_id")
    return docs.join(ids.select(F.col(ids.columns[0]).alias(kept)), F.col(id_column).eqNullSafe(F.col(kept)), "left_semi")
