"""Where jobs put the folders they write.

Output goes below the shared folder named by ``spark.checkpoint.dir`` (the
same place Spark keeps checkpoints), never a machine-local temporary folder:
every executor and every rerun must see the same files.  Each run gets a new
sub-folder, so a job never writes over an earlier run's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, job: str) -> str:
    """A path that does not exist yet, for one run of ``job``."""
    return f"{shared_root(spark)}/logweave/{job}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (via the JVM)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
