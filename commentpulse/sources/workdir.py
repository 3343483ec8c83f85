"""Where jobs keep checkpoints, archives and intermediate tables.

Jobs that need a folder of their own (stream checkpoints, a saved window, a
CSV copy) place it under the session's shared checkpoint folder, the one the
cluster names in ``spark.checkpoint.dir``.  Every executor can reach that
folder, and a lost executor's work can be read back from it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured; a local-mode session with none set is
    given a fresh folder on this machine, which is then the only machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="commentpulse-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


class Scratch:
    """Intermediate tables of one run: stored under the shared root, deleted once they are no longer needed."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and go on from the stored copy, which a lost executor's work can be read from again."""
        rows.write.parquet(self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete what :meth:`store` wrote under ``name``."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
