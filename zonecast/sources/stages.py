"""Stage tables that a stopped job can resume from.

Each stage is written as Parquet into a fresh attempt folder under the
stage's folder.  Spark's committer writes ``_SUCCESS`` only after every task
has committed, so an attempt with that marker is complete and one without it
is never read.  Attempts are never removed or overwritten: a rerun either
finds a complete attempt and reads it, or writes a new one.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop ``Path`` of ``path`` and its file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def complete_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    """The first complete attempt folder of a stage, by name, or None."""
    root, fs = hadoop_path(spark, stage_dir)
    if not fs.exists(root):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())
    for name in names:
        marker, _ = hadoop_path(spark, f"{stage_dir}/{name}/_SUCCESS")
        if fs.exists(marker):
            return f"{stage_dir}/{name}"
    return None


def run_stage(spark: SparkSession, stage_dir: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the stage if it is complete, else build it, write it in full and read it back."""
    done = complete_attempt(spark, stage_dir)
    if done is None:
        done = write_attempt(stage_dir, build())
    return spark.read.parquet(done)


def write_attempt(stage_dir: str, df: DataFrame) -> str:
    """Write ``df`` in full to a new attempt folder of the stage; return its path."""
    done = f"{stage_dir}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(done)
    return done
