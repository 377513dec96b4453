"""Shared folders for job outputs, stages and checkpoints.

Jobs that write tables, stages or models need a folder every executor can
see.  The cluster names it in ``spark.checkpoint.dir``; jobs read that setting
from the session and make a fresh sub-folder for each run, so one run never
touches another run's files.  Only a local-mode session without the setting
(a developer machine or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local runs if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder"
        )
    root = tempfile.mkdtemp(prefix="zonecast-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the files.

    Used where a plan reads the same intermediate rows in several branches
    (self-joins, windows and aggregates of one stage): the stage is computed
    once, survives executor loss, and its lineage is cut.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
