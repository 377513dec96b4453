"""Tables written one micro-batch at a time, safe to rerun.

A streaming job that writes from ``foreachBatch`` may see a batch again
after a restart: Spark replays the last planned batch with the same id and
the same rows.  Each batch therefore goes to its own folder, ``batch=<id>``,
through ``stages.run_stage``: a batch whose folder already holds a complete
attempt is skipped, and a half-written attempt (no ``_SUCCESS``) is never
read.  The table is the union of every batch's complete attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.sources import stages

BATCH_COLUMN = "_batch"


class BatchTable:
    """An append-only table of micro-batch outputs under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id:012d}"

    def is_complete(self, batch_id: int) -> bool:
        return stages.complete_attempt(self.spark, self._batch_dir(batch_id)) is not None

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write one batch's rows, unless that batch is already complete."""
        if not self.is_complete(batch_id):
            out = rows.select(*self.schema.fieldNames()).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            stages.write_attempt(self._batch_dir(batch_id), out)

    def _ids(self) -> list[int]:
        root, fs = stages.hadoop_path(self.spark, self.folder)
        names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
        return sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))

    def complete_ids(self) -> list[int]:
        return [i for i in self._ids() if self.is_complete(i)]

    def read(self, after: int = -1, last: int | None = None) -> DataFrame:
        """Every complete batch, with the batch id in ``_batch``; only those after ``after`` and up to ``last``, if given."""
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        wanted = [i for i in self._ids() if i > after and (last is None or i <= last)]
        paths = [p for i in wanted if (p := stages.complete_attempt(self.spark, self._batch_dir(i))) is not None]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*paths)
