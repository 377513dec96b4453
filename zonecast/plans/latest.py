"""A table that keeps the latest complete row of every booking key while batches arrive.

Each batch is written to its own folder.  A later row replaces its key's earlier
one, and a later row that misses a value removes its key until a complete row
follows.  Compaction folds all batches so far into one version, so that reads
list that version and the batches after it, however many came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import cleaning as C
from zonecast.schemas import RAW_BOOKINGS
from zonecast.sources import outputs
from zonecast.sources.batch_tables import BatchTable
from zonecast.sources.stages import hadoop_path


class LatestBookings:
    """Raw booking rows by their exact ``ts`` and ``number`` text; batches finish in order of their ids."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.batches = BatchTable(spark, f"{folder}/batches", RAW_BOOKINGS)
        self.versions = f"{folder}/compacted"

    def add(self, batch: int, rows: DataFrame) -> None:
        """Write a batch; one that is already there is left as it is."""
        self.batches.write(batch, rows)

    def compacted(self) -> tuple[str | None, int]:
        """The rows of the current version, and the last batch in it."""
        version = outputs.current(self.spark, self.versions)
        if version is None:
            return None, -1
        root, fs = hadoop_path(self.spark, version)
        name = next(n for s in fs.listStatus(root) if (n := s.getPath().getName()).startswith("through-"))
        return f"{version}/{name}", int(name.removeprefix("through-"))

    def _latest(self, last: int | None = None) -> DataFrame:
        base, through = self.compacted()
        rows = self.batches.read(after=through, last=last).select(*RAW_BOOKINGS.fieldNames())
        if base is not None:
            rows = rows.unionByName(self.spark.read.schema(RAW_BOOKINGS).parquet(base))
        return C.dedup_keep_last(rows)

    def read(self) -> DataFrame:
        """The latest row of each key that has one, parsed."""
        return C.drop_incomplete(C.coerce_types(self._latest()))

    def compact(self) -> None:
        """Fold all batches so far into a new version; readers switch to it once it is complete."""
        last = max(self.batches.complete_ids(), default=-1)
        if last > self.compacted()[1]:
            latest = self._latest(last)
            whole = C.drop_incomplete(C.coerce_types(latest)).select("seq")
            version = outputs.new_version(self.spark, self.versions)
            latest.join(whole, "seq", "left_semi").write.parquet(f"{version}/through-{last:012d}")
            outputs.publish(self.spark, version)
