"""Keeping the clean bookings table and the demand grid current as raw batches arrive.

Clean table.  Every cleaning rule looks only at rows of one customer: keep-
last groups identical raw (ts, number) text, which parses to one id; gaps
and pickup repeats are per parsed id.  So a batch can change clean rows of
the customers it holds and of no one else.  For each batch:

1. append the raw rows to the raw history (a ``BatchTable``);
2. clean the full raw history of the batch's customers (a semi-join on the
   parsed id, so only those customers' rows are read into the cleaning);
3. compare with the current clean rows of those customers and write the
   change set: upserted rows and deleted seqs.

The clean table is, per seq, the latest change that is not a delete.  A
batch whose change set is complete is skipped, so rerunning a batch or
restarting after a stop gives the same table; every step reads only batches
up to its own id, so a replay sees what the first run saw.

Demand grid.  The grid is built once from the clean table after some batch.
For each later batch, the (slot, zone) cells of the rows it changed, before
and after, are counted again from the current clean table, and slots of
whole new days get rows for every zone.  These cells are written as the
batch's grid changes; the grid is each cell's latest row.  A cell no batch
touched keeps the row it was written with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions import calendar, parsing
from zonecast.operators import cleaning as C
from zonecast.operators import grid as G
from zonecast.operators import zones as Z
from zonecast.schemas import CLEAN_BOOKINGS, CLEAN_COLUMNS, GRID, GRID_COLUMNS, RAW_BOOKINGS
from zonecast.sources import workspace
from zonecast.sources.batch_tables import BATCH_COLUMN, BatchTable

DELETED = "_deleted"
ZONE = "pickup_cluster"
CHANGES = T.StructType(CLEAN_BOOKINGS.fields + [T.StructField(DELETED, T.BooleanType())])


def latest_by(table: DataFrame, keys: list[str], upto: int) -> DataFrame:
    """Per key, the row of the latest batch up to ``upto``."""
    cols = [c for c in table.columns if c != BATCH_COLUMN]
    rows = table.filter(F.col(BATCH_COLUMN) <= upto)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


class IncrementalClean:
    """The raw history and the clean table's change log under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.raw = BatchTable(spark, f"{folder}/raw", RAW_BOOKINGS)
        self.changes = BatchTable(spark, f"{folder}/clean_changes", CHANGES)

    def clean_at(self, batch_id: int) -> DataFrame:
        """The clean table after ``batch_id``."""
        current = latest_by(self.changes.read(), ["seq"], batch_id)
        return current.filter(~F.col(DELETED)).select(*CLEAN_COLUMNS)

    def changed_seqs(self, batch_id: int) -> DataFrame:
        return self.changes.read().filter(F.col(BATCH_COLUMN) == batch_id).select("seq")

    def apply(self, batch_id: int, raw_batch: DataFrame) -> None:
        """Append one raw batch and merge its effect into the clean table."""
        self.raw.write(batch_id, raw_batch)
        if self.changes.is_complete(batch_id):
            return
        ids = (
            raw_batch.select(parsing.customer_id(F.col("number")).alias("_id"))
            .filter(F.col("_id").isNotNull())
            .distinct()
        )
        history = self.raw.read().filter(F.col(BATCH_COLUMN) <= batch_id).drop(BATCH_COLUMN)
        mine = history.join(ids, parsing.customer_id(history["number"]) == ids["_id"], "left_semi")
        # Both frames are read twice (changed rows and deleted seqs); each is
        # computed once and written to the checkpoint folder.
        fresh = workspace.materialize(C.clean_bookings(mine))
        current = workspace.materialize(
            self.clean_at(batch_id - 1).join(ids, F.col("number") == F.col("_id"), "left_semi")
        )
        upserts = fresh.exceptAll(current).withColumn(DELETED, F.lit(False))
        deletes = current.join(fresh.select("seq"), "seq", "left_anti").withColumn(DELETED, F.lit(True))
        self.changes.write(batch_id, upserts.unionByName(deletes))


class GridUpserts:
    """The demand grid's change log, fed from an ``IncrementalClean``."""

    def __init__(self, spark: SparkSession, folder: str, centres: list[Z.Centre]):
        self.spark = spark
        self.centres = centres
        self.zone_ids = [c.zone for c in centres]
        self.changes = BatchTable(spark, f"{folder}/grid_changes", GRID)

    def grid_at(self, batch_id: int) -> DataFrame:
        """The grid after a batch: whole days from the first to the last that still has a request."""
        grid = latest_by(self.changes.read(), ["ts", ZONE], batch_id).select(*GRID_COLUMNS)
        start, end = G.day_bounds(grid.where("request_count > 0")).first()
        return grid.where((F.col("ts") >= G.ntz(start)) & (F.col("ts") <= G.ntz(end))) if start else grid.limit(0)

    def _cells(self, clean: DataFrame) -> DataFrame:
        """(slot, zone) of each clean row."""
        zoned = Z.assign_zones(clean, self.centres)
        return zoned.select(calendar.floor_to_slot(F.col("ts")).alias("ts"), ZONE, "number")

    def build(self, batch_id: int, clean: DataFrame) -> None:
        """Write the whole grid of ``clean`` as the changes of ``batch_id``."""
        grid = G.demand_grid(Z.assign_zones(clean, self.centres), self.zone_ids)
        self.changes.write(batch_id, grid)

    def update(self, batch_id: int, source: IncrementalClean) -> None:
        """Recount the cells the batch's clean changes touched; add new days."""
        if self.changes.is_complete(batch_id):
            return
        changed = source.changed_seqs(batch_id)
        before = source.clean_at(batch_id - 1).join(changed, "seq", "left_semi")
        after_all = workspace.materialize(source.clean_at(batch_id))
        after = after_all.join(changed, "seq", "left_semi")
        touched = self._cells(before).unionByName(self._cells(after)).select("ts", ZONE).distinct()

        counts = G.demand_counts(Z.assign_zones(after_all, self.centres))
        # Cells are never removed, so the grid's range is the range of its log.
        written = self.changes.read().filter(F.col(BATCH_COLUMN) < batch_id)
        lo, hi = written.agg(F.min("ts"), F.max("ts")).first()
        spine = G.slot_spine(G.day_bounds(counts))
        # Slots outside the grid's current range get a row for every zone.
        if lo is not None:
            spine = spine.filter((F.col("ts") < G.ntz(lo)) | (F.col("ts") > G.ntz(hi)))
        fresh_slots = spine
        new_cells = fresh_slots.select("ts", F.explode(F.array(*[F.lit(z) for z in self.zone_ids])).alias(ZONE))
        cells = touched.unionByName(new_cells).distinct()
        recounted = cells.join(counts, ["ts", ZONE], "left").select(
            "ts", ZONE, F.coalesce("request_count", F.lit(0)).cast("bigint").alias("request_count")
        )
        self.changes.write(batch_id, G.with_slot_calendar(recounted).select(*GRID_COLUMNS))


def seq_ranges(raw: DataFrame, parts: int) -> list[tuple[int, int]]:
    """``parts`` equal half-open seq ranges covering the table."""
    lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
    width = -(-(hi - lo + 1) // parts)
    return [(lo + i * width, lo + (i + 1) * width) for i in range(parts)]
