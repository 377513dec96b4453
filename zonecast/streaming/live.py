"""Live booking requests: deduplication, demand, late events, cleaning and gaps.

The feed is a folder of Parquet files in ``received_at`` order, read with
Structured Streaming and a declared schema; ``files_per_batch`` sets how
many files each micro-batch takes.  Delivery is at least once: an event can
come again, even much later, with a new ``received_at``.  The earliest copy
is the one that counts (its ``received_at`` decides lateness).

First copies.  A streaming aggregation keyed by ``event_id`` keeps, in the
state store, the row of the earliest ``received_at`` seen so far together
with the timestamps of the first and the latest micro-batch that held the
event (``current_timestamp()`` is the batch's own time in a stream).  In
update mode each batch emits the keys it touched; a key whose first and
latest batch are this batch is new, and its row is the earliest copy even
when several copies share the batch.  Later copies only touch state.  All of
it runs in the JVM; a RocksDB state store keeps the per-event state off-heap
on a cluster.

Sinks.  New events of each batch go through ``foreachBatch`` into
``BatchTable`` folders, one per table, written once per batch id.  Spark's
checkpoint (offsets, commits and state) lets a stopped stream resume at the
batch after the last committed one, and a replayed batch finds its folders
complete and writes nothing twice.

Tables (each optional, chosen by ``tables``):

``events``  one row per event, columns as received.
``demand``  per batch, counted on-time events per (slot, zone); the demand
            table sums them by key, so it is updated by (ts, zone) and does
            not depend on batch sizes.
``late``    valid events received at or after slot + 90 minutes.
``clean``   events that pass the row-by-row cleaning rules.
``gaps``    per customer, the gap to the previous clean event in event
            time.  A batch recomputes the gaps of the customers it touched
            (spread over hour buckets, so a hot customer is not one task) and
            writes only rows whose gap is new or changed; the table keeps
            each event's latest row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast import schemas
from zonecast.functions import calendar, parsing
from zonecast.operators import cleaning as C
from zonecast.operators import zones as Z
from zonecast.sources.batch_tables import BATCH_COLUMN, BatchTable

ZONE = "pickup_cluster"
# Events count as on time until one hour after their half-hour slot ends.
ON_TIME_SECONDS = 90 * 60
SLOT_END_SECONDS = 30 * 60
RAPID_MINUTES = C.RAPID_REPEAT_MIN_MINUTES

EVENT_COLUMNS = schemas.LIVE_REQUESTS.fieldNames()
TABLES = ("events", "demand", "late", "clean", "gaps")

DEMAND_DELTA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField(ZONE, T.IntegerType()),
        T.StructField("request_count", T.LongType()),
    ]
)
LATE = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("slot", T.TimestampNTZType()),
        T.StructField("delay_s", T.LongType()),
    ]
)
CLEAN = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("number", T.LongType()),
        T.StructField("pick_lat", T.DoubleType()),
        T.StructField("pick_lng", T.DoubleType()),
        T.StructField("drop_lat", T.DoubleType()),
        T.StructField("drop_lng", T.DoubleType()),
        T.StructField("geodesic_distance", T.DoubleType()),
    ]
)
GAPS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("number", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("gap_min", T.LongType()),
        T.StructField("rapid", T.BooleanType()),
    ]
)
SCHEMAS = {
    "events": schemas.LIVE_REQUESTS,
    "demand": DEMAND_DELTA,
    "late": LATE,
    "clean": CLEAN,
    "gaps": GAPS,
}


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The live feed folder as a stream with the declared schema."""
    return (
        spark.readStream.schema(schemas.LIVE_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def first_copies(feed: DataFrame) -> DataFrame:
    """Per event, the earliest copy so far and the first and latest batch time.

    Meant for update mode: the rows of a batch are the events it touched.
    """
    others = [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]
    stamped = feed.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy("event_id").agg(
        F.min_by(F.struct(*others), F.col("received_at")).alias("_row"),
        F.min("received_at").alias("received_at"),
        F.min("_batch_time").alias("_first_batch"),
        F.max("_batch_time").alias("_last_batch"),
    )


def new_events(touched: DataFrame) -> DataFrame:
    """Events of a batch of ``first_copies`` output that were first seen in it."""
    fresh = touched.filter(F.col("_first_batch") == F.col("_last_batch"))
    return fresh.select(
        *[
            F.col(c) if c in ("event_id", "received_at") else F.col(f"_row.{c}").alias(c)
            for c in EVENT_COLUMNS
        ]
    )


def slot_of(ts: Column) -> Column:
    return calendar.floor_to_slot(ts)


def counted(events: DataFrame, centres: list[Z.Centre]) -> DataFrame:
    """Events demand counts: id parses and both pickup coordinates present.

    Adds ``slot``, the zone and ``on_time`` (received before slot + 90 min).
    """
    valid = events.filter(
        parsing.customer_id(F.col("number")).isNotNull()
        & F.col("pick_lat").isNotNull()
        & F.col("pick_lng").isNotNull()
    )
    slot = slot_of(F.col("event_ts"))
    return valid.select(
        "*",
        slot.alias("slot"),
        Z.nearest_zone(F.col("pick_lat"), F.col("pick_lng"), centres).alias(ZONE),
        (F.col("received_at") < F.timestamp_add("SECOND", F.lit(ON_TIME_SECONDS), slot)).alias("on_time"),
    )


def demand_delta(counted_events: DataFrame) -> DataFrame:
    """On-time events per (slot, zone) of one batch."""
    return (
        counted_events.filter("on_time")
        .groupBy(F.col("slot").alias("ts"), ZONE)
        .agg(F.count(F.lit(1)).alias("request_count"))
    )


def late_events(counted_events: DataFrame) -> DataFrame:
    """Late events with their slot and whole seconds past the slot's end."""
    slot_end = F.timestamp_add("SECOND", F.lit(SLOT_END_SECONDS), F.col("slot"))
    delay_us = calendar.epoch_micros(F.col("received_at")) - calendar.epoch_micros(slot_end)
    return counted_events.filter(~F.col("on_time")).select(
        "event_id",
        "event_ts",
        "received_at",
        "slot",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_s"),
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Row-by-row cleaning rules: parsed id, complete coordinates, trip length and regions."""
    parsed = events.select(
        "event_id",
        "event_ts",
        parsing.customer_id(F.col("number")).alias("number"),
        *C.COORDS,
    )
    complete = parsed.filter(~C.incomplete(("number",) + C.COORDS))
    measured = C.trip_distance(complete)
    kept = measured.filter(
        ~C.fails_short_trip() & ~C.fails_outside_region() & ~C.fails_far_outlier()
    )
    return kept.select(*CLEAN.fieldNames())


def event_gaps(clean: DataFrame) -> DataFrame:
    """Gap to each customer's previous clean event, by event time then id."""
    timed = clean.select(
        "event_id",
        "number",
        "event_ts",
        calendar.epoch_seconds(F.col("event_ts")).alias("_t"),
    )
    gapped = C.booking_gaps(timed, customer="number", order=("event_ts", "event_id"), epoch="_t")
    return gapped.select(
        "event_id",
        "number",
        "event_ts",
        F.col("booking_time_diff_min").alias("gap_min"),
        (F.col("booking_time_diff_min") < RAPID_MINUTES).alias("rapid"),
    )


def latest_rows(table: DataFrame, key: str = "event_id") -> DataFrame:
    """Each key's row from the latest batch that wrote it."""
    cols = [c for c in table.columns if c != BATCH_COLUMN]
    latest = table.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


@dataclass
class LiveFeed:
    """The live feed job's tables under one output folder."""

    spark: SparkSession
    out: str

    def table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.out}/{name}", SCHEMAS[name])

    def checkpoint(self) -> str:
        return f"{self.out}/_checkpoint"

    def events(self) -> DataFrame:
        return self.table("events").read().drop(BATCH_COLUMN)

    def demand(self) -> DataFrame:
        deltas = self.table("demand").read()
        return deltas.groupBy("ts", ZONE).agg(F.sum("request_count").cast("bigint").alias("request_count"))

    def late(self) -> DataFrame:
        return self.table("late").read().drop(BATCH_COLUMN)

    def clean(self) -> DataFrame:
        return self.table("clean").read().drop(BATCH_COLUMN)

    def gaps(self) -> DataFrame:
        return latest_rows(self.table("gaps").read())


def _write_batch(feed: LiveFeed, tables: tuple[str, ...], centres: list[Z.Centre] | None):
    def handle(touched: DataFrame, batch_id: int) -> None:
        fresh = new_events(touched).persist()
        try:
            if "events" in tables:
                feed.table("events").write(batch_id, fresh)
            if "demand" in tables or "late" in tables:
                scored = counted(fresh, centres)
                if "demand" in tables:
                    feed.table("demand").write(batch_id, demand_delta(scored))
                if "late" in tables:
                    feed.table("late").write(batch_id, late_events(scored))
            if "clean" in tables or "gaps" in tables:
                feed.table("clean").write(batch_id, clean_events(fresh))
            if "gaps" in tables:
                _write_gaps(feed, batch_id)
        finally:
            fresh.unpersist()

    return handle


def _write_gaps(feed: LiveFeed, batch_id: int) -> None:
    """Gaps of the customers this batch touched, only rows that are new or changed."""
    clean = feed.table("clean").read()
    arrived = clean.filter(F.col(BATCH_COLUMN) == batch_id).select("number").distinct()
    history = clean.filter(F.col(BATCH_COLUMN) <= batch_id).join(arrived, "number", "left_semi")
    now = event_gaps(history.drop(BATCH_COLUMN))
    before = latest_rows(feed.table("gaps").read().filter(F.col(BATCH_COLUMN) < batch_id))
    changed = now.join(
        before.select("event_id", F.col("gap_min").alias("_before")), "event_id", "left"
    ).filter(F.col("_before").isNull() | (F.col("_before") != F.col("gap_min")))
    feed.table("gaps").write(batch_id, changed.drop("_before"))


def run_live_feed(
    spark: SparkSession,
    feed_path: str,
    out: str,
    tables: tuple[str, ...] = TABLES,
    zones: DataFrame | None = None,
    files_per_batch: int = 1,
) -> LiveFeed:
    """Process every file now in the feed folder, resuming from ``out``'s checkpoint.

    Runs with an available-now trigger: the stream takes the files present at
    start in batches of ``files_per_batch`` and stops.  Started again with the
    same ``out`` it continues after the last committed batch.
    """
    unknown = set(tables) - set(TABLES)
    if unknown:
        raise ValueError(f"unknown tables: {sorted(unknown)}")
    centres = None
    if "demand" in tables or "late" in tables:
        if zones is None:
            raise ValueError("demand and late tables need the zone map")
        centres = Z.read_centres(zones)
    feed = LiveFeed(spark, out)
    query = (
        first_copies(read_feed(spark, feed_path, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", feed.checkpoint())
        .foreachBatch(_write_batch(feed, tuple(tables), centres))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return feed
