"""Complete demand of past slots: late requests folded in after the live feed's job.

The live feed counts only requests that arrive on time and sets late ones aside.
Each backfill run counts those set aside since the last run, per slot and zone,
and writes the counts as one batch that bears the number of the last feed batch
it took in.  These numbers are the record of what is already counted: a run reads
only feed batches after the highest, and one that stopped halfway left no number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.operators import zones as Z
from zonecast.sources.batch_tables import BatchTable
from zonecast.streaming.live import DEMAND_DELTA, ZONE, LiveFeed


def _late_counts(feed: LiveFeed) -> BatchTable:
    return BatchTable(feed.spark, f"{feed.out}/late_demand", DEMAND_DELTA)


def fold_late_requests(feed: LiveFeed, zones: DataFrame) -> None:
    """Count the late requests that no earlier run has counted; the feed must keep its events and late tables."""
    counts = _late_counts(feed)
    counted = max(counts.complete_ids(), default=-1)
    newest = max(feed.table("late").complete_ids(), default=-1)
    if newest <= counted:
        return
    late = feed.table("late").read(after=counted, last=newest).select("event_id", F.col("slot").alias("ts"))
    # A late request and its pickup point were written by the same feed batch.
    points = feed.table("events").read(after=counted, last=newest).select("event_id", "pick_lat", "pick_lng")
    zone = Z.nearest_zone(F.col("pick_lat"), F.col("pick_lng"), Z.read_centres(zones))
    placed = points.join(late, "event_id").select("ts", zone.alias(ZONE))
    counts.write(newest, placed.groupBy("ts", ZONE).agg(F.count(F.lit(1)).alias("request_count")))


def complete_demand(feed: LiveFeed) -> DataFrame:
    """Requests per slot and zone, on time and late together, and how many of them were late."""
    on_time = feed.table("demand").read().select("ts", ZONE, "request_count", F.lit(0).alias("late_count"))
    late = _late_counts(feed).read().select("ts", ZONE, "request_count", F.col("request_count").alias("late_count"))
    return on_time.unionByName(late).groupBy("ts", ZONE).agg(
        F.sum("request_count").alias("request_count"), F.sum("late_count").alias("late_count")
    )
