"""The demand grid: counts per zone and half-hour slot, densified, and its features.

The grid has one row per slot and zone.  Its size depends on the time span
and the zone count, never on booking volume, so the per-zone windows that
build lags have bounded partitions however many bookings arrive.  Counting
is a partial-then-final hash aggregation; the spine is generated from two
bounds and spread over tasks before zones are multiplied in, and it is
joined to the counts with a left join, so empty slots get zeros.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions import calendar
from zonecast.sources.workspace import materialize
from zonecast.schemas import GRID_COLUMNS, SUPERVISED_COLUMNS

ZONE = "pickup_cluster"
SPINE_PARTITIONS = 64


def ntz(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S")
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def demand_counts(bookings: DataFrame, ts: str = "ts", customer: str = "number", zone: str = ZONE) -> DataFrame:
    """Requests per half-hour slot and zone, only where there are any."""
    return (
        bookings.select(calendar.floor_to_slot(F.col(ts)).alias("ts"), F.col(zone), F.col(customer))
        .groupBy("ts", zone)
        .agg(F.count(customer).alias("request_count"))
    )


def with_slot_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    cal = calendar.slot_calendar(F.col(ts))
    return df.select("*", *[v.alias(k) for k, v in cal.items()])


def slot_spine(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Every half hour from ``start`` to ``end`` inclusive, from a one-row frame."""
    return bounds.select(
        F.explode(F.sequence(F.col(start), F.col(end), F.expr("INTERVAL 30 MINUTES"))).alias("ts")
    )


def dense_grid(spine: DataFrame, zone_ids: list[int], counts: DataFrame, zone: str = ZONE) -> DataFrame:
    """Every (slot, zone) of ``spine`` × ``zone_ids`` with its count, 0 if none."""
    zones = F.array(*[F.lit(int(z)) for z in zone_ids])
    cells = spine.repartition(SPINE_PARTITIONS).select("ts", F.explode(zones).alias(zone))
    grid = cells.join(counts, ["ts", zone], "left")
    return grid.select("ts", zone, F.coalesce("request_count", F.lit(0)).cast("bigint").alias("request_count"))


def day_bounds(counts: DataFrame, ts: str = "ts") -> DataFrame:
    """00:00 of the first slot's day and 23:30 of the last slot's day."""
    b = counts.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    return b.select(
        F.to_date("lo").cast("timestamp_ntz").alias("start"),
        calendar.add_slots(F.date_add(F.to_date("hi"), 1).cast("timestamp_ntz"), -1).alias("end"),
    )


def demand_grid(bookings_with_zone: DataFrame, zone_ids: list[int]) -> DataFrame:
    """The dense grid over whole days from the first to the last booking's day.

    The counts give both the range and the cells; they are computed once.
    """
    counts = materialize(demand_counts(bookings_with_zone))
    grid = dense_grid(slot_spine(day_bounds(counts)), zone_ids, counts)
    return with_slot_calendar(grid).select(*GRID_COLUMNS)


def forecast_grid(
    bookings_with_zone: DataFrame, zone_ids: list[int], origin: datetime, horizon: int = 3
) -> DataFrame:
    """Slots from the earliest observed slot to the last forecast slot.

    Future slots, from ``origin`` on, hold zero.  Observed counts at or after
    the origin are not used.
    """
    counts = demand_counts(bookings_with_zone).filter(F.col("ts") < ntz(origin))
    last = calendar.add_slots(ntz(origin), horizon - 1)
    bounds = counts.agg(F.min("ts").alias("start")).select("start", last.alias("end"))
    grid = dense_grid(slot_spine(bounds), zone_ids, counts)
    return with_slot_calendar(grid).select(*GRID_COLUMNS)


def zone_window(zone: str = ZONE, ts: str = "ts") -> Window:
    return Window.partitionBy(zone).orderBy(ts)


def lag_features(grid: DataFrame, lags=(1, 2, 3), value: str = "request_count") -> DataFrame:
    """Add ``lag_k``: the zone's count k rows earlier, null if there is none."""
    w = zone_window()
    return grid.select("*", *[F.lag(value, k).over(w).cast("double").alias(f"lag_{k}") for k in lags])


def rolling_mean(value: str = "request_count", w: int = 3) -> Column:
    """Mean of the ``w`` previous values in the zone, current excluded; null until ``w`` exist."""
    frame = zone_window().rowsBetween(-w, -1)
    return F.when(F.count(value).over(frame) == w, F.avg(value).over(frame))


def with_rolling_means(grid: DataFrame, windows=(3, 6)) -> DataFrame:
    """One row per grid row and window size, with that window's rolling mean."""
    wide = grid.select("ts", ZONE, *[rolling_mean(w=w).alias(f"_rm{w}") for w in windows])
    pairs = F.array(*[F.struct(F.lit(w).alias("w"), F.col(f"_rm{w}").alias("rolling_mean")) for w in windows])
    return wide.select("ts", ZONE, F.inline(pairs))


def first_per_slot(grid: DataFrame) -> DataFrame:
    """Keep one row per (ts, zone): the first in the zone's time order."""
    w = zone_window()
    return grid.withColumn("_dup", F.lag("ts").over(w) == F.col("ts")).filter(
        F.col("_dup").isNull() | ~F.col("_dup")
    ).drop("_dup")


def supervised_frame(grid: DataFrame, w: int = 3) -> DataFrame:
    """Model rows: calendar fields, three lags and a rolling mean of ``w``.

    Each zone's first ``max(3, w)`` rows, which lack a feature, are dropped;
    no feature reads its own or a later slot.
    """
    g = first_per_slot(grid)
    win = zone_window()
    feats = g.select(
        *[c for c in g.columns],
        *[F.lag("request_count", k).over(win).cast("double").alias(f"lag_{k}") for k in (1, 2, 3)],
        rolling_mean(w=w).alias("rolling_mean"),
    )
    ready = F.col("lag_3").isNotNull() & F.col("rolling_mean").isNotNull()
    return feats.filter(ready).select(*SUPERVISED_COLUMNS)


def split_by_day(df: DataFrame, last_train_day: int = 23, ts: str = "ts") -> DataFrame:
    """Add ``split``: 'train' up to day ``last_train_day`` of the month, else 'test'."""
    return df.withColumn(
        "split", F.when(F.dayofmonth(ts) <= last_train_day, F.lit("train")).otherwise(F.lit("test"))
    )


def union_dedup(first: DataFrame, second: DataFrame, keys=("ts", ZONE)) -> DataFrame:
    """``first`` followed by ``second``, keeping ``first``'s row for a shared key."""
    extra = second.join(first.select(*keys), list(keys), "left_anti")
    return first.unionByName(extra.select(*first.columns))


def overwrite_slot(grid: DataFrame, predictions: DataFrame, keys=("ts", ZONE), value: str = "request_count") -> DataFrame:
    """Replace ``value`` where ``predictions`` has the key; other rows unchanged, as DOUBLE."""
    p = predictions.select(*keys, F.col(value).cast("double").alias("_pred"))
    out = grid.join(p, list(keys), "left")
    return out.select(
        *[
            F.coalesce("_pred", F.col(value).cast("double")).alias(value) if c == value else F.col(c)
            for c in grid.columns
        ]
    )


def time_slice(grid: DataFrame, origin: datetime, at: datetime) -> DataFrame:
    """Rows from ``origin`` on (part 'from') and rows exactly at ``at`` (part 'at')."""
    since = grid.filter(F.col("ts") >= ntz(origin)).withColumn("part", F.lit("from"))
    exact = grid.filter(F.col("ts") == ntz(at)).withColumn("part", F.lit("at"))
    return since.unionByName(exact)


def grid_check(grid: DataFrame, slots_per_day: int = 48) -> DataFrame:
    """One row: rows, slots, zones, expected size and whether the grid is whole."""
    keys = grid.groupBy("ts", ZONE).agg(F.count(F.lit(1)).alias("n"))
    stats = keys.agg(
        F.sum("n").alias("rows"),
        F.max("n").alias("max_copies"),
        F.count_distinct("ts").alias("slots"),
        F.count_distinct(ZONE).alias("zones"),
        F.min("ts").alias("lo"),
        F.max("ts").alias("hi"),
    )
    days = F.datediff(F.to_date("hi"), F.to_date("lo")) + 1
    span_slots = F.timestamp_diff("MINUTE", F.col("lo"), F.col("hi")) / 30 + 1
    out = stats.select(
        F.col("rows").cast("bigint"),
        F.col("slots").cast("bigint"),
        F.col("zones").cast("bigint"),
        (F.lit(slots_per_day) * days * F.col("zones")).cast("bigint").alias("expected"),
        span_slots.alias("_span"),
        "max_copies",
    )
    ok = (
        (F.col("rows") == F.col("expected"))
        & (F.col("max_copies") <= 1)
        & (F.col("slots") == F.col("_span"))
        & (F.col("slots") * F.col("zones") == F.col("rows"))
    )
    return out.select("rows", "slots", "zones", "expected", ok.alias("ok"))
