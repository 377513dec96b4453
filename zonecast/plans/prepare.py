"""Zone and demand-grid jobs: clean bookings to a dense grid per zone and slot.

``demand_grid_fixed_zones`` is the grid most later jobs read: clean bookings
labelled with the given zone map and counted per half hour over whole days.
"""

from __future__ import annotations

import logging

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import grid as G
from zonecast.operators import reports as R
from zonecast.operators import zones as Z
from zonecast.plans import clean as clean_plan
from zonecast.schemas import GRID, GRID_COLUMNS
from zonecast.sources import tables, workspace

LOG = logging.getLogger(__name__)

FORECAST_ORIGIN = datetime(2025, 4, 2, 0, 0, 0)
HORIZON = 3
FINAL_K = 50
FINAL_SEED = 5
SLICE_FROM = datetime(2025, 3, 25, 0, 0, 0)
SLICE_AT = datetime(2025, 3, 31, 23, 30, 0)


def zone_map(spark: SparkSession, data_dir: str) -> list[Z.Centre]:
    return Z.read_centres(tables.pickup_zones(spark, data_dir))


def clean_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    centres = zone_map(spark, data_dir)
    return Z.assign_zones(clean_plan.clean_frame(spark, data_dir), centres)


def demand_grid_fixed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense grid of clean bookings over the given zone map, lazily."""
    centres = zone_map(spark, data_dir)
    labelled = Z.assign_zones(clean_plan.clean_frame(spark, data_dir), centres)
    return G.demand_grid(labelled, [c.zone for c in centres])


def write_grid(grid: DataFrame, path: str) -> DataFrame:
    """Write the grid partitioned by month, replacing earlier output, and read it back.

    Month partitions let later jobs prune to the days they need.
    """
    grid.withColumn("_month", F.date_format("ts", "yyyy-MM")).write.mode("overwrite").partitionBy(
        "_month"
    ).parquet(path)
    return grid.sparkSession.read.parquet(path).select(*GRID_COLUMNS)


def check_grid(grid: DataFrame) -> None:
    row = G.grid_check(grid).first()
    if not row["ok"]:
        raise AssertionError(f"demand grid is not whole: {row.asDict()}")


def prepare_demand_fixed_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid with the given zone map, write it, check it and return it."""
    path = workspace.run_folder(spark, "grid")
    grid = write_grid(demand_grid_fixed_zones(spark, data_dir), path)
    check_grid(grid)
    return grid


def save_centres(spark: SparkSession, centres: list[Z.Centre], path: str, k: int, seed: int) -> None:
    """Save a fitted zone map as a small Parquet table with its fit settings."""
    meta = json.dumps({"k": k, "seed": seed})
    Z.centres_frame(spark, centres).withColumn("fit", F.lit(meta)).coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)


def load_centres(spark: SparkSession, path: str) -> list[Z.Centre]:
    return Z.read_centres(spark.read.parquet(path))


def prepare_demand(spark: SparkSession, data_dir: str, k: int = FINAL_K, seed: int = FINAL_SEED) -> DataFrame:
    """Fit zones on clean bookings, write the dense grid and return it.

    Steps: the clean table is written once and read back; the sweep over
    k = 10..90 is reported; the final k-means fit is saved; the grid is
    built, written and checked.
    """
    out = workspace.run_folder(spark, "prepare")
    clean = clean_plan.write_table(clean_plan.clean_frame(spark, data_dir), f"{out}/clean")
    sweep = Z.zone_sweep(clean)
    for r in sweep.collect():
        LOG.info(f"zones k={r['k']}: {r['zones']} fitted, near {r['near_avg']}, far {r['far_avg']}, min {r['min_miles']:.3f} mi")
    centres, _ = Z.fit_zones(clean, k=k, seed=seed)
    save_centres(spark, centres, f"{out}/zones", k, seed)
    labelled = Z.assign_zones(clean, centres)
    grid = write_grid(G.demand_grid(labelled, [c.zone for c in centres]), f"{out}/grid")
    check_grid(grid)
    return spark.read.schema(GRID).parquet(f"{out}/grid").select(*GRID_COLUMNS)


def fit_zones(spark: SparkSession, data_dir: str, k: int = FINAL_K, seed: int = FINAL_SEED) -> DataFrame:
    out = workspace.run_folder(spark, "zones")
    clean = clean_plan.write_table(clean_plan.clean_frame(spark, data_dir), f"{out}/clean")
    _, report = Z.fit_zones(clean, k=k, seed=seed)
    return report


def zone_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.run_folder(spark, "sweep")
    clean = clean_plan.write_table(clean_plan.clean_frame(spark, data_dir), f"{out}/clean")
    return Z.zone_sweep(clean)


def zone_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_spacing(tables.pickup_zones(spark, data_dir))


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    recent = tables.recent_bookings(spark, data_dir)
    return Z.assign_zones(recent, zone_map(spark, data_dir)).select(
        "ts", "number", "pick_lat", "pick_lng", "pickup_cluster"
    )


def recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    recent = tables.recent_bookings(spark, data_dir)
    return G.demand_counts(Z.assign_zones(recent, zone_map(spark, data_dir)))


def demand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent_counts(spark, data_dir)


def densify_demand(spark: SparkSession, data_dir: str, origin: datetime = FORECAST_ORIGIN, horizon: int = HORIZON) -> DataFrame:
    centres = zone_map(spark, data_dir)
    recent = Z.assign_zones(tables.recent_bookings(spark, data_dir), centres)
    return G.forecast_grid(recent, [c.zone for c in centres], origin, horizon)


def grid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.grid_check(demand_grid_fixed_zones(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = demand_grid_fixed_zones(spark, data_dir)
    return G.lag_features(g.select("ts", "pickup_cluster", "request_count"))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.with_rolling_means(demand_grid_fixed_zones(spark, data_dir), (3, 6))


def supervised_frame(spark: SparkSession, data_dir: str, w: int = 3) -> DataFrame:
    return G.supervised_frame(demand_grid_fixed_zones(spark, data_dir), w)


def split_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.split_by_day(supervised_frame(spark, data_dir)).select("ts", "pickup_cluster", "split")


def time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.time_slice(demand_grid_fixed_zones(spark, data_dir), SLICE_FROM, SLICE_AT)


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.demand_profile(demand_grid_fixed_zones(spark, data_dir))


def peak_slots_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.peak_slots_per_zone(demand_grid_fixed_zones(spark, data_dir))


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_demand_quantiles(demand_grid_fixed_zones(spark, data_dir))


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_trip_distance_quantiles(clean_with_zones(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_customers(clean_with_zones(spark, data_dir))


def daily_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_zone_demand(clean_with_zones(spark, data_dir))


def zone_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.zone_load_summary(clean_with_zones(spark, data_dir), tables.pickup_zones(spark, data_dir))


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.acf(demand_grid_fixed_zones(spark, data_dir)).drop("n")


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.pacf(R.acf(demand_grid_fixed_zones(spark, data_dir)))
