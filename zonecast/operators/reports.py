"""Reports over bookings and the demand grid, each returned as a DataFrame.

Every report is a grouped aggregation (partial, then final) or a window over
the grid's zones; nothing is collected to the driver except where noted.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.regions import AUDIT_BOXES, Box
from zonecast.operators.cleaning import STAGES
from zonecast.sources.workspace import materialize

# The grouped pandas step below travels to executors by value, so workers
# need numpy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZONE = "pickup_cluster"
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
# Hash values a distinct-count sketch keeps, as a power of two; up to that many customers are counted exactly.
DISTINCT_LOG_ENTRIES = 14


def cleaning_funnel(labelled: DataFrame) -> DataFrame:
    """Rows removed and left after each rule, from a frame labelled by ``label_rejects``.

    One aggregation counts every reason at once; the running remainders are
    column arithmetic on that single row.
    """
    removed = {stage: F.count_if(F.col("reason") == stage) for _, stage in STAGES if stage != "raw"}
    wide = labelled.agg(
        F.count(F.lit(1)).alias("raw"), *[v.alias(k) for k, v in removed.items()]
    )
    rows, left = [], F.col("raw")
    for step, stage in STAGES:
        gone = F.lit(0).cast("bigint") if stage == "raw" else F.col(stage).cast("bigint")
        left = left - gone
        rows.append(
            F.struct(
                F.lit(step).alias("step"), F.lit(stage).alias("stage"),
                gone.alias("removed"), left.cast("bigint").alias("remaining"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def null_profile(stages: dict[str, DataFrame], cols=("ts", "number", "pick_lat", "pick_lng", "drop_lat", "drop_lng")) -> DataFrame:
    """Rows and missing values (null, or NaN in a double) per column and stage."""
    out = None
    for stage, df in stages.items():
        types = dict(df.dtypes)

        def missing(c: str):
            m = F.col(c).isNull()
            if types[c] in ("double", "float"):
                m = m | F.isnan(c)
            return F.count_if(m)

        agg = df.agg(F.count(F.lit(1)).alias("rows"), *[missing(c).alias(c) for c in cols])
        cells = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing")) for c in cols],
            F.struct(F.lit("*").alias("column_name"), sum((F.col(c) for c in cols), F.lit(0)).cast("bigint").alias("missing")),
        )
        part = agg.select(F.lit(stage).alias("stage"), F.col("rows").cast("bigint"), F.inline(cells)).select(
            "stage", "column_name", "rows", "missing"
        )
        out = part if out is None else out.unionByName(part)
    return out


def gap_histogram(gaps: DataFrame) -> DataFrame:
    """Bookings per gap value, in minutes ('min') and hours ('hr')."""
    pairs = F.array(
        F.struct(F.lit("min").alias("unit"), F.col("booking_time_diff_min").alias("value")),
        F.struct(F.lit("hr").alias("unit"), F.col("booking_time_diff_hr").alias("value")),
    )
    return (
        gaps.select(F.inline(pairs))
        .groupBy("unit", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def short_trip_histogram(trips: DataFrame, max_km: float = 0.5) -> DataFrame:
    return (
        trips.filter(F.col("geodesic_distance") <= max_km)
        .groupBy("geodesic_distance")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def region_audit(trips: DataFrame, boxes: tuple[Box, ...] = AUDIT_BOXES) -> DataFrame:
    """Per box: trips and customers with the pickup, the drop or either end outside."""
    counts, totals = [], []
    for b in boxes:
        p = b.outside(F.col("pick_lat"), F.col("pick_lng"))
        d = b.outside(F.col("drop_lat"), F.col("drop_lng"))
        for end, outside in (("p", p), ("d", d), ("e", p | d)):
            name = f"{b.name}_{end}"
            counts.append(F.count_if(outside).alias(name))
            totals.append(F.coalesce(F.sum(name), F.lit(0)).alias(name))
            totals.append(F.count_if((F.col(name) > 0) & F.col("number").isNotNull()).alias(f"{name}c"))
    # Trips are counted per customer first, so customers need no distinct counts.
    wide = trips.groupBy("number").agg(*counts).agg(*totals)
    rows = F.array(
        *[
            F.struct(
                F.lit(b.name).alias("box"),
                F.col(f"{b.name}_p").cast("bigint").alias("pickup_outside"),
                F.col(f"{b.name}_d").cast("bigint").alias("drop_outside"),
                F.col(f"{b.name}_e").cast("bigint").alias("either_outside"),
                F.col(f"{b.name}_pc").cast("bigint").alias("pickup_customers"),
                F.col(f"{b.name}_dc").cast("bigint").alias("drop_customers"),
            )
            for b in boxes
        ]
    )
    return wide.select(F.inline(rows))


def busiest_customers(clean: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` customers by clean bookings, with their share of all bookings."""
    per = materialize(
        clean.groupBy("number").agg(
            F.count(F.lit(1)).alias("bookings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
    )
    total = per.agg(F.sum("bookings")).scalar()
    best = per.orderBy(F.desc("bookings"), F.asc("number")).limit(top)
    # The top-k rows are few, so ranking them needs no partitioning.
    w = Window.orderBy(F.desc("bookings"), F.asc("number"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "number",
        F.col("bookings").cast("bigint"),
        (F.col("bookings") / total).alias("share"),
        "first_ts",
        "last_ts",
    )


def zone_load_summary(clean_with_zone: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone: bookings, distinct customers, mean trip km and share of all bookings."""
    per = materialize(
        clean_with_zone.groupBy(ZONE).agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_distinct("number").alias("customers"),
            F.avg("geodesic_distance").alias("mean_km"),
        )
    )
    total = per.agg(F.sum("bookings")).scalar()
    out = zones.select(ZONE).join(per, ZONE, "left")
    return out.select(
        ZONE,
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        "mean_km",
        (F.coalesce("bookings", F.lit(0)) / total).alias("share"),
    )


def daily_zone_demand(clean_with_zone: DataFrame) -> DataFrame:
    return clean_with_zone.groupBy(F.to_date("ts").alias("day"), ZONE).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("number").alias("customers")
    )


def approx_distinct_customers(clean_with_zone: DataFrame, log_entries: int = DISTINCT_LOG_ENTRIES) -> DataFrame:
    """Requests per day and zone, and a theta-sketch estimate of distinct customers, exact for small groups."""
    agg = clean_with_zone.groupBy(F.to_date("ts").alias("day"), ZONE).agg(
        F.count(F.lit(1)).alias("requests"), F.theta_sketch_estimate(F.theta_sketch_agg("number", log_entries)).alias("_est")
    )
    return agg.select("day", ZONE, "requests", F.least("_est", "requests").cast("bigint").alias("customers"))


def _quantile_rows(df: DataFrame, value: str, probs=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    agg = df.groupBy(ZONE).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("v"))
    return agg.select(ZONE, "n", F.inline(pairs))


def approx_trip_distance_quantiles(clean_with_zone: DataFrame) -> DataFrame:
    q = _quantile_rows(clean_with_zone.filter(F.col("geodesic_distance").isNotNull()), "geodesic_distance")
    return q.select(ZONE, "p", F.col("n").cast("bigint"), F.col("v").alias("distance_km"))


def approx_demand_quantiles(grid: DataFrame) -> DataFrame:
    q = _quantile_rows(grid, "request_count")
    return q.select(ZONE, "p", F.col("v").cast("bigint").alias("value"))


def demand_profile(grid: DataFrame) -> DataFrame:
    return grid.groupBy(ZONE, "dayofweek", "hour", "mins").agg(
        F.count(F.lit(1)).alias("slots"), F.avg("request_count").alias("mean_requests")
    )


def peak_slots_per_zone(grid: DataFrame, top: int = 3) -> DataFrame:
    """Each zone's ``top`` busiest slots, ties by earlier slot.

    The window sorts one zone's slots at a time; a zone's row count is its
    slot count, bounded by the time span.
    """
    w = Window.partitionBy(ZONE).orderBy(F.desc("request_count"), F.asc("ts"))
    ranked = grid.select(ZONE, "ts", "request_count", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= top).select(ZONE, F.col("rank").cast("int"), "ts", "request_count")


def acf(grid: DataFrame, max_lag: int = 10, value: str = "request_count") -> DataFrame:
    """Autocorrelation per zone at lags 0..max_lag, divide-by-n estimator, with Bartlett bands."""
    w_all = Window.partitionBy(ZONE)
    w = Window.partitionBy(ZONE).orderBy("ts")
    centred = grid.select(
        ZONE, "ts", (F.col(value) - F.avg(value).over(w_all)).alias("d")
    )
    prods = centred.select(
        ZONE,
        "d",
        *[(F.col("d") * F.lag("d", k).over(w)).alias(f"p{k}") for k in range(1, max_lag + 1)],
    )
    sums = prods.groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("d") * F.col("d")).alias("s0"),
        *[F.sum(f"p{k}").alias(f"s{k}") for k in range(1, max_lag + 1)],
    )
    # acf(k) and its band as columns, then one row per lag.
    r = {0: F.when(F.col("s0") > 0, F.lit(1.0))}
    for k in range(1, max_lag + 1):
        r[k] = F.when(F.col("s0") > 0, F.col(f"s{k}") / F.col("s0"))
    bands = {0: F.lit(0.0)}
    acc = F.lit(0.0)
    for k in range(1, max_lag + 1):
        bands[k] = F.lit(1.96) * F.sqrt((1 + 2 * acc) / F.col("n"))
        acc = acc + r[k] * r[k]
    wide = sums.select(
        ZONE, "n", *[r[k].alias(f"r{k}") for k in r], *[bands[k].alias(f"b{k}") for k in bands]
    )
    rows = F.array(
        *[
            F.struct(F.lit(k).alias("lag"), F.col(f"r{k}").alias("acf"), F.col(f"b{k}").alias("band"), F.col("n").alias("n"))
            for k in range(max_lag + 1)
        ]
    )
    return wide.select(ZONE, F.inline(rows))


def _durbin_levinson(pdf: pd.DataFrame) -> pd.DataFrame:
    """Partial autocorrelations of one zone from its autocorrelations."""
    pdf = pdf.sort_values("lag")
    r = pdf["acf"].to_numpy(dtype=float)
    n = float(pdf["n"].iloc[0])
    m = len(r) - 1
    out = np.full(m + 1, np.nan)
    if not np.isnan(r).any():
        out[0] = 1.0
        phi = np.zeros(m + 1)
        for k in range(1, m + 1):
            prev = phi[1:k].copy()
            den = 1.0 - np.dot(prev, r[1:k])
            num = r[k] - np.dot(prev, r[k - 1:0:-1])
            pk = num / den if den != 0 else np.nan
            phi[1:k] = prev - pk * prev[::-1]
            phi[k] = pk
            out[k] = pk
    band = np.where(np.arange(m + 1) == 0, 0.0, 1.96 / np.sqrt(n))
    return pd.DataFrame(
        {
            ZONE: pdf[ZONE].iloc[0],
            "lag": np.arange(m + 1, dtype=np.int32),
            "pacf": out,
            "band": band,
        }
    )


def pacf(acf_rows: DataFrame) -> DataFrame:
    """Partial autocorrelation per zone by the Durbin-Levinson recursion.

    Each zone's group is its max_lag + 1 autocorrelations, so the pandas
    step sees a handful of values per task.
    """
    return acf_rows.groupBy(ZONE).applyInPandas(
        _durbin_levinson, schema=f"{ZONE} INT, lag INT, pacf DOUBLE, band DOUBLE"
    )
