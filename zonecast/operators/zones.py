"""Pickup zones: nearest-centre labels, spacing reports and k-means fits.

A zone map is small (tens to a few thousand centres) and does not grow with
the bookings, so its centres are read once on the driver behind a size
check and sent along with the tasks.  Labelling a booking then costs k squared
distances, taken for a batch of rows at a time, with no join and no shuffle;
the spacing report evaluates each centre against a literal list of them, so no
pair table is ever built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions.geodesy import SPACING_METRES_PER_MILE, WGS84_A
from zonecast.sources.workspace import materialize

MAX_LITERAL_ZONES = 10_000
NEAR_MILES = 2.0
MIN_SPACING_MILES = 0.5
SWEEP_KS = tuple(range(10, 100, 10))


@dataclass(frozen=True)
class Centre:
    zone: int
    lat: float
    lng: float


def read_centres(zones: DataFrame, zone: str = "pickup_cluster", lat: str = "lat", lng: str = "lng") -> list[Centre]:
    """Centres of a zone table, by zone id, after checking the table is small."""
    n = zones.count()
    if n > MAX_LITERAL_ZONES:
        raise ValueError(f"zone map has {n} centres; at most {MAX_LITERAL_ZONES} are supported")
    rows = zones.select(zone, lat, lng).orderBy(zone).collect()
    return [Centre(int(r[0]), float(r[1]), float(r[2])) for r in rows]


def nearest_zone(lat: Column, lng: Column, centres: list[Centre]) -> Column:
    """Id of the centre nearest to (lat, lng) by Euclidean distance in degrees.

    Ties go to the lower id.
    """
    if not centres:
        raise ValueError("no zone centres")
    ordered = sorted(centres, key=lambda c: c.zone)
    ids = np.array([c.zone for c in ordered], np.int32)
    lats, lngs = (np.array([getattr(c, name) for c in ordered], np.float64) for name in ("lat", "lng"))

    @F.pandas_udf("int")
    def nearest(lat: pd.Series, lng: pd.Series) -> pd.Series:
        at, zone = np.stack([lat.to_numpy(np.float64), lng.to_numpy(np.float64)]), np.empty(len(lat), np.int32)
        for i in range(0, len(lat), BLOCK):
            own = at[:, i : i + BLOCK, None]
            off = (own[0] - lats) ** 2 + (own[1] - lngs) ** 2
            # A point without coordinates is equally far from all centres.
            zone[i : i + BLOCK] = ids[np.where(np.isnan(off), np.inf, off).argmin(axis=1)]
        return pd.Series(zone)

    return nearest(lat.cast("double"), lng.cast("double"))


def assign_zones(
    df: DataFrame,
    centres: list[Centre],
    lat: str = "pick_lat",
    lng: str = "pick_lng",
    out: str = "pickup_cluster",
) -> DataFrame:
    """Add ``out``, the nearest zone of each row's pickup point."""
    return df.withColumn(out, nearest_zone(F.col(lat), F.col(lng), centres))


def centres_frame(spark, centres: list[Centre]) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("pickup_cluster", T.IntegerType(), False),
            T.StructField("lat", T.DoubleType(), False),
            T.StructField("lng", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame([(c.zone, c.lat, c.lng) for c in centres], schema)


def zone_spacing(
    zones: DataFrame,
    near_miles: float = NEAR_MILES,
    radius_m: float = WGS84_A,
    min_ok_miles: float = MIN_SPACING_MILES,
) -> DataFrame:
    """How closely centres are spaced, as one row.

    For each centre, the haversine miles to every other centre; ``near_avg``
    and ``far_avg`` are the ceilings of the mean partner counts below and at
    or beyond ``near_miles``; ``min_miles`` is the least distance.
    """
    centres = read_centres(zones)
    others = F.array(
        *[F.struct(F.lit(c.zone).alias("z"), F.lit(c.lat).alias("lat"), F.lit(c.lng).alias("lng")) for c in centres]
    )
    rad = 3.141592653589793 / 180.0

    def miles(o: Column) -> Column:
        p1, p2 = F.col("lat") * rad, o["lat"] * rad
        dp, dl = (o["lat"] - F.col("lat")) * rad, (o["lng"] - F.col("lng")) * rad
        h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
        return 2 * radius_m * F.asin(F.sqrt(F.least(F.lit(1.0), h))) / SPACING_METRES_PER_MILE

    per_zone = zones.select(
        F.col("pickup_cluster"),
        F.transform(F.filter(others, lambda o: o["z"] != F.col("pickup_cluster")), miles).alias("d"),
    )
    per_zone = per_zone.select(
        F.size(F.filter("d", lambda x: x < near_miles)).alias("near"),
        F.size(F.filter("d", lambda x: x >= near_miles)).alias("far"),
        F.array_min("d").alias("closest"),
    )
    return per_zone.agg(
        F.count(F.lit(1)).cast("int").alias("zones"),
        F.ceil(F.avg("near")).cast("bigint").alias("near_avg"),
        F.ceil(F.avg("far")).cast("bigint").alias("far_avg"),
        F.min("closest").alias("min_miles"),
    ).withColumn("min_ok", F.col("min_miles") < min_ok_miles)


# Fits of which the best gives the zones; single fits differ by several per cent in cost.
ZONE_FIT_STARTS = 8
# Cells of the summary on which fits start, at most, and the halvings of a degree tried for their width.
MOST_CELLS, HALVINGS = 65_536, range(25)
# Points compared with all centres at once.
BLOCK = 1_024
# Points between zones that one task goes on with, about, and the least lead that isn't taken for rounding.
OPEN_POINTS, NEARLY = 262_144, 1e-9


def summary_cells(points: DataFrame, lat: str, lng: str) -> DataFrame:
    """Every point, summed up in square cells: (n, lat, lng) with the number of points and their mean.

    The cells are the narrowest of which there are ``MOST_CELLS`` at most, give or take a few.
    """

    def cell(halvings: int) -> list[Column]:
        return [F.floor(F.col(c) * 2.0**halvings) for c in (lat, lng)]

    # Narrower cells are never fewer, so halving the range of widths finds the narrowest.
    finest, too_many = HALVINGS[0], HALVINGS[-1] + 1
    while too_many - finest > 1:
        middle = (finest + too_many) // 2
        size = points.agg(F.approx_count_distinct(F.xxhash64(*cell(middle)), 0.02)).first()[0]
        finest, too_many = (middle, too_many) if size <= MOST_CELLS else (finest, middle)
    cells = points.groupBy(*[c.alias(f"_cell_{i}") for i, c in enumerate(cell(finest))])
    return cells.agg(F.count(F.lit(1)).alias("n"), F.avg(lat).alias("lat"), F.avg(lng).alias("lng")).select("n", "lat", "lng")


def _nearest(at: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest centre, the first of equals, and its lead: how far all centres can move before that changes."""
    # Squared distances without the part that is the same for all centres; near zero, where rounding is least.
    middle, zone, lead = centres.mean(axis=0), np.empty(len(at), np.int64), np.full(len(at), np.inf)
    centres = centres - middle
    ways, own = -2 * centres.T, (centres**2).sum(axis=1)
    for i in range(0, len(at), BLOCK):
        # No matrix product: its threads would compete with the other tasks of the machine.
        lat, lng = (at[i : i + BLOCK] - middle).T
        off = lat[:, None] * ways[0]
        off += lng[:, None] * ways[1]
        off += own
        best = zone[i : i + BLOCK] = off.argmin(axis=1)
        if len(centres) > 1:
            row, size = np.arange(len(best)), lat**2 + lng**2
            first = off[row, best]
            off[row, best] = np.inf
            second = off.min(axis=1)
            # Half the difference of both distances, from that of their squares, which is rounded less.
            both = np.sqrt(np.maximum(first + size, 0)) + np.sqrt(np.maximum(second + size, 0))
            lead[i : i + BLOCK] = (second - first) / np.maximum(2 * both, 1e-300)
    return zone, lead


def _moved(
    at: np.ndarray, n: np.ndarray, centres: np.ndarray, steps: int, tol: float,
    settled: np.ndarray | float = 0.0, reach: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """The centres after up to ``steps`` steps of k-means, the way of each in the last step, the steps taken, and whether all rest.

    ``settled`` has, for each centre, the number and the sums of further points, which stay with
    it until a centre is more than its ``reach`` from its start; the steps end there.
    """
    start, zone, lead = centres, np.zeros(len(at), np.int64), np.zeros(len(at))
    weights = (n, *(n * c for c in at.T))
    for step in range(1, steps + 1):
        # Only points whose lead is used up can have another nearest centre.
        due = np.flatnonzero(lead <= NEARLY)
        zone[due], lead[due] = _nearest(at[due], centres)
        size, *sums = settled + np.array([np.bincount(zone, w, len(centres)) for w in weights])
        before, centres = centres, np.where(size > 0, np.array(sums) / np.maximum(size, 1), centres.T).T
        way = np.hypot(*(centres - before).T)
        lead -= (way[zone] + way.max()) / 2
        rests = bool(np.abs(centres - before).max() <= tol)
        if rests or (np.hypot(*(centres - start).T) > reach).any():
            break
    return centres, way, step, rests


def _inside(at: np.ndarray, centres: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest centre, and whether it stays the nearest while no centre goes further than its reach."""
    zone, lead = _nearest(at, centres)
    inside = lead > reach.max() + NEARLY
    rest = np.flatnonzero(~inside)
    for i in range(0, len(rest), BLOCK):
        own, row = rest[i : i + BLOCK], np.arange(len(rest[i : i + BLOCK]))
        far = np.hypot(*(at[own].T[:, :, None] - centres.T[:, None, :]))
        most = far[row, zone[own]] + reach[zone[own]]
        far -= reach
        far[row, zone[own]] = np.inf
        inside[own] = far.min(axis=1) > most + NEARLY
    return zone, inside


def _first_centres(at: np.ndarray, n: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Up to k cells, each drawn with a chance that grows with its squared distance from those before (k-means++)."""
    centres, off = [at[rng.choice(len(at), p=n / n.sum())]], np.full(len(at), np.inf)
    while len(centres) < k:
        off = np.minimum(off, ((at - centres[-1]) ** 2).sum(axis=1))
        cost = n * off
        if not cost.sum() > 0:
            break
        centres.append(at[rng.choice(len(at), p=cost / cost.sum())])
    return np.array(centres)


def _started(max_iter: int, tol: float):
    """One fit on the cells, from its own random start."""

    def fit(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        k, seed = (int(v) for v in key)
        # In a fixed order, so that a repeated task draws the same start.
        cells = cells.sort_values(["lat", "lng"])
        at, n = cells[["lat", "lng"]].to_numpy(), cells["n"].to_numpy(np.float64)
        centres, *_ = _moved(at, n, _first_centres(at, n, k, np.random.default_rng([seed, k])), max_iter, tol)
        cost = float(n @ ((at - centres[_nearest(at, centres)[0]]) ** 2).sum(axis=1))
        # Steps that the points would need are far cheaper here.
        centres, *_ = _moved(at, n, centres, max_iter, tol)
        lead = _nearest(at, centres)[1]
        # The lead that all but about OPEN_POINTS points have.
        order = np.argsort(lead)
        reach = np.append(lead[order], lead.max())[np.searchsorted(np.cumsum(n[order]), OPEN_POINTS)]
        return pd.DataFrame({"k": [k], "seed": [seed], "cost": [cost], "reach": [reach], "centres": [centres.ravel().tolist()]})

    return fit


@dataclass
class _Fit:
    """A fit under way: its centres, how far each may go between two passes over all points, and the steps left."""

    centres: np.ndarray
    reach: np.ndarray
    steps: int
    tol: float


def _means(points: DataFrame, fits: dict[int, _Fit]) -> DataFrame:
    """For each fit, the centres after one or more steps to the means of their nearest points.

    Most points lie well inside a zone and stay there while the centres move a little.  They
    enter as sums, so that one task can go on with the few that lie between zones.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {k: np.zeros((3, len(f.centres))) for k, f in fits.items()}
        for batch in batches:
            at = batch.to_numpy(np.float64)
            for k, f in fits.items():
                zone, inside = _inside(at, f.centres, f.reach)
                totals[k] += [np.bincount(zone[inside], w, len(f.centres)) for w in (None, *at[inside].T)]
                lat, lng = at[~inside].T
                yield pd.DataFrame({"k": k, "zone": -1, "at_lat": lat, "at_lng": lng, "n": 1.0, "lat": lat, "lng": lng})
        for k, (n, lat, lng) in totals.items():
            yield pd.DataFrame({"k": k, "zone": np.arange(len(n)), "at_lat": 0.0, "at_lng": 0.0, "n": n, "lat": lat, "lng": lng})

    def go_on(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        f, inside = fits[int(key[0])], rows["zone"] >= 0
        settled = rows[inside].sort_values("zone")[["n", "lat", "lng"]].to_numpy().T
        between = rows[~inside].sort_values(["at_lat", "at_lng"])
        at, n = between[["at_lat", "at_lng"]].to_numpy(), between["n"].to_numpy()
        centres, way, steps, rests = _moved(at, n, f.centres, f.steps, f.tol, settled, f.reach)
        # Centres that move fast may go further next time, at the cost of the others: as many points lie between zones.
        reach = f.reach.mean() * (1 + way / max(way.mean(), 1e-300)) / 2
        return pd.DataFrame({"k": [key[0]], "centres": [centres.ravel().tolist()], "reach": [reach.tolist()], "steps": [steps], "rests": [rests]})

    # Equal points meet in one row, so that a busy place between two zones doesn't fill a task.
    places = ["k", "zone", "at_lat", "at_lng"]
    rows = points.mapInPandas(split, "k int, zone int, at_lat double, at_lng double, n double, lat double, lng double")
    rows = rows.groupBy(*places).agg(*[F.sum(c).alias(c) for c in ("n", "lat", "lng")])
    return rows.groupBy("k").applyInPandas(go_on, "k int, centres array<double>, reach array<double>, steps int, rests boolean")


def fit_kmeans(
    points: DataFrame, ks: Iterable[int], seed: int, lat: str = "pick_lat", lng: str = "pick_lng",
    max_iter: int = 100, tol: float = 1e-7, starts: int = 1,
) -> dict[int, list[Centre]]:
    """k-means on unscaled (lat, lng) degrees for every k of ``ks``; centres numbered by (lat, lng).

    For each k, ``starts`` fits with successive seeds run side by side, one a task,
    on a summary of all points in small cells.  The one with the lowest cost goes on
    over the points themselves until its centres rest.  All k share each pass over the
    points, and a pass serves as many steps as its points between zones allow.
    A fit can return fewer than k centres; the actual count is used.
    """
    spark, points = points.sparkSession, points.select(lat, lng)
    runs = spark.createDataFrame([(k, seed + i) for k in ks for i in range(starts)], "k int, seed int")
    cells = materialize(summary_cells(points, lat, lng))
    fitted = cells.crossJoin(F.broadcast(runs)).repartition(runs.count(), "k", "seed").groupBy("k", "seed").applyInPandas(
        _started(max_iter, tol), "k int, seed int, cost double, reach double, centres array<double>"
    )
    best = fitted.groupBy("k").agg(F.min_by(F.struct("centres", "reach"), F.struct("cost", "seed")).alias("fit")).collect()
    fits = {}
    for r in best:
        centres = np.array(r["fit"]["centres"]).reshape(-1, 2)
        fits[r["k"]] = _Fit(centres, np.full(len(centres), r["fit"]["reach"]), max_iter, tol)
    moving = dict(fits)
    while moving:
        # One row per fit.
        for r in _means(points, moving).collect():
            fit = fits[r["k"]]
            fit.centres, fit.reach, fit.steps = np.array(r["centres"]).reshape(-1, 2), np.array(r["reach"]), fit.steps - r["steps"]
            if r["rests"] or not fit.steps:
                del moving[r["k"]]
    return {k: [Centre(i, *at) for i, at in enumerate(sorted(map(tuple, f.centres.tolist())))] for k, f in fits.items()}


def fit_kmeans_centres(points: DataFrame, k: int, seed: int, *args, **settings) -> list[Centre]:
    """The centres of ``fit_kmeans`` for one k."""
    return fit_kmeans(points, [k], seed, *args, **settings)[k]


def fit_zones(
    bookings: DataFrame,
    k: int = 50,
    seed: int = 5,
    lat: str = "pick_lat",
    lng: str = "pick_lng",
) -> tuple[list[Centre], DataFrame]:
    """Fit zone centres on pickup points; returns the centres and a report.

    The report has one row per centre with ``bookings``, the number of
    bookings nearest to it.
    """
    points = bookings.select(lat, lng).persist()
    try:
        centres = fit_kmeans_centres(points, k, seed, lat, lng, starts=ZONE_FIT_STARTS)
        counts = (
            assign_zones(points, centres, lat, lng)
            .groupBy("pickup_cluster")
            .agg(F.count(F.lit(1)).alias("bookings"))
        )
        # One count per centre: k rows, read back while the points are cached.
        per_zone = {r[0]: r[1] for r in counts.collect()}
        rows = [(c.zone, c.lat, c.lng, int(per_zone.get(c.zone, 0))) for c in centres]
        schema = "pickup_cluster INT, lat DOUBLE, lng DOUBLE, bookings BIGINT"
        return centres, bookings.sparkSession.createDataFrame(rows, schema)
    finally:
        points.unpersist()


def zone_sweep(bookings: DataFrame, ks=SWEEP_KS, seed: int = 0, lat: str = "pick_lat", lng: str = "pick_lng") -> DataFrame:
    """Fit zones for each k and report the spacing of each fit."""
    spark = bookings.sparkSession
    points = bookings.select(lat, lng).persist()
    try:
        fits = fit_kmeans(points, ks, seed, lat, lng, starts=ZONE_FIT_STARTS)
    finally:
        points.unpersist()
    rows = []
    for k in ks:
        rep = zone_spacing(centres_frame(spark, fits[k])).first()
        rows.append((k, rep["zones"], rep["near_avg"], rep["far_avg"], rep["min_miles"], rep["min_ok"]))
    schema = "k INT, zones INT, near_avg BIGINT, far_avg BIGINT, min_miles DOUBLE, min_ok BOOLEAN"
    return spark.createDataFrame(rows, schema)
