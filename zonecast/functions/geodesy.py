"""Distances on the WGS-84 ellipsoid and on a sphere, as Spark columns.

Spark has no ellipsoidal distance, so ``with_geodesic_metres`` evaluates
Vincenty's inverse formula (T. Vincenty, Survey Review 23(176), 1975) on
batches of rows: as column expressions it grows too large for the JVM to
compile, which makes it many times slower.  The result goes through a
one-element ``explode`` so that a later filter on the distance does not
evaluate it again.  Where the iteration has not settled after the last step
(nearly antipodal points), the same equation is solved by halving an interval
instead.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The distance runs on executors and travels by value, so workers need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6_378_137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Miles to kilometres as the cleaning rules apply it, and metres per mile.
KM_PER_MILE_RULE = 1.60934
METRES_PER_MILE = 1609.344
# Metres per mile used by the zone spacing report.
SPACING_METRES_PER_MILE = 1609.34

VINCENTY_ITERATIONS = 10
_TOLERANCE = 1e-12
# Halvings of a half turn that leave less than rounding can show.
_HALVINGS = 60
# Points exactly opposite in latitude have no single shortest way; moving one by
# this angle, under a millimetre, settles which way is taken.
_NUDGE = 1e-10


def _less(ss: np.ndarray, cs: np.ndarray, sa: np.ndarray, product: np.ndarray) -> np.ndarray:
    """What a longitude difference on the auxiliary sphere has over the one on the ellipsoid.

    ``ss``, ``cs``: sine and cosine of the angle between the points; ``sa``: sine of
    the path's azimuth at the equator; ``product``: of the sines of both latitudes.
    """
    f, c2a = WGS84_F, 1 - sa * sa
    c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
    middle = _twice_middle(cs, product, c2a)
    return (1 - c) * f * sa * (np.arctan2(ss, cs) + c * ss * (middle + c * cs * (2 * middle * middle - 1)))


def _twice_middle(cs: np.ndarray, product: np.ndarray, c2a: np.ndarray) -> np.ndarray:
    """Cosine of twice the angle from the equator to the path's middle; 0 on the equator."""
    return np.where(c2a > 0, cs - 2 * product / np.where(c2a > 0, c2a, 1), 0.0)


def _sphere(lam: np.ndarray, su1: np.ndarray, cu1: np.ndarray, su2: np.ndarray, cu2: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sine and cosine of the angle between two points, and the sine of the azimuth at the equator."""
    sin, cos = np.sin(lam), np.cos(lam)
    ss = np.sqrt((cu2 * sin) ** 2 + (cu1 * su2 - su1 * cu2 * cos) ** 2)
    return ss, su1 * su2 + cu1 * cu2 * cos, np.where(ss > 0, cu1 * cu2 * sin / np.where(ss > 0, ss, 1), 0.0)


def _longitude_from_half_turn(lng: np.ndarray, su1: np.ndarray, cu1: np.ndarray, su2: np.ndarray, cu2: np.ndarray) -> np.ndarray:
    """Longitude difference on the auxiliary sphere for a difference of ``lng`` on the ellipsoid.

    The one falls steadily as the other does, so halving always finds it.  The
    search runs over what is missing to a half turn, which stays exact near zero.
    """
    low, high = np.zeros(len(lng)), np.full(len(lng), math.pi)
    for _ in range(_HALVINGS):
        gap = (low + high) / 2
        along = cu1 * su2 + su1 * cu2 - 2 * su1 * cu2 * np.sin(gap / 2) ** 2
        ss = np.sqrt((cu2 * np.sin(gap)) ** 2 + along**2)
        cs = su1 * su2 - cu1 * cu2 * np.cos(gap)
        sa = np.where(ss > 0, cu1 * cu2 * np.sin(gap) / np.where(ss > 0, ss, 1), 0.0)
        over = math.pi - gap - _less(ss, cs, sa, su1 * su2) > np.abs(lng)
        low, high = np.where(over, gap, low), np.where(over, high, gap)
    return math.pi - high


def geodesic_metres(lat1: np.ndarray, lng1: np.ndarray, lat2: np.ndarray, lng2: np.ndarray, iterations: int = VINCENTY_ITERATIONS) -> np.ndarray:
    """WGS-84 distance in metres between points in degrees; NaN without valid coordinates."""
    valid = (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90) & np.isfinite(lng1) & np.isfinite(lng2)
    lat1, lng1, lat2, lng2 = (np.where(valid, c, 0.0) for c in (lat1, lng1, lat2, lng2))
    rad = math.pi / 180.0
    d_lng = (lng2 - lng1) * rad
    d_lng = np.arctan2(np.sin(d_lng), np.cos(d_lng))
    u1, u2 = (np.arctan((1 - WGS84_F) * np.tan(lat * rad)) for lat in (lat1, lat2))
    u2 = np.where((np.abs(d_lng) > 3) & (np.abs(u1 + u2) < _NUDGE), _NUDGE - u1, u2)
    ends = np.stack([np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)])
    lam, left = d_lng.copy(), np.arange(len(d_lng))
    for _ in range(iterations):
        own = ends[:, left]
        new = d_lng[left] + _less(*_sphere(lam[left], *own), own[0] * own[2])
        moving = ~(np.abs(new - lam[left]) < _TOLERANCE)
        lam[left] = new
        left = left[moving]
    if len(left):
        lam[left] = _longitude_from_half_turn(d_lng[left], *ends[:, left])
    ss, cs, sa = _sphere(lam, *ends)
    c2a = 1 - sa * sa
    middle = _twice_middle(cs, ends[0] * ends[2], c2a)
    u = c2a * ((WGS84_A**2 - WGS84_B**2) / WGS84_B**2)
    a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    bend = b / 4 * (cs * (-1 + 2 * middle**2) - b / 6 * middle * (-3 + 4 * ss**2) * (-3 + 4 * middle**2))
    metres = np.where(ss == 0, 0.0, WGS84_B * a * (np.arctan2(ss, cs) - b * ss * (middle + bend)))
    return np.where(valid, metres, np.nan)


def with_geodesic_metres(df: DataFrame, out: str, lat1: str, lng1: str, lat2: str, lng2: str) -> DataFrame:
    """Add ``out``: WGS-84 distance in metres between two points in degrees."""

    @F.pandas_udf("double")
    def metres(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series(geodesic_metres(*(v.to_numpy(np.float64) for v in (a, b, c, d))))

    value = metres(*[F.col(c).cast("double") for c in (lat1, lng1, lat2, lng2)])
    # One-element explode: a later filter on the distance stays above it.
    return df.select("*", F.explode(F.array(value)).alias("_m")).select(*df.columns, F.nanvl("_m", F.lit(None)).alias(out))


def with_trip_km(
    df: DataFrame,
    out: str = "geodesic_distance",
    lat1: str = "pick_lat",
    lng1: str = "pick_lng",
    lat2: str = "drop_lat",
    lng2: str = "drop_lng",
) -> DataFrame:
    """Add the trip distance in km as the cleaning rules use it.

    The ellipsoidal distance is taken in miles and turned into kilometres
    with 1.60934 km per mile, then rounded half-even to two decimals.
    """
    d = with_geodesic_metres(df, "_trip_m", lat1, lng1, lat2, lng2)
    km = F.bround(F.col("_trip_m") / METRES_PER_MILE * KM_PER_MILE_RULE, 2)
    return d.select(*[F.col(c) for c in df.columns], km.alias(out))


def haversine_metres(
    lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float = WGS84_A
) -> Column:
    """Great-circle distance in metres on a sphere of ``radius`` metres."""
    rad = math.pi / 180.0
    p1, p2 = lat1 * rad, lat2 * rad
    dp, dl = (lat2 - lat1) * rad, (lng2 - lng1) * rad
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
