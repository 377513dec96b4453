"""Latitude and longitude boxes used by the cleaning rules and the audit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """An open latitude/longitude box; a point on an edge is outside."""

    name: str
    lat_min: float
    lat_max: float
    lng_min: float
    lng_max: float

    def inside(self, lat: Column, lng: Column) -> Column:
        return (
            (lat > self.lat_min) & (lat < self.lat_max)
            & (lng > self.lng_min) & (lng < self.lng_max)
        )

    def outside(self, lat: Column, lng: Column) -> Column:
        return ~self.inside(lat, lng)


# Bounding boxes of the operating country (India), state (Karnataka) and
# city (Bangalore), in degrees: latitude from, to; longitude from, to.
COUNTRY = Box("country", 6.2325274, 35.6745457, 68.1113787, 97.395561)
STATE = Box("state", 11.5945587, 18.4767308, 74.0543908, 78.588083)
CITY = Box("city", 12.8340125, 13.1436649, 77.4601025, 77.7840515)

AUDIT_BOXES = (COUNTRY, STATE, CITY)


def either_end_outside(box: Box, prefix_a: str = "pick", prefix_b: str = "drop") -> Column:
    return box.outside(F.col(f"{prefix_a}_lat"), F.col(f"{prefix_a}_lng")) | box.outside(
        F.col(f"{prefix_b}_lat"), F.col(f"{prefix_b}_lng")
    )
