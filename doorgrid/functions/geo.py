"""Spherical Earth geometry. Coordinates are in degrees and distances in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from doorgrid.functions.reuse import built_once
from doorgrid.functions.text import ColumnOrName, to_column

EARTH_RADIUS_M = 6371007.2


@built_once
def is_valid_point(lon: ColumnOrName = "lon", lat: ColumnOrName = "lat") -> Column:
    """Check that a point is in range and not the (0, 0) sentinel for 'unknown'; never null."""
    lon, lat = to_column(lon), to_column(lat)
    valid = (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0))
    return lon.isNotNull() & lat.isNotNull() & valid


@built_once
def distance_m(
    lon1: ColumnOrName, lat1: ColumnOrName, lon2: ColumnOrName, lat2: ColumnOrName
) -> Column:
    """Compute great-circle distance with the haversine formula; null if a coordinate is null."""
    half_dlon = radians(to_column(lon2) - to_column(lon1)) / 2
    half_dlat = radians(to_column(lat2) - to_column(lat1)) / 2
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    haversine = F.pow(sin(half_dlat), 2) + cos_lat_product * F.pow(sin(half_dlon), 2)
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(lon: ColumnOrName = "lon", lat: ColumnOrName = "lat") -> list[Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding pole and antimeridian edge cases."""
    lon, lat = radians(lon), radians(lat)
    axis_distance = EARTH_RADIUS_M * cos(lat)
    return [
        axis_distance * cos(lon),
        axis_distance * sin(lon),
        EARTH_RADIUS_M * sin(lat),
    ]


def chord_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)
