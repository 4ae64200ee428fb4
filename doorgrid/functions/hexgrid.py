"""An equal-area grid of hexagons, laid over a cylindrical equal-area projection.

A cell has axial coordinates (q, r) and an id such as '9:-12:-40'. Cells are as large as the mean
H3 cell of the same resolution, but they are not H3 cells; ``operators.h3`` gives those.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    concat,
    cos,
    degrees,
    expr,
    floor,
    lit,
    radians,
    signum,
    sin,
    when,
)

from doorgrid.functions.geo import EARTH_RADIUS_M, is_valid_point
from doorgrid.functions.reuse import built_once
from doorgrid.functions.text import ColumnOrName, to_column

# Cell area in square metres by resolution, finest first.
CELL_AREA_M2 = {9: 105332.513, 8: 737327.598, 7: 5161293.360}
RESOLUTIONS = tuple(CELL_AREA_M2)

# The projection is true to scale at 15 degrees of latitude.
_SCALE = math.cos(math.pi / 12)
_SQRT3 = math.sqrt(3)


def side_length_m(resolution: int) -> float:
    return math.sqrt(2 * CELL_AREA_M2[resolution] / (3 * _SQRT3))


def lon_to_x(lon: ColumnOrName) -> Column:
    return radians(lon) * (EARTH_RADIUS_M * _SCALE)


def lat_to_y(lat: ColumnOrName) -> Column:
    return sin(radians(lat)) * (EARTH_RADIUS_M / _SCALE)


def x_to_lon(x: ColumnOrName) -> Column:
    return degrees(to_column(x) / (EARTH_RADIUS_M * _SCALE))


def y_to_lat(y: ColumnOrName) -> Column:
    """The latitude at height ``y``; a position beyond a pole gets that of the pole."""
    sine = to_column(y) * (_SCALE / EARTH_RADIUS_M)
    return degrees(asin(when(F.abs(sine) > 1, signum(sine)).otherwise(sine)))


def fractional_r(y: Column, resolution: int) -> Column:
    """The fractional coordinate r at height ``y``."""
    return y / (1.5 * side_length_m(resolution))


def fractional_q(x: Column, r: Column, resolution: int) -> Column:
    """The fractional coordinate q at ``x`` along row ``r``."""
    return x / (_SQRT3 * side_length_m(resolution)) - r / 2


def cell_centre(q: Column, r: Column, resolution: int) -> tuple[Column, Column]:
    side = side_length_m(resolution)
    return (q + r / 2) * (_SQRT3 * side), r * (1.5 * side)


def round_to_axial(across: Column, up: Column) -> tuple[Column, Column]:
    """The axial coordinates of the hexagon at a position, in cell widths and in side lengths.

    Three families of parallel lines cut every hexagon into six triangles. The strips that the
    position lies in name its triangle, and with it the hexagon.
    """
    first = floor(2 * across)
    second = floor(across + up)
    third = floor(across - up)
    return floor((first + third + 2) / 3), floor((second - third + 1) / 3)


def point_to_axial(
    resolution: int, lon: ColumnOrName = "lon", lat: ColumnOrName = "lat"
) -> list[Column]:
    """The columns ``q`` and ``r`` of the cell that holds a valid point."""
    side = side_length_m(resolution)
    q, r = round_to_axial(lon_to_x(lon) / (_SQRT3 * side), lat_to_y(lat) / side)
    return [q.alias("q"), r.alias("r")]


def cell_id(
    resolution: int | Column, q: ColumnOrName = "q", r: ColumnOrName = "r"
) -> Column:
    return concat(lit(resolution).cast("string"), lit(":"), q, lit(":"), r)


@built_once
def cell_of(
    resolution: int, lon: ColumnOrName = "lon", lat: ColumnOrName = "lat"
) -> Column:
    """The id of the cell that holds a point; null for an invalid point."""
    valid_lon = when(is_valid_point(lon, lat), to_column(lon))
    return cell_id(resolution, *point_to_axial(resolution, valid_lon, lat))


def cell_columns(
    lon: ColumnOrName = "lon", lat: ColumnOrName = "lat"
) -> dict[str, Column]:
    """``cell_res9``, ``cell_res8`` and ``cell_res7``, each found from the point itself."""
    return {
        f"cell_res{resolution}": cell_of(resolution, lon, lat)
        for resolution in RESOLUTIONS
    }


def cell_corner(
    q: Column, r: Column, number: Column, resolution: int
) -> tuple[Column, Column]:
    """Longitude and latitude of a corner, numbered 0 to 5 counter-clockwise from the north-east."""
    x, y = cell_centre(q, r, resolution)
    angle = radians(number * 60 + 30)
    side = side_length_m(resolution)
    return x_to_lon(x + side * cos(angle)), y_to_lat(y + side * sin(angle))


def offsets_within(steps: int) -> list[tuple[int, int]]:
    """The moves (dq, dr) to all cells at most ``steps`` away, staying put included."""
    span = range(-steps, steps + 1)
    return [(dq, dr) for dq in span for dr in span if abs(dq + dr) <= steps]


def explode_offsets(offsets: list[tuple[int, int]]) -> Column:
    """A generator of one row with the columns ``dq`` and ``dr`` for each offset."""
    values = ", ".join(str(step) for offset in offsets for step in offset)
    return expr(f"stack({len(offsets)}, {values})").alias("dq", "dr")
