"""Point-in-polygon joins and hexagonal polygon fill.

A ``boundary`` is a closed ring of (lon, lat) vertices with straight edges. Containment uses ray
casting: a point is inside if a ray going east from it crosses an odd number of edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from doorgrid.functions import hexgrid
from doorgrid.functions.geo import is_valid_point
from doorgrid.operators.joins import broadcast_if_small
from doorgrid.storage.scratch import materialize

TILE_DEGREES = 0.25


def with_containing_area(
    points: DataFrame,
    areas: DataFrame,
    area_id: str,
    output_col: str,
    tile_degrees: float = TILE_DEGREES,
) -> DataFrame:
    """Add ``output_col``, the smallest ``area_id`` whose boundary contains the point, or null.

    Areas are indexed by the map tiles they overlap, keeping only the edges at each tile's
    latitudes. Each point joins to a single tile, which avoids fan-out and re-aggregation.
    """

    def to_tile(degrees: Column) -> Column:
        return floor(degrees / tile_degrees)

    def explode_tiles(low: Column, high: Column) -> Column:
        return explode(sequence(to_tile(low), to_tile(high)))

    extent = {"west": array_min("boundary.lon"), "east": array_max("boundary.lon")}
    spatial_index = (
        _boundary_edges(areas.withColumns(extent))
        .withColumn("_tile_lat", explode_tiles(col("edge.south"), col("edge.north")))
        .groupBy(col(area_id).alias("id"), "west", "east", "_tile_lat")
        .agg(collect_list("edge").alias("edges"))
        .withColumn("_tile_lon", explode_tiles(col("west"), col("east")))
        .groupBy("_tile_lon", "_tile_lat")
        .agg(collect_list(struct("id", "edges")).alias("_areas"))
    )
    lon, lat = col("lon"), col("lat")

    def contains_point(area: Column) -> Column:
        return (
            size(
                F.filter(
                    area["edges"], lambda edge: lon < _crossing_longitude(edge, lat)
                )
            )
            % 2
            == 1
        )

    is_valid = is_valid_point()
    tile_keys = {
        "_tile_lon": when(is_valid, to_tile(lon)),
        "_tile_lat": when(is_valid, to_tile(lat)),
    }
    return (
        points.withColumns(tile_keys)
        .join(broadcast_if_small(materialize(spatial_index)), list(tile_keys), "left")
        .select(
            *points.columns,
            array_min(F.filter("_areas", contains_point)["id"]).alias(output_col)
        )
    )


def covering_cells(areas: DataFrame, area_id: str, resolution: int) -> DataFrame:
    """Return one row per area and hexagon (q, r) whose centre lies inside that area.

    Uses a scanline fill: boundary crossings are paired along each row of hexagons, and the cells
    between each pair are generated without a containment test.
    """

    def lat_to_r(lat_col: str) -> Column:
        return hexgrid.fractional_r(hexgrid.lat_to_y(lat_col), resolution)

    r = col("r")
    scanlines = sequence(floor(lat_to_r("edge.south")), ceil(lat_to_r("edge.north")))
    crossing_lon = _crossing_longitude(
        col("edge"), hexgrid.y_to_lat(hexgrid.cell_centre(lit(0), r, resolution)[1])
    )
    scanline_window = Window.partitionBy(area_id, "r").orderBy("first")
    return (
        _boundary_edges(areas.select(area_id, "boundary"))
        .withColumn("r", explode(scanlines))
        .withColumn(
            "first",
            ceil(hexgrid.fractional_q(hexgrid.lon_to_x(crossing_lon), r, resolution)),
        )
        .filter(col("first").isNotNull())
        .withColumn("enters", row_number().over(scanline_window) % 2 == 1)
        .withColumn("last", lead("first").over(scanline_window) - 1)
        .filter(col("enters") & (col("first") <= col("last")))
        .select(area_id, explode(sequence("first", "last")).alias("q"), "r")
    )


def _boundary_edges(areas: DataFrame) -> DataFrame:
    """Explode each boundary into one row per ``edge``, excluding horizontal edges."""

    def build_edge(start: Column, end: Column) -> Column:
        return struct(
            start["lon"].alias("lon"),
            start["lat"].alias("lat"),
            try_divide(end["lon"] - start["lon"], end["lat"] - start["lat"]).alias(
                "slope"
            ),
            least(start["lat"], end["lat"]).alias("south"),
            greatest(start["lat"], end["lat"]).alias("north"),
        )

    next_vertices = F.slice("boundary", 2, size("boundary"))
    edges = areas.withColumn(
        "edge", explode(zip_with("boundary", next_vertices, build_edge))
    )
    return edges.drop("boundary").filter(col("edge.slope").isNotNull())


def _crossing_longitude(edge: Column, lat: Column) -> Column:
    """Return the longitude at which ``edge`` crosses ``lat``, or null if it doesn't."""
    crosses_lat = (edge["south"] <= lat) & (lat < edge["north"])
    return when(crosses_lat, edge["lon"] + (lat - edge["lat"]) * edge["slope"])
