"""Hex grid aggregations and helpers for publishing and mapping them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    sequence,
    stack,
    struct,
    to_json,
    transform,
    when,
)

from doorgrid.functions import hexgrid
from doorgrid.functions.geo import is_valid_point
from doorgrid.functions.hexgrid import RESOLUTIONS
from doorgrid.operators.gazetteer import CEP_OR_FINER
from doorgrid.registers import DWELLING_USES


def aggregate_by_cell(
    census: DataFrame, resolution: int, *aggregates: Column
) -> DataFrame:
    """Aggregate rows with a valid point by their cell's axial coordinates ``q`` and ``r``."""
    return (
        census.filter(is_valid_point())
        .groupBy(*hexgrid.point_to_axial(resolution))
        .agg(*aggregates)
    )


def dwelling_count() -> Column:
    return count_if(col("code_especie").isin(*DWELLING_USES)).alias("n_dwellings")


def count_opportunities(
    geocoded: DataFrame, count_cols: Mapping[str, str]
) -> DataFrame:
    """Count distinct ids per cell and resolution, for rows matched at postal code level or finer.

    ``geocoded`` has ``register``, ``id`` and a location; ``count_cols`` maps each register to its
    output column. Deduplicating by id and point first spreads the rows of a skewed address across
    all tasks.
    """
    stack_args = [
        expr for res in RESOLUTIONS for expr in (lit(res), *hexgrid.point_to_axial(res))
    ]
    cell = stack(lit(len(RESOLUTIONS)), *stack_args).alias("resolution", "q", "r")
    totals = [
        count(when(col("register") == register, col("id"))).alias(name)
        for register, name in count_cols.items()
    ]
    return (
        geocoded.filter(col("nivel").isin(*CEP_OR_FINER) & is_valid_point())
        .select("register", "id", "lon", "lat")
        .distinct()
        .select("register", "id", cell)
        .distinct()
        .groupBy("resolution", "q", "r")
        .agg(*totals)
        .select(
            "resolution",
            hexgrid.cell_id(col("resolution")).alias("cell"),
            *count_cols.values()
        )
    )


def compute_k_anonymous_counts(geocoded: DataFrame, min_families: int = 5) -> DataFrame:
    """Count families per year in the finest cells that contain at least ``min_families``.

    Families in cells below the threshold roll up to the next coarser resolution, and are
    suppressed if none qualifies. The windows run over pre-aggregated cell overlaps, so each
    partition has few rows.
    """
    cell_cols = hexgrid.cell_columns("point.lon", "point.lat")
    overlaps = (
        geocoded.filter(col("nivel").isNotNull())
        .groupBy("ano", "id_familia")
        .agg(F.min(struct("lon", "lat")).alias("point"))
        .withColumns(cell_cols)
        .groupBy("ano", *cell_cols)
        .count()
        .withColumn("released", lit(None).cast("struct<cell: string, resolution: int>"))
    )
    for resolution, cell_col in zip(RESOLUTIONS, cell_cols):
        unreleased_count = when(col("released").isNull(), col("count"))
        meets_threshold = (
            F.sum(unreleased_count).over(Window.partitionBy("ano", cell_col))
            >= min_families
        )
        current_cell = struct(
            col(cell_col).alias("cell"), lit(resolution).alias("resolution")
        )
        overlaps = overlaps.withColumn(
            "released", coalesce("released", when(meets_threshold, current_cell))
        )
    return (
        overlaps.filter(col("released").isNotNull())
        .groupBy("ano", "released.cell", "released.resolution")
        .agg(F.sum("count").alias("n_families"))
    )


def compute_inhabited_share(
    municipalities: DataFrame,
    covering_cells: DataFrame,
    census: DataFrame,
    resolution: int,
) -> DataFrame:
    """Count the covering cells, inhabited cells and dwellings of each municipality."""
    totals = (
        covering_cells.join(
            aggregate_by_cell(census, resolution, dwelling_count()), ["q", "r"], "left"
        )
        .groupBy("code_muni")
        .agg(
            count("*").alias("n_cells"),
            count_if(col("n_dwellings") > 0).alias("n_inhabited"),
            F.sum("n_dwellings").alias("n_dwellings"),
        )
    )
    return (
        municipalities.select("code_muni").join(totals, "code_muni", "left").fillna(0)
    )


def with_outline(cells: DataFrame, resolution: int) -> DataFrame:
    """Add ``outline``: the six corners of cell (q, r), counter-clockwise, as [lon, lat]."""

    def corner_coordinates(index: Column) -> Column:
        return array(*hexgrid.cell_corner(col("q"), col("r"), index, resolution))

    return cells.withColumn(
        "outline", transform(sequence(lit(0), lit(5)), corner_coordinates)
    )


def geojson_feature(cell_col: str, *properties: str) -> Column:
    """Serialize a row with an ``outline`` as a GeoJSON polygon feature."""
    ring = array_append("outline", get("outline", 0))
    geometry = struct(lit("Polygon").alias("type"), array(ring).alias("coordinates"))
    return to_json(
        struct(
            lit("Feature").alias("type"),
            col(cell_col).alias("id"),
            geometry.alias("geometry"),
            struct(cell_col, *properties).alias("properties"),
        )
    )
