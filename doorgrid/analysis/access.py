"""Spatial accessibility of schools and health units from dwellings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from doorgrid.analysis.grid import dwelling_count, aggregate_by_cell
from doorgrid.functions.geo import is_valid_point
from doorgrid.functions.hexgrid import cell_id, explode_offsets, offsets_within
from doorgrid.operators.gazetteer import CEP_OR_FINER
from doorgrid.operators.graph import hop_distances
from doorgrid.operators.nearby import with_counts_within, with_nearest
from doorgrid.registers import DWELLING_USES, HEALTH_USE, SCHOOL_USE
from doorgrid.storage.scratch import materialize

WALKING_RADII_M = (500, 1000)


def find_nearest_schools(families: DataFrame, schools: DataFrame) -> DataFrame:
    """Find each geocoded family's nearest school in the same year, with no distance limit."""
    is_precise = col("nivel").isin(*CEP_OR_FINER) & is_valid_point()
    family_points = (
        families.filter(is_precise).select("id_familia", "ano", "lon", "lat").distinct()
    )
    school_points = schools.filter(is_precise & col("co_entidade").isNotNull())
    return with_nearest(
        materialize(family_points), school_points, "co_entidade", keys=["ano"]
    )


def count_nearby_health_units(
    census: DataFrame, radii_m: tuple[int, ...] = WALKING_RADII_M
) -> DataFrame:
    """Return each dwelling's health unit count per radius and distance to the nearest unit."""
    dwellings = census.filter(
        col("code_especie").isin(*DWELLING_USES) & is_valid_point()
    )
    health_units = census.filter(col("code_especie") == HEALTH_USE)
    radius_by_col = {f"n_within_{radius}m": radius for radius in radii_m}
    return with_counts_within(dwellings, health_units, radius_by_col).select(
        "code_address", *radius_by_col, "nearest_m"
    )


def compute_school_accessibility(
    census: DataFrame, catchment_radius: int = 3
) -> DataFrame:
    """Compute schools per dwelling for each inhabited cell.

    Uses the two-step floating catchment area (2SFCA) method: each school is divided evenly among
    the dwellings within ``catchment_radius`` cells of it.
    """
    n_schools = count_if(col("code_especie") == SCHOOL_USE).alias("n_schools")
    cells = materialize(aggregate_by_cell(census, 9, dwelling_count(), n_schools))
    inhabited_cells = cells.filter(col("n_dwellings") > 0).drop("n_schools")
    catchments = (
        cells.filter(col("n_schools") > 0)
        .select(struct("q", "r").alias("site"), "n_schools")
        .select("*", explode_offsets(offsets_within(catchment_radius)))
        .withColumns({"q": col("site.q") + col("dq"), "r": col("site.r") + col("dr")})
    )
    catchment_dwellings = F.sum("n_dwellings").over(Window.partitionBy("site"))
    access_by_cell = (
        catchments.hint("merge")
        .join(inhabited_cells, ["q", "r"])
        .withColumn("share", col("n_schools") / catchment_dwellings)
        .groupBy("q", "r")
        .agg(F.sum("n_schools").alias("n_schools"), F.sum("share").alias("access"))
    )
    return (
        inhabited_cells.join(access_by_cell, ["q", "r"], "left")
        .select(cell_id(9).alias("cell_res9"), "n_dwellings", "n_schools", "access")
        .fillna(0)
    )


def compute_hops_to_school(census: DataFrame) -> DataFrame:
    """Find each occupied cell's nearest school by hop count, traversing only occupied cells."""
    school_address = when(col("code_especie") == SCHOOL_USE, col("code_address"))
    cells = materialize(
        aggregate_by_cell(census, 9, F.min(school_address).alias("source"))
    )
    return hop_distances(cells).select(
        cell_id(9).alias("cell_res9"), "hops", col("source").alias("school_address")
    )
