"""Spatial jobs: hex grid indexing, cell counts, service accessibility and clustering."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, posexplode

from doorgrid.analysis import access, clusters, grid
from doorgrid.concurrency import run_concurrently
from doorgrid.functions.hexgrid import cell_columns, cell_id
from doorgrid.operators.h3 import with_h3_cells
from doorgrid.operators.joins import union_all
from doorgrid.operators.polygons import covering_cells
from doorgrid.registers import (
    BUSINESS_USE,
    CENSUS_ADDRESS,
    ESTABLISHMENT,
    FACILITY_CACHE,
    FAMILY,
    PERSON,
    SCHOOL,
    Register,
)
from doorgrid.sources.facilities import FACILITY_ADDRESS
from doorgrid.sources.inputs import InputTables
from doorgrid.storage.scratch import materialize
from doorgrid.workspace import Workspace

_FACILITY = "facility"
_OPPORTUNITIES = {
    PERSON.name: "n_persons",
    FAMILY.name: "n_families",
    ESTABLISHMENT.name: "n_establishments",
    SCHOOL.name: "n_schools",
    _FACILITY: "n_facilities",
}


def cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equal-area cell ids of each census point at resolutions 9, 8 and 7."""
    cell_cols = cell_columns()
    return (
        _census(spark, data_dir)
        .withColumns(cell_cols)
        .select("code_address", *cell_cols)
    )


def h3_cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the H3 cell ids of each census point at resolutions 9, 8 and 7."""
    points = (
        InputTables(spark, data_dir)
        .register(CENSUS_ADDRESS)
        .select("code_address", "lon", "lat")
    )
    return with_h3_cells(points).drop("lon", "lat")


def opportunity_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count persons, families, establishments, schools and health facilities per cell.

    Yearly registers contribute only their latest year.
    """
    work = Workspace(spark, data_dir, out_dir)
    stored = {r: work.stored_points(r) for r in (PERSON, FAMILY, ESTABLISHMENT, SCHOOL)}

    def read_latest(register: Register) -> DataFrame:
        df = work.stacked(register) if stored[register] is None else stored[register]
        return df.filter(register.in_latest_year()) if register.years else df

    def build_cache_lookups() -> DataFrame:
        df = work.facilities().select(
            lit(_FACILITY).alias("register"),
            concat_ws(":", "sheet_id", "row_no").alias("id"),
            lit(FACILITY_CACHE).alias("cache_name"),
            *FACILITY_ADDRESS.renamed(),
        )
        if stored[SCHOOL] is None:
            df = union_all(
                [df, read_latest(SCHOOL).withColumn("cache_name", lit(SCHOOL.cache))]
            )
        return materialize(df)

    lookups, cache = run_concurrently(spark, build_cache_lookups, lambda: work.cache)
    geocoded = [cache.geocode(lookups, col("cache_name"))]
    for register in (r for r in stored if stored[r] is not None):
        key_cols = {
            "register": lit(register.name),
            "id": col(register.id).cast("string"),
        }
        geocoded.append(read_latest(register).withColumns(key_cols))
    if uncached := [
        read_latest(r) for r in stored if stored[r] is None and not r.cache
    ]:
        geocoded.append(work.geocoder.geocode(union_all(uncached), is_standard=True))
    return grid.count_opportunities(union_all(geocoded), _OPPORTUNITIES)


def protected_cell_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write k-anonymous (k = 5) family counts for publication, partitioned by year."""
    work = Workspace(spark, data_dir, out_dir)
    release = grid.compute_k_anonymous_counts(work.points(FAMILY))
    return work.versioned("family/release").replace(release, partition_by=["ano"])


def municipality_cell_cover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the resolution 7 cells covering each municipality and count the inhabited ones."""
    work = Workspace(spark, data_dir, out_dir)
    resolution = 7
    cells = covering_cells(work.boundaries(), "code_muni", resolution)
    cells_with_ids = cells.withColumn("cell_res7", cell_id(resolution))
    cover = work.versioned("municipality_cells").replace(cells_with_ids)
    census = work.inputs.register(CENSUS_ADDRESS, spread=False)
    return grid.compute_inhabited_share(work.boundaries(), cover, census, resolution)


def export_cell_polygons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the vertices of the occupied resolution 8 cells.

    Also writes the cells as newline-delimited GeoJSON to a new directory under ``geojson``.
    """
    work = Workspace(spark, data_dir, out_dir)
    resolution = 8
    counts = grid.aggregate_by_cell(
        _census(spark, data_dir), resolution, count("*").alias("n_addresses")
    )
    counts_with_ids = materialize(counts).withColumn("cell_res8", cell_id(resolution))
    cells = grid.with_outline(counts_with_ids, resolution)
    features = cells.select(grid.geojson_feature("cell_res8", "n_addresses"))
    features.write.text(work.path(f"geojson/cells-{time.time_ns()}"))
    vertices = cells.select("*", posexplode("outline").alias("corner", "at"))
    lon = col("at")[0].alias("lon")
    lat = col("at")[1].alias("lat")
    return vertices.select("cell_res8", "corner", lon, lat, "n_addresses")


def nearest_school(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the nearest school in the same year for each geocoded family."""
    work = Workspace(spark, data_dir, out_dir)
    return access.find_nearest_schools(
        schools=work.points(SCHOOL), families=work.points(FAMILY)
    )


def health_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the health units within walking distance of each census dwelling."""
    return access.count_nearby_health_units(_census(spark, data_dir))


def school_access_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inhabited cell's school accessibility within a grid distance of three."""
    return access.compute_school_accessibility(_census(spark, data_dir))


def school_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each occupied cell's nearest school by hop count through adjacent occupied cells."""
    return access.compute_hops_to_school(_census(spark, data_dir))


def settlement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settlements as connected components of occupied cells, ignoring municipal borders."""
    return clusters.find_settlements(_census(spark, data_dir))


def business_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster business addresses by density, labelling isolated businesses as noise."""
    businesses = _census(spark, data_dir).filter(col("code_especie") == BUSINESS_USE)
    return clusters.find_density_clusters(businesses)


def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).register(CENSUS_ADDRESS, spread=False)
