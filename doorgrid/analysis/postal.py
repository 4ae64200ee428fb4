"""Postal code reference data derived from the census, and address repairs based on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    min_by,
    struct,
    when,
)

from doorgrid.functions import hexgrid
from doorgrid.functions.geo import is_valid_point
from doorgrid.functions.text import standardize_cep
from doorgrid.operators.gazetteer import STREET
from doorgrid.operators.geometric_median import geometric_medians
from doorgrid.operators.joins import lookup_join
from doorgrid.operators.ordering import mode_per_group
from doorgrid.storage.scratch import materialize


def cep_homes(addresses: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return each postal code's primary municipality: the one with the most census addresses."""
    return mode_per_group(addresses, ["cep"], "code_muni", weight_col).filter(
        col("cep").isNotNull()
    )


def build_postal_directory(addresses: DataFrame) -> DataFrame:
    """Return each postal code's counts, primary municipality and main neighbourhood within it."""
    counts = _count_by_postal_code(addresses, *STREET, "bairro").filter(
        col("cep").isNotNull()
    )
    cep_stats = (
        counts.groupBy("cep", "code_muni")
        .agg(F.sum("count").alias("n"), count_distinct("rua").alias("n_streets"))
        .groupBy("cep")
        .agg(
            F.sum("n").alias("n_addresses"),
            count("*").alias("n_munis"),
            F.sum("n_streets").alias("n_streets"),
            min_by("code_muni", struct(-col("n"), "code_muni")).alias("code_muni"),
        )
    )
    main_bairros = mode_per_group(counts, ["cep", "code_muni"], "bairro", "count")
    return lookup_join(cep_stats, main_bairros, ["cep", "code_muni"])


def with_repairs(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Repair at most one match field per row, ``code_muni`` or ``cep``, and label the ``repair``.

    A missing municipality is filled with the postal code's primary municipality. A postal code is
    set to the street's most frequent one if it is missing, unknown, or primarily in another
    municipality.
    """
    counts = _count_by_postal_code(addresses, *STREET)
    primary_munis = cep_homes(counts, "count").withColumnRenamed("code_muni", "_home")
    street_ceps = mode_per_group(counts, STREET, "cep", "count").withColumnRenamed(
        "cep", "_usual"
    )
    muni = col("code_muni")
    cep = col("cep")
    primary_muni = col("_home")
    modal_cep = when(col("rua").isNotNull(), col("_usual"))
    repair = (
        when(muni.isNull() & primary_muni.isNotNull(), "muni_filled")
        .when(cep.isNull() & modal_cep.isNotNull(), "cep_filled")
        .when((cep != modal_cep) & ~primary_muni.eqNullSafe(muni), "cep_replaced")
        .otherwise("none")
    )
    repaired_cols = {
        "code_muni": coalesce(muni, primary_muni),
        "cep": when(repair.startswith("cep"), modal_cep).otherwise(cep),
        "repair": repair,
    }
    enriched = lookup_join(lookup_join(df, primary_munis, ["cep"]), street_ceps, STREET)
    return enriched.withColumns(repaired_cols).drop("_home", "_usual")


def compute_geometric_medians(census: DataFrame) -> DataFrame:
    """Compute each postal code's geometric median, which is robust to outliers."""
    points = census.filter(is_valid_point()).select(
        standardize_cep("cep").alias("cep"),
        hexgrid.lon_to_x("lon").alias("x"),
        hexgrid.lat_to_y("lat").alias("y"),
    )
    return geometric_medians(points.filter(col("cep").isNotNull()), "cep").select(
        "cep",
        col("n_points").alias("n_addresses"),
        hexgrid.x_to_lon("x").alias("lon"),
        hexgrid.y_to_lat("y").alias("lat"),
        col("mean_distance").alias("mean_distance_m"),
    )


def _count_by_postal_code(addresses: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows by postal code and ``group_cols``; materialized to clean the census only once."""
    return materialize(addresses.groupBy("cep", *group_cols).count())
