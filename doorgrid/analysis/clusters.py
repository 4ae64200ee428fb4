"""Connected-component clustering of street spellings, settlements and business districts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    struct,
    when,
)

from doorgrid.analysis.grid import aggregate_by_cell
from doorgrid.functions.geo import is_valid_point
from doorgrid.functions.hexgrid import cell_id, explode_offsets
from doorgrid.operators.edits import edit_distance_join
from doorgrid.operators.gazetteer import STREET
from doorgrid.operators.graph import with_connected_component
from doorgrid.operators.joins import lookup_join
from doorgrid.operators.nearby import (
    POINT,
    clique_key,
    find_cliques_within,
    with_counts_within,
)
from doorgrid.storage.scratch import materialize

_FORWARD_NEIGHBOUR_OFFSETS = [(1, 0), (0, 1), (1, -1)]


def cluster_street_variants(df: DataFrame, min_length: int = 12) -> DataFrame:
    """Map each street spelling in a municipality to the most frequent spelling in its cluster.

    Spellings within edit distance 1 are linked. Those shorter than ``min_length`` are never
    linked, to avoid false matches such as 'RUA A' and 'RUA B'.
    """
    counts = df.groupBy(*STREET).agg(count("rua").alias("n_rows"))
    spellings = materialize(
        counts.filter((col("n_rows") > 0) & col("code_muni").isNotNull()).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    candidates = spellings.filter(length("rua") >= min_length).drop("n_rows")
    pairs = edit_distance_join(candidates, candidates, ["code_muni"], "rua", 1)
    edges = pairs.select(col("left.node").alias("src"), col("right.node").alias("dst"))
    clustered = with_connected_component(spellings, "node", edges)
    clusters = clustered.groupBy("component").agg(
        min_by("rua", struct(-col("n_rows"), "rua")).alias("canonical_rua"),
        count("*").alias("n_variants"),
    )
    return lookup_join(clustered, clusters, ["component"]).drop("node", "component")


def find_settlements(census: DataFrame) -> DataFrame:
    """Label each occupied resolution 9 cell with the id and size of its contiguous cluster."""
    aggregates = count("*").alias("n_addresses"), F.min("code_address").alias(
        "first_address"
    )
    node_id = shiftleft("q", 32) + col("r")
    cells = materialize(
        aggregate_by_cell(census, 9, *aggregates).withColumn("node", node_id)
    )
    offsets = cells.select(
        "q", "r", col("node").alias("src"), explode_offsets(_FORWARD_NEIGHBOUR_OFFSETS)
    )
    neighbours = offsets.withColumns(
        {"q": col("q") + col("dq"), "r": col("r") + col("dr")}
    )
    occupied = cells.select(col("node").alias("dst"))
    edges = neighbours.select("src", node_id.alias("dst")).join(
        occupied, "dst", "left_semi"
    )
    clustered = with_connected_component(cells, "node", edges)
    settlements = clustered.groupBy("component").agg(
        F.min("first_address").alias("settlement_id"),
        count("*").alias("settlement_cells"),
        F.sum("n_addresses").alias("settlement_addresses"),
    )
    return lookup_join(clustered, settlements, ["component"]).select(
        cell_id(9).alias("cell_res9"), "n_addresses", *settlements.columns[1:]
    )


def find_density_clusters(
    df: DataFrame, radius_m: float = 100, min_rows: int = 5
) -> DataFrame:
    """Cluster rows with valid coordinates using DBSCAN.

    A 'core' row has at least ``min_rows`` rows within ``radius_m``, including itself. Connected
    core rows form a district, identified by their smallest ``code_address``. A 'border' row takes
    the smallest district id among its core neighbours. All other rows are 'noise'.

    Graph nodes are cliques (cubes in which all points are neighbours), so dense areas produce a
    few edges instead of one per pair of points.
    """
    df = df.filter(is_valid_point()).select("code_address", *POINT)
    points = materialize(_with_core_flag(df, radius_m, min_rows))
    core_points = points.filter("is_core")
    nearby_cliques = find_cliques_within(
        points, core_points.withColumnRenamed("clique", "dst"), "dst", radius_m
    )
    links = nearby_cliques.join(points, list(POINT))
    edges = links.filter("is_core").select(col("clique").alias("src"), "dst")
    core_cliques = core_points.groupBy(col("clique").alias("dst")).agg(
        F.min("first").alias("first")
    )
    clustered = with_connected_component(core_cliques, "dst", edges)
    district_ids = clustered.groupBy("component").agg(
        F.min("first").alias("district_id")
    )
    districts = lookup_join(clustered, district_ids, ["component"]).select(
        "dst", "district_id"
    )
    members = (
        lookup_join(links, districts, ["dst"])
        .groupBy(*POINT, "is_core")
        .agg(F.min("district_id").alias("district_id"))
    )
    point_kind = (
        when(col("is_core"), "core").when(~col("is_core"), "border").otherwise("noise")
    )
    classified = lookup_join(df, members, POINT).withColumn("point_kind", point_kind)
    return classified.select("code_address", "point_kind", "district_id")


def _with_core_flag(df: DataFrame, radius_m: float, min_rows: int) -> DataFrame:
    """Return distinct points with their smallest id (``first``), ``clique`` id and ``is_core``."""
    points = (
        df.groupBy(*POINT)
        .agg(F.min("code_address").alias("first"), count("*").alias("n"))
        .withColumn("cube", clique_key(radius_m))
    )
    cliques = points.groupBy("cube").agg(
        F.min("first").alias("clique"), (F.sum("n") >= min_rows).alias("is_core")
    )
    points = materialize(lookup_join(points, cliques, ["cube"]).drop("cube", "n"))
    neighbour_counts = with_counts_within(
        points.filter(~col("is_core")), df, {"n": radius_m}
    )
    sparse_points = neighbour_counts.withColumn("is_core", col("n") >= min_rows).select(
        *points.columns
    )
    return points.filter("is_core").union(sparse_points)
