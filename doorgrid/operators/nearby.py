"""Exact neighbour searches between two large sets of points.

Space is partitioned into cubes. A sparse cube indexes its targets individually; a dense cube
indexes the bounding boxes of its sub-cubes instead. Query points are shuffled by cube and expand
only the boxes that can still affect their result, one level per pass. Skewed targets therefore
cost a few more passes, while skewed query points are salted across tasks. Points are deduplicated
before the search.

An unbounded search starts in a small local cube containing each point. It falls back to a global
search only for points that are closer to the cube's boundary than to any target inside it.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from doorgrid.functions.geo import to_cartesian, chord_m, distance_m, is_valid_point
from doorgrid.operators.cube_search import (
    TOLERANCE_M,
    PruningRule,
    nearest_and_counts,
    one_per_label,
    search,
)
from doorgrid.operators.joins import (
    broadcast_if_small,
    repartition_for_compute,
    lookup_join,
    union_all,
)
from doorgrid.operators.ordering import top_per_group
from doorgrid.storage.scratch import materialize

POINT = ("lon", "lat")
MAX_LISTED_POINTS = 20_000
QUERIES_PER_SHARE = 20_000

_CUTS_PER_AXIS = 16
_WORLD_M = 2.0**24
_LOCAL_CUBE_SIDES_M = [_WORLD_M / 4**level for level in range(8)]
_MAX_DENSE_FRACTION = 0.05
_AXES = ("x", "y", "z")
_CUBE = ("cube_x", "cube_y", "cube_z")


def with_nearest(
    df: DataFrame,
    targets: DataFrame,
    target_id: str,
    keys: Sequence[str] = (),
    within_m: float = math.inf,
) -> DataFrame:
    """Add the ``target_id`` and ``distance_m`` of the nearest target with matching ``keys``.

    Both inputs must have ``lon`` and ``lat``. Ties are broken by smallest id. Both added columns
    are null if no target with valid coordinates lies within ``within_m`` metres.
    """
    point_cols = [*keys, *POINT]
    if math.isinf(within_m):
        pairs = _find_nearest_candidates(
            _distinct_valid_points(df, keys),
            _deduplicate_targets(targets, col(target_id), keys),
            keys,
        )
    else:
        pairs = _search_within_radius(
            df, targets, col(target_id), keys, within_m, nearest_and_counts
        )
    candidates = pairs.select(
        *point_cols, col("target.id").alias(target_id), "distance_m"
    )
    within_radius = candidates.filter(col("distance_m") <= within_m)
    nearest = top_per_group(within_radius, point_cols, ["distance_m", target_id], 1)
    return lookup_join(df, nearest.drop("place"), point_cols)


def with_counts_within(
    df: DataFrame, targets: DataFrame, radii_m: Mapping[str, float]
) -> DataFrame:
    """Add the number of target rows within each named radius.

    ``nearest_m`` is the distance to the nearest target within the largest radius, else null.
    """
    max_radius_m = max(radii_m.values())
    distance = col("distance_m")
    pairs = _search_within_radius(
        df, targets, lit(0), (), max_radius_m, nearest_and_counts, radii_m.values()
    )
    totals = pairs.groupBy(*POINT).agg(
        *(F.sum(col("counts")[i]).alias(name) for i, name in enumerate(radii_m)),
        F.min(when(distance <= max_radius_m, distance)).alias("nearest_m"),
    )
    return lookup_join(df, totals, POINT).fillna(0, list(radii_m))


def clique_key(within_m: float) -> Column:
    """Return the key of a point's cube, sized so any two of its points are within ``within_m``."""
    side = _root_cube_side(within_m) / _CUTS_PER_AXIS
    return struct(
        *(floor(coord / side).alias(axis) for axis, coord in _position().items())
    )


def find_cliques_within(
    df: DataFrame, targets: DataFrame, label_col: str, within_m: float
) -> DataFrame:
    """Pair each distinct point in ``df`` with the label of every clique with a target in range.

    All targets with the same ``clique_key`` must have the same label. One target in range is
    enough to match a clique, and each point has only a few dozen neighbouring cliques.
    """
    pairs = _search_within_radius(
        df, targets, col(label_col), (), within_m, one_per_label, [within_m]
    )
    return pairs.filter(~col("opens")).select(*POINT, col("target.id").alias(label_col))


def _search_within_radius(
    df: DataFrame,
    targets: DataFrame,
    target_id: Column,
    keys: Sequence[str],
    max_radius_m: float,
    rule: PruningRule,
    radii_m: Collection[float] = (),
) -> DataFrame:
    """Search all cubes within ``max_radius_m`` and return the pairs from ``_traverse_cubes``."""
    side = _root_cube_side(max_radius_m)
    max_chord_m = chord_m(max_radius_m) + TOLERANCE_M
    queries = _assign_initial_cubes(_distinct_valid_points(df, keys), side, max_chord_m)
    return _traverse_cubes(
        queries,
        _deduplicate_targets(targets, target_id, keys),
        keys,
        side,
        rule,
        radii_m,
    )


def _find_nearest_candidates(
    points: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return candidate pairs that include each point's nearest ``target`` at any distance."""
    side = _choose_local_cube_side(targets, keys)
    queries = points.withColumns(_position()).withColumns(
        {**_cube_coordinates(side), "bound": lit(chord_m(math.inf) + TOLERANCE_M)}
    )
    local_pairs = _traverse_cubes(queries, targets, keys, side, nearest_and_counts)
    if side == _WORLD_M:
        return local_pairs
    occupied_cubes = materialize(
        targets.withColumns(_cube_coordinates(side)).select(*keys, *_CUBE).distinct()
    )
    unmatched = lookup_join(
        queries, broadcast_if_small(occupied_cubes), [*keys, *_CUBE], "left_anti"
    )
    boundary_distance = least(
        *(side / 2 - F.abs(coord % side - side / 2) for coord in _position().values())
    )
    near_boundary = local_pairs.filter(
        ~col("opens") & (boundary_distance <= col("bound") + 2 * TOLERANCE_M)
    )
    global_queries = (
        union_all([unmatched, near_boundary])
        .groupBy(*keys, *POINT)
        .agg(F.min("bound").alias("bound"))
        .withColumns(dict.fromkeys(_CUBE, lit(0).cast("long")))
    )
    global_pairs = _traverse_cubes(
        materialize(global_queries), targets, keys, _WORLD_M, nearest_and_counts
    )
    return local_pairs.unionByName(global_pairs)


def _choose_local_cube_side(targets: DataFrame, keys: Sequence[str]) -> float:
    """Return the largest side that leaves few targets in dense cubes, or else the smallest side."""
    dense_count = when(col("count") > MAX_LISTED_POINTS, col("count")).otherwise(0)
    (side,) = (
        targets.withColumn("side", explode(lit(_LOCAL_CUBE_SIDES_M)))
        .withColumns(_cube_coordinates(col("side")))
        .groupBy("side", *keys, *_CUBE)
        .count()
        .groupBy("side")
        .agg((F.sum(dense_count) / F.sum("count")).alias("crowded_share"))
        .filter(col("crowded_share") <= _MAX_DENSE_FRACTION)
        .agg(F.max("side"))
        .first()
    )
    return side or _LOCAL_CUBE_SIDES_M[-1]


def _distinct_valid_points(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(df.filter(is_valid_point()).select(*keys, *POINT).distinct())


def _deduplicate_targets(
    targets: DataFrame, target_id: Column, keys: Sequence[str]
) -> DataFrame:
    """Keep one target per key and point, with the smallest ``id`` and row count as ``weight``."""
    return materialize(
        targets.filter(is_valid_point())
        .groupBy(*keys, *POINT)
        .agg(count("*").alias("weight"), F.min(target_id).alias("id"))
        .withColumns(_position())
    )


def _traverse_cubes(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    side: float,
    rule: PruningRule,
    radii_m: Collection[float] = (),
) -> DataFrame:
    """Traverse the cubes level by level and return the point-target pairs that ``rule`` keeps."""
    point_cols = [*keys, *POINT]
    dtypes = dict(targets.dtypes)
    schema = f"""{", ".join(f"{name} {dtypes[name]}" for name in point_cols)},
        target struct<id: {dtypes["id"]}, lon: double, lat: double, x: double, y: double, z: double>,
        bound double, opens boolean, counts array<bigint>"""
    search_partition = partial(
        search, point=point_cols, rule=rule, radii=[*map(chord_m, radii_m)]
    )
    level_results = []
    while True:
        grouped = _by_cube(
            queries.select(*point_cols, *_CUBE, "bound"), targets, keys, side
        )
        side /= _CUTS_PER_AXIS
        sub_cube_coords = {
            name: when(col("opens"), coord)
            for name, coord in _cube_coordinates(side, "target.").items()
        }
        pairs = grouped.mapInArrow(search_partition, schema).withColumns(
            sub_cube_coords
        )
        level_results.append(
            materialize(pairs.withColumn("target", col("target").dropFields(*_AXES)))
        )
        queries = level_results[-1].filter("opens")
        if queries.isEmpty():
            distance = distance_m(*POINT, "target.lon", "target.lat")
            return union_all(level_results).withColumn("distance_m", distance)


def _by_cube(
    queries: DataFrame, targets: DataFrame, keys: Sequence[str], side: float
) -> DataFrame:
    """Partition by cube and salt (``share``), sorting each group's boxes before its queries."""
    cube_keys = [*keys, *_CUBE]
    is_query = col("is_query")
    queries = queries.withColumn("is_query", lit(True))
    targets = targets.withColumns({**_cube_coordinates(side), "is_query": lit(False)})
    cube_sizes = materialize(
        union_all([queries, targets])
        .groupBy(*cube_keys)
        .agg(
            ceil(count_if(is_query) / QUERIES_PER_SHARE).alias("n_shares"),
            count_if(~is_query).alias("n_targets"),
        )
        .filter("n_shares > 0 and n_targets > 0")
    )
    cube_sizes = broadcast_if_small(cube_sizes)
    queries, targets = (
        lookup_join(df, cube_sizes, cube_keys, "inner") for df in (queries, targets)
    )
    all_salts = expr("explode(sequence(0, n_shares - 1))")
    salted_dfs = [
        queries.withColumn("share", pmod(xxhash64(*POINT), "n_shares")),
        _build_bounding_boxes(targets, cube_keys, side).withColumn("share", all_salts),
    ]
    return (
        repartition_for_compute(
            union_all(salted_dfs).drop("n_shares", "n_targets"), *cube_keys, "share"
        )
        .withColumns(
            {axis: coalesce(axis, coord) for axis, coord in _position().items()}
        )
        .withColumn("group", xxhash64(*cube_keys, "share"))
        .sortWithinPartitions(
            "group", *cube_keys, "share", is_query, _z_order_key(side)
        )
    )


def _build_bounding_boxes(
    targets: DataFrame, cube_keys: Sequence[str], side: float
) -> DataFrame:
    """Build one bounding box per target, or per sub-cube in a dense cube.

    Each box holds its bounds, its row count as ``weight``, and the target with the smallest id.
    """
    is_dense = col("n_targets") > MAX_LISTED_POINTS
    bounds = {f"{end}_{axis}": col(axis) for end in ("low", "high") for axis in _AXES}
    sub_cube_boxes = (
        targets.filter(is_dense)
        .withColumn(
            "sub_cube", array(*_cube_coordinates(side / _CUTS_PER_AXIS).values())
        )
        .groupBy(*cube_keys, "sub_cube", "n_shares", "is_query")
        .agg(
            F.min(struct("id", *POINT, *_AXES)).alias("first"),
            F.sum("weight").alias("weight"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
        .select(*cube_keys, "n_shares", "is_query", "first.*", "weight", *bounds)
    )
    return union_all([targets.filter(~is_dense).withColumns(bounds), sub_cube_boxes])


def _assign_initial_cubes(
    points: DataFrame, side: float, max_chord_m: float
) -> DataFrame:
    """Explode each point into one row per cube within ``max_chord_m`` (at most eight)."""
    queries = points.withColumns({**_position(), "bound": lit(max_chord_m)})
    for name, axis in zip(_CUBE, _AXES):
        low = greatest(col(axis) - max_chord_m, lit(0))
        high = least(col(axis) + max_chord_m, lit(_WORLD_M - 1))
        cube_range = sequence(floor(low / side), floor(high / side))
        queries = queries.withColumn(name, explode(cube_range))
    return queries


def _z_order_key(side: float, levels: int = 5) -> Column:
    """Build a Z-order sort key that clusters nearby points, using three bits per axis and level."""
    digits = [
        f"(floor({axis} * {8**level / side:e}) & 7)"
        for level in range(levels, 0, -1)
        for axis in _AXES
    ]
    return expr(
        " | ".join(f"shiftleft({digit}, {3 * i})" for i, digit in enumerate(digits))
    )


def _root_cube_side(radius_m: float) -> float:
    """Return a side whose sub-cube diagonal is just under the radius, capped at ``_WORLD_M``."""
    return min(
        _WORLD_M,
        _CUTS_PER_AXIS
        * max(chord_m(radius_m) - TOLERANCE_M, TOLERANCE_M)
        / math.sqrt(3),
    )


def _position() -> dict[str, Column]:
    return {axis: coord + _WORLD_M / 2 for axis, coord in zip(_AXES, to_cartesian())}


def _cube_coordinates(side: float, prefix: str = "") -> dict[str, Column]:
    return {name: floor(col(prefix + axis) / side) for name, axis in zip(_CUBE, _AXES)}
