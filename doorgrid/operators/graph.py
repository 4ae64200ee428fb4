"""Connected components and shortest paths, iterated to convergence.

Each iteration is materialized in shared scratch storage, so losing an executor costs at most one
iteration. Its data is released once the next iteration is materialized.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
)

from doorgrid.functions.hexgrid import offsets_within
from doorgrid.operators import kernels
from doorgrid.operators.joins import lookup_join
from doorgrid.storage.scratch import materialize, release

TILE_CELLS = 128
LAST_PASS_EDGES = 500_000

_ROOTS_SCHEMA = "node long, root long, priority long"
_HOPS_SCHEMA = "q long, r long, hops int, source long"


def with_connected_component(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    max_single_task_edges: int = LAST_PASS_EDGES,
) -> DataFrame:
    """Add ``component``, the connected component id of the bigint node in ``node_col``.

    ``edges`` has columns ``src`` and ``dst``. Each iteration contracts the components found within
    a task's edges into the node with the lowest random priority. The graph shrinks by a constant
    factor per iteration regardless of its diameter, and faster if nearby nodes have close ids.
    Once at most ``max_single_task_edges`` edges remain, a single task processes them.
    """
    root_mappings, materialized_dfs = [], []
    for seed in count():
        low = least("src", "dst").alias("src")
        high = greatest("src", "dst").alias("dst")
        edges = materialize(
            edges.filter(col("src") != col("dst")).select(low, high).distinct()
        )
        release(*materialized_dfs)
        materialized_dfs = [edges]
        find_roots = partial(kernels.local_components, seed=seed)
        if edges.count() <= max_single_task_edges:
            find_all_roots = partial(find_roots, batches_per_chunk=None)
            roots_df = materialize(
                edges.coalesce(1)
                .mapInArrow(find_all_roots, _ROOTS_SCHEMA)
                .drop("priority")
            )
            release(edges)
            break
        local_df = edges.repartitionByRange("src", "dst").mapInArrow(
            find_roots, _ROOTS_SCHEMA
        )
        mapping_df = materialize(
            local_df.groupBy("node").agg(min_by("root", "priority").alias("root"))
        )
        edges = _replace_with_root(
            _replace_with_root(edges, "src", mapping_df), "dst", mapping_df
        )
        root_mappings.append(mapping_df)
    # Compose the mappings in reverse, smallest first, so the input is joined only once.
    for mapping_df in reversed(root_mappings):
        roots_df = _replace_with_root(mapping_df, "root", roots_df)
    return _replace_with_root(
        df.withColumn("component", col(node_col)), "component", roots_df
    )


def _replace_with_root(
    df: DataFrame, node_col: str, mapping_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmapped nodes unchanged."""
    roots_df = mapping_df.select(
        col("node").alias(node_col), col("root").alias("_root")
    )
    return (
        lookup_join(df, roots_df, [node_col])
        .withColumn(node_col, coalesce("_root", node_col))
        .drop("_root")
    )


def hop_distances(cells_df: DataFrame, tile_cells: int = TILE_CELLS) -> DataFrame:
    """Compute the ``hops`` from each hexagon (q, r) to the nearest ``source`` via the given cells.

    ``source`` is an id, or null for a cell without one. Ties go to the smallest id. Each task
    processes a square tile together with its halo, so an iteration extends paths by a whole
    tile, and only tiles whose boundary cells changed are recomputed.
    """
    offsets = offsets_within(1)
    tile_sql = (
        "named_struct('q', floor((q + {}) / {size}), 'r', floor((r + {}) / {size}))"
    )
    tiles = array_distinct(
        array(*(expr(tile_sql.format(*o, size=tile_cells)) for o in offsets))
    )
    has_source = col("source").isNotNull()
    state_df = cells_df.select("q", "r", when(has_source, 0).alias("hops"), "source")
    frontier_df = state_df.filter(has_source)
    materialized_dfs = []
    while not frontier_df.isEmpty():
        active_tiles_df = frontier_df.select(explode(tiles).alias("tile")).distinct()
        updates_df = (
            state_df.withColumn("tile", explode(tiles))
            .join(active_tiles_df, "tile", "left_semi")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: kernels.relax_hop_distances(tile, offsets), _HOPS_SCHEMA
            )
        )
        candidates_df = state_df.withColumn("new", lit(False)).union(
            updates_df.withColumn("new", lit(True))
        )
        best = F.min(when(has_source, struct("hops", "source", "new"))).alias("best")
        merged_df = materialize(
            candidates_df.groupBy("q", "r").agg(best).select("q", "r", "best.*")
        )
        release(*materialized_dfs)
        materialized_dfs = [merged_df]
        state_df = merged_df.drop("new")
        frontier_df = merged_df.filter(col("new") & (size(tiles) > 1))
    return state_df
