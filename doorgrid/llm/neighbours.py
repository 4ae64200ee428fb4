"""Cosine nearest-neighbour search with one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors cannot cause skew. The
materialized index is scanned once per query block and is never shuffled: only each task's top-k
results per query are. The trees use the chord distance between unit vectors, which gives the same
ranking as cosine similarity and is a true metric.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from doorgrid.operators.ordering import top_per_group
from doorgrid.storage.scratch import materialize, create_scratch_folder

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_COSINE_TOLERANCE = 1e-12
_CHORD_TOLERANCE = 1e-5


@dataclass(frozen=True)
class VantagePointIndex:
    """A materialized table of each shard's ``dims``, ``n_vectors`` and ``tree`` (Arrow IPC)."""

    shards: DataFrame
    leaf_size: int


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = 2**20,
    leaf_size: int = 64,
) -> VantagePointIndex:
    """Index all valid vectors in shards of about ``shard_values`` vector components.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite component. Rows are deduplicated by id, keeping the smallest vector.
    """

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        nodes = shard.select(["vec_id", "vector"]).sort_by("vec_id")
        order, radius = build_tree_layout(VectorBatch(nodes).unit, leaf_size)
        nodes = nodes.take(order).append_column("radius", [radius])
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, nodes.schema) as writer:
            writer.write_table(nodes)
        tree = stream.getvalue().to_pybytes()
        return pa.table(
            {"dims": shard["dims"][:1], "n_vectors": [len(order)], "tree": [tree]}
        )

    shards = _hash_partition_vectors(vectors, id_col, vector_col, shard_values).groupBy(
        "dims", "part"
    )
    trees_df = shards.applyInArrow(
        build_shard_tree, "dims int, n_vectors long, tree binary"
    )
    return VantagePointIndex(materialize(trees_df), leaf_size)


def find_nearest_neighbours(
    index: VantagePointIndex,
    queries: DataFrame,
    k: int = 5,
    relax: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as (query_id, rank, vec_id, score).

    A branch is pruned if ``relax`` times its triangle-inequality lower bound exceeds the current
    k-th best distance. A value of 1 gives an exact search; larger values trade recall for speed.
    The score is always the exact cosine similarity, and ties go to the smaller id. A query is only
    compared with vectors of the same dimension and never matches its own id. Queries that
    ``build_index`` would drop as invalid produce no rows.

    Queries are broadcast one block of about ``block_values`` components at a time. Each block's
    result is written before the next starts, so neither memory use nor shuffle files grow with the
    number of queries.
    """
    if relax < 1 or k < 1:
        raise ValueError("relax and k must be at least 1")
    spark = queries.sparkSession
    blocks_df = materialize(
        _hash_partition_vectors(queries, id_col, vector_col, block_values),
        ["dims", "part"],
    )
    results_dir = create_scratch_folder(spark)
    for dims, part in blocks_df.select("dims", "part").distinct().collect():
        block_df = blocks_df.filter((col("dims") == dims) & (col("part") == part))
        broadcast_block = spark.sparkContext.broadcast(block_df.toArrow())
        search = partial(
            _search_shards,
            block=broadcast_block,
            k=k,
            relax=relax,
            leaf_size=index.leaf_size,
        )
        candidates_df = index.shards.filter(col("dims") == dims).mapInArrow(
            search, _RESULT_SCHEMA
        )
        ranked_df = top_per_group(
            candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        ranked_df.write.mode("append").parquet(results_dir)
        broadcast_block.destroy()
    results_df = spark.read.schema(f"{_RESULT_SCHEMA}, rank int").parquet(results_dir)
    return results_df.select("query_id", "rank", "vec_id", "score")


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the recall against ``exact_df``, or 1 if it is empty. Useful for tuning ``relax``."""
    hits_df = approx_df.select("query_id", "vec_id", lit(1.0).alias("hit"))
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


class VectorBatch:
    """Ids and vectors of equal dimension, each scaled by a power of two to keep its norm finite."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        flat_values = table["vector"].combine_chunks().flatten().to_numpy()
        vectors = flat_values.astype(np.float64).reshape(len(self.ids), -1)
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.square(self.vectors).sum(axis=1))
        self.unit = self.vectors / self.norms[:, None]


@dataclass(frozen=True)
class VantagePointTree:
    """An array-backed tree: each node's range holds its vantage point, inner and outer subtree."""

    points: VectorBatch
    radius: np.ndarray
    leaf_size: int


def build_tree_layout(
    unit_vectors: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in tree order and each vantage point's median split distance.

    A node's vantage point is the point farthest from its parent's vantage point.
    """
    order = np.arange(len(unit_vectors))
    radius = np.zeros(len(unit_vectors))
    stack = [(0, len(unit_vectors))]
    while stack:
        start, end = stack.pop()
        if end - start > max(leaf_size, 2):
            vantage = order[end - 1]
            remaining = order[start : end - 1]
            distance = _chord_distance(unit_vectors[remaining] @ unit_vectors[vantage])
            distance_order = np.argsort(distance, kind="stable")
            order[start:end] = np.append(vantage, remaining[distance_order])
            inner, outer = _child_ranges(start, end)
            radius[start] = distance[distance_order[outer[0] - inner[0]]]
            stack += [inner, outer]
    return order, radius


class TreeSearch:
    """Tracks the running top ``k`` for a block of queries, pruning branches per query."""

    def __init__(self, queries: VectorBatch, k: int, relax: float):
        self._queries = queries
        self._k = k
        self._relax = relax
        self._scores = np.full((len(queries.ids), k), -np.inf)
        self._ids = np.zeros(self._scores.shape, np.int64)
        self.comparisons = 0

    def visit(self, tree: VantagePointTree) -> None:
        """Search a tree, visiting each query's own leaf first to get a tight pruning bound."""
        all_queries = np.arange(len(self._scores))
        root = (0, len(tree.radius))
        visited = {}
        for start, end, active in self._walk(tree, *root, all_queries, may_cross=False):
            self._offer(tree.points, start, end, active)
            visited[start] = active
        for start, end, active in self._walk(tree, *root, all_queries, may_cross=True):
            is_new = ~np.isin(active, visited.get(start, all_queries[:0]))
            self._offer(tree.points, start, end, active[is_new])

    def result(self) -> pa.RecordBatch:
        row, rank = np.nonzero(np.isfinite(self._scores))
        neighbours = {"vec_id": self._ids[row, rank], "score": self._scores[row, rank]}
        return pa.record_batch({"query_id": self._queries.ids[row], **neighbours})

    def _walk(
        self,
        tree: VantagePointTree,
        start: int,
        end: int,
        active: np.ndarray,
        may_cross: bool,
    ) -> Iterator[tuple]:
        """Yield each vantage point and leaf range in a subtree with the queries that reach it."""
        if end - start <= max(tree.leaf_size, 2):
            yield start, end, active
            return
        yield start, start + 1, active
        distance = _chord_distance(self._queries.unit[active] @ tree.points.unit[start])
        margin = distance - tree.radius[start]
        for child_range, min_distance in zip(
            _child_ranges(start, end), (margin, -margin)
        ):
            should_visit = min_distance <= 0
            if may_cross:
                should_visit = (
                    min_distance - _CHORD_TOLERANCE
                ) * self._relax <= _chord_distance(self._scores[active, -1])
            if should_visit.any():
                yield from self._walk(
                    tree, *child_range, active[should_visit], may_cross
                )

    def _offer(
        self, points: VectorBatch, start: int, end: int, active: np.ndarray
    ) -> None:
        """Merge the points in ``start:end`` into the top k of the ``active`` queries.

        Rounding in a matrix product depends on position, so it is only used to select candidate
        pairs. Candidates are then scored individually so that identical vectors tie exactly.
        """
        queries = self._queries
        self.comparisons += len(active) * (end - start)
        approx_scores = queries.unit[active] @ points.unit[start:end].T
        is_candidate = approx_scores >= self._scores[active, -1:] - _COSINE_TOLERANCE
        is_candidate &= queries.ids[active, None] != points.ids[start:end]
        has_candidates = is_candidate.any(axis=1)
        active, (row, column) = active[has_candidates], np.nonzero(
            is_candidate[has_candidates]
        )
        scores = np.full((len(active), end - start), -np.inf)
        for offset in np.unique(column):
            rows = row[column == offset]
            point = start + offset
            dot_products = (queries.vectors[active[rows]] * points.vectors[point]).sum(
                axis=1
            )
            scores[rows, offset] = dot_products / (
                queries.norms[active[rows]] * points.norms[point]
            )
        ids = np.hstack(
            [self._ids[active], np.broadcast_to(points.ids[start:end], scores.shape)]
        )
        scores = np.hstack([self._scores[active], scores])
        top_k = np.lexsort((ids, -scores))[:, : self._k]
        self._scores[active] = np.take_along_axis(scores, top_k, axis=1)
        self._ids[active] = np.take_along_axis(ids, top_k, axis=1)


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    k: int,
    relax: float,
    leaf_size: int,
) -> Iterator[pa.RecordBatch]:
    search = TreeSearch(VectorBatch(block.value), k, relax)
    for batch in batches:
        for stream in batch["tree"]:
            nodes = pa.ipc.open_stream(stream.as_py()).read_all()
            search.visit(
                VantagePointTree(
                    VectorBatch(nodes), nodes["radius"].to_numpy(), leaf_size
                )
            )
    yield search.result()


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def _chord_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _hash_partition_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, values_per_partition: int
) -> DataFrame:
    """Return one valid ``vector`` per id, with its ``dims`` and its hash partition ``part``."""
    df = vectors.select(
        col(id_col).cast("long").alias("vec_id"), col(vector_col).alias("vector")
    )
    n_values = df.agg(F.sum(array_size("vector"))).first()[0] or 1
    part = pmod(xxhash64("vec_id"), lit(math.ceil(n_values / values_per_partition)))
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return (
        df.filter(
            col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumns({"dims": size("vector"), "part": part})
    )
