"""Tests for vantage-point tree search against a brute-force k-NN reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from doorgrid.llm import jobs
from doorgrid.llm.neighbours import (
    VectorBatch,
    TreeSearch,
    VantagePointTree,
    build_tree_layout,
    build_index,
    find_nearest_neighbours,
    compute_recall,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    def cosine_similarity(a, b):
        return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))

    rows = []
    for query in query_ids:
        candidates = [
            n for n in vectors if n != query and len(vectors[n]) == len(vectors[query])
        ]
        top_k = sorted(
            (-cosine_similarity(vectors[query], vectors[n]), n) for n in candidates
        )[:k]
        rows += [(query, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)]
    return rows


def test_unrelaxed_search_is_exact_across_shards_and_blocks_with_duplicates(
    spark, many_partitions
):
    embeddings = np.random.default_rng(0).normal(size=(600, 4))
    embeddings[::3] = embeddings[0]
    vectors = dict(enumerate(embeddings.tolist()))
    df = make_df(spark, SCHEMA, vectors.items())
    index = build_index(df, shard_values=200, leaf_size=3)
    result_df = find_nearest_neighbours(
        index, df.filter("vec_id % 10 = 0"), k=7, block_values=100
    )
    assert collect_sorted_rows(
        index.shards.selectExpr("count(*)", "sum(n_vectors)")
    ) == [(12, len(vectors))]
    assert_same_rows(result_df, brute_force_knn(vectors, range(0, 600, 10), 7))


def test_pruning_and_relaxation_reduce_comparisons():
    def make_batch(ids, vectors):
        return VectorBatch(pa.table({"vec_id": ids, "vector": vectors[ids].tolist()}))

    vectors = np.random.default_rng(1).normal(size=(4000, 5))
    order, radius = build_tree_layout(make_batch(np.arange(4000), vectors).unit, 8)
    tree = VantagePointTree(make_batch(order, vectors), radius, 8)
    queries = make_batch(np.arange(50), vectors)
    searches = exact, relaxed = [
        TreeSearch(queries, 5, relaxation) for relaxation in (1, 2)
    ]
    for search in searches:
        search.visit(tree)
    exact_pairs, relaxed_pairs = (
        {row[:2] for row in collect_sorted_rows(pa.table(search.result()))}
        for search in searches
    )
    assert relaxed.comparisons < exact.comparisons < 0.2 * 50 * 4000
    assert len(exact_pairs & relaxed_pairs) >= 0.9 * len(exact_pairs)


def test_job_recall_is_at_least_90_percent(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    rows = brute_force_knn(vectors, [n for n in vectors if n % 50 == 0], 5)
    exact_df = make_df(
        spark, "query_id long, rank int, vec_id long, score double", rows
    )
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == exact_df.dtypes and result_df.count() == len(rows)
    assert compute_recall(result_df, exact_df) >= 0.9
    assert compute_recall(result_df.filter("rank <= 2"), result_df) == 0.4


def test_skips_invalid_vectors_and_only_compares_equal_dimensions(spark):
    valid = {
        1: [1.0, 0.0],
        2: [3.0, 4.0],
        3: [-1e-150, 0.0],
        4: [1.0, 2.0, 3.0],
        5: [0.0, 1e150],
    }
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [*valid.items(), (1, valid[1]), (None, [1.0, 0.0]), *enumerate(invalid, 10)]
    df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "'own' as shard", "'own' as vector"
    )
    assert_same_rows(
        find_nearest_neighbours(build_index(df), df), brute_force_knn(valid, valid, 5)
    )


def test_supports_computed_integer_vectors(spark):
    df = spark.range(3).selectExpr("int(id) as key", "array(1, id) as point")
    index = build_index(df, "key", "point")
    expected = brute_force_knn({n: [1, n] for n in range(3)}, range(3), 1)
    assert_same_rows(
        find_nearest_neighbours(index, df, 1, id_col="key", vector_col="point"),
        expected,
    )


def test_empty_index_or_queries_return_no_rows(spark):
    df = make_df(spark, SCHEMA, [(1, [1.0])])
    assert find_nearest_neighbours(build_index(df.limit(0)), df).collect() == []
    assert find_nearest_neighbours(build_index(df), df.limit(0)).collect() == []
