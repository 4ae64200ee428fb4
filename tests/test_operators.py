"""Tests for ordering, graph, similarity and median operators against Python reference results."""

import math
import random
import statistics
from collections import deque
from itertools import product

import numpy as np
import pytest

from doorgrid.functions.hexgrid import offsets_within
from doorgrid.operators import edits, graph, ordering, similar
from doorgrid.operators.geometric_median import geometric_medians
from tests.support import assert_same_rows, make_df, collect_sorted_rows


@pytest.fixture
def skewed() -> list[tuple]:
    """Return (key, position, value) rows with a hot key, a null key and mostly null values."""
    rng = random.Random(1)
    keys = ["hot"] * 200 + [None] * 21 + ["pair"] * 2 + ["single"]
    rng.shuffle(keys)
    return [
        (key, n, float(rng.randrange(9)) if rng.random() < 0.1 else None)
        for n, key in enumerate(keys)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [[row for row in rows if row[0] == key] for key in {row[0] for row in rows}]


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions, skewed):
    df = make_df(spark, "key string, at int, value double", skewed[::-1])
    numbered = ordering.with_row_numbers(df, ["key"], ["at"]).select(
        "at", "row_no", "n_rows"
    )
    expected = [
        (row[1], n + 1, len(group))
        for group in group_by_key(skewed)
        for n, row in enumerate(group)
    ]
    assert_same_rows(numbered, expected)


def test_exact_median(spark, many_partitions, skewed):
    df = make_df(spark, "key string, at int, value double", skewed)
    medians = ordering.exact_median(df, ["key"], "value")
    non_null_groups = group_by_key([row for row in skewed if row[2] is not None])
    expected = [
        (group[0][0], len(group), statistics.median(row[2] for row in group))
        for group in non_null_groups
    ]
    assert_same_rows(medians, expected)


def test_adjacent_values_cross_partition_boundaries(spark, many_partitions, skewed):
    def first_non_null(rows):
        return next((value for *_, value in rows if value is not None), None)

    df = make_df(spark, "key string, at int, value double", skewed)
    expected = [
        (*row, first_non_null(reversed(group[:n])), first_non_null(group[n + 1 :]))
        for group in group_by_key(skewed)
        for n, row in enumerate(group)
    ]
    assert_same_rows(
        ordering.with_adjacent_values(df, ["key"], ["at"], "value"), expected
    )


@pytest.mark.parametrize("last_pass_edges", [0, 20, graph.LAST_PASS_EDGES])
def test_connected_components_of_chain_star_and_isolated_nodes(
    spark, many_partitions, last_pass_edges
):
    nodes = random.Random(2).sample(range(-(2**61), 2**61), 700)
    chain = nodes[:500]
    star = nodes[500:697]
    isolated = nodes[697:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        (isolated[0], isolated[0]),
    ] * 2
    nodes_df = make_df(spark, "id long", [(node,) for node in nodes])
    edges_df = make_df(spark, "src long, dst long", edges)
    label_by_node = dict(
        collect_sorted_rows(
            graph.with_connected_component(nodes_df, "id", edges_df, last_pass_edges)
        )
    )
    labels = [
        {label_by_node[node] for node in component}
        for component in (chain, star, *zip(isolated))
    ]
    assert [len(label) for label in labels] == [1] * 5
    assert len(set.union(*labels)) == 5


def test_hop_distances_match_bfs_across_tiles(spark):
    rng = random.Random(3)
    cells = [cell for cell in product(range(-12, 12), repeat=2) if rng.random() < 0.55]
    sources = dict(zip(rng.sample(cells, 6), range(6)))
    visited = {cell: (0, source) for cell, source in sources.items()}
    queue = deque(sources)
    while queue:
        q, r = queue.popleft()
        for cell in ((q + dq, r + dr) for dq, dr in offsets_within(1)):
            if cell in cells and cell not in visited:
                visited[cell] = (visited[q, r][0] + 1, visited[q, r][1])
                queue.append(cell)
    rows = [(*cell, sources.get(cell)) for cell in cells]
    df = make_df(spark, "q long, r long, source long", rows)
    expected = [cell + visited.get(cell, (None, None)) for cell in cells]
    assert_same_rows(graph.hop_distances(df, tile_cells=6), expected)


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for n, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[n + 1] + 1,
                    row[n] + 1,
                    prev_row[n] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    """Simulate typos with up to `n_edits` random insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        replacement = rng.choice(["", "A", "B", "º", "1", "𝔸"])
        text = text[:pos] + replacement + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize(
    "max_block", [edits.MAX_BLOCK_TEXTS, 1], ids=["roomy", "crowded"]
)
def test_edit_distance_join_matches_brute_force(
    spark, monkeypatch, max_edits, max_block
):
    monkeypatch.setattr(edits, "MAX_BLOCK_TEXTS", max_block)
    rng = random.Random(max_edits)
    base_texts = ["", "AB", "ABABA", "RUA 12", "RUA Nº BOA", "AVENIDA DOUTOR BARBOSA"]
    left, right = (
        {
            (rng.randrange(2), add_typos(rng, text, rng.randint(0, max_typos)))
            for text in base_texts * copies
        }
        for copies, max_typos in ((150, 3), (15, 1))
    )
    expected = [
        (a, b, distance)
        for (left_key, a), (right_key, b) in product(left, right)
        if left_key == right_key
        and [*filter(str.isdigit, a)] == [*filter(str.isdigit, b)]
        if abs(len(a) - len(b)) <= max_edits
        and 0 < (distance := levenshtein(a, b)) <= max_edits
    ]
    input_dfs = [
        make_df(spark, "town int, name string", rows) for rows in (left, right)
    ]
    actual = edits.edit_distance_join(*input_dfs, ["town"], "name", max_edits)
    assert_same_rows(actual.select("left.name", "right.name", "edits"), expected)


@pytest.mark.parametrize(
    ("threshold", "tile_side"), [(0.4, 1_000), (0.75, 1_000), (0.75, 2)]
)
def test_trigram_similarity_join_matches_brute_force(
    spark, monkeypatch, threshold, tile_side
):
    monkeypatch.setattr("doorgrid.operators.joins.MAX_TILE_SIDE", tile_side)

    def jaccard_similarity(first: str, second: str) -> float:
        a, b = (
            {text[n : n + 3] for n in range(len(text) - 2)} for text in (first, second)
        )
        return len(a & b) / len(a | b) if a and b else 0

    rng = random.Random(4)
    base_texts = [
        "".join(rng.choices("ABCDEFGHIJ º", k=rng.randint(20, 40))) for _ in range(60)
    ]
    left, right = (
        {add_typos(rng, text, rng.randrange(3)) for text in base_texts * 4}
        | {"AB", "AAA", "𝔸𝔸𝔸𝔸"}
        for _ in range(2)
    )
    pairs = ((a, b, jaccard_similarity(a, b)) for a, b in product(left, right))
    expected = [pair for pair in pairs if pair[2] >= threshold]
    input_dfs = [make_df(spark, "line string", zip(lines)) for lines in (left, right)]
    assert len(expected) > 200
    assert_same_rows(
        similar.trigram_similarity_join(*input_dfs, [], "line", threshold), expected
    )


def min_mean_distance(points: np.ndarray) -> float:
    """Minimise the mean distance to `points` by nested ternary search, relying on its convexity."""
    x, y = points.T

    def ternary_search(cost, low, high):
        for _ in range(45):
            a, b = (2 * low + high) / 3, (low + 2 * high) / 3
            low, high = (low, b) if cost(a) < cost(b) else (a, high)
        return cost(low)

    def minimise_over_y(u: float) -> float:
        return ternary_search(lambda v: np.hypot(x - u, y - v).mean(), y.min(), y.max())

    return ternary_search(minimise_over_y, x.min(), x.max())


def test_geometric_medians_handle_edge_cases(spark):
    rng = np.random.default_rng(5)
    groups = {
        "single": np.array([[3.0, 4.0]]),
        "coinciding": np.tile([7e6, -2e6], (5, 1)),
        "pair": np.array([[0.0, 5e6], [4e6, 0.0]]),
        "in a line": np.array([[n**3, 2.0 * n**3] for n in range(12)]),
        "at a heavy point": np.array(
            [[0.0, 0.0]] * 3 + [[900.0, 0.0], [0.0, 900.0], [-5e6, 5e6]]
        ),
        "two towns": np.concatenate(
            [rng.normal(centre, 400, (200, 2)) for centre in ((0, 3e4), (3e4, 0))]
        ),
        "triangle": np.array([[0.0, 0.0], [1e5, 0.0], [5e4, 9e4]]),
        "with strays": np.concatenate(
            [rng.normal(0, 80, (300, 2)), rng.normal(0, 1e5, (6, 2))]
        ),
    }
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = make_df(spark, "name string, x double, y double", rows)
    medians = geometric_medians(points_df, "name").collect()
    assert sorted(row.name for row in medians) == sorted(groups)
    for name, n_points, x, y, mean_distance in medians:
        points = groups[name]
        assert n_points == len(points)
        assert math.isclose(
            mean_distance, np.hypot(*(points - (x, y)).T).mean(), abs_tol=1e-6
        )
        assert mean_distance <= 1.001 * min_mean_distance(points) + 0.5
