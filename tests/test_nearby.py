"""Tests for neighbour search and density clustering against brute-force pairwise results."""

import math

import numpy as np
import pytest

from doorgrid.analysis.clusters import find_density_clusters
from doorgrid.functions.geo import EARTH_RADIUS_M
from doorgrid.operators import nearby
from tests.support import assert_same_rows, make_df


@pytest.fixture(params=["roomy", "crowded"])
def cube_limits(request, monkeypatch, set_conf):
    """Use default limits, or low ones that force cubes to split, shard and span Arrow batches."""
    if request.param == "crowded":
        monkeypatch.setattr(nearby, "MAX_LISTED_POINTS", 32)
        monkeypatch.setattr(nearby, "QUERIES_PER_SHARE", 100)
        set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "70")


def generate_points(seed: int, n: int) -> np.ndarray:
    """Generate dense and sparse clusters, duplicates, antimeridian and polar points, and outliers."""
    rng = np.random.default_rng(seed)
    groups = [
        rng.normal((-50, -10), 0.0002, (n, 2)),
        rng.normal((-50, -10), 0.006, (n, 2)),
        np.tile((-50.003, -10.001), (5, 1)),
        rng.normal((180, 30), 0.003, (n // 4, 2)),
        rng.uniform((-180, 89.995), (180, 90), (n // 4, 2)),
        rng.uniform((-180, -90), (180, 90), (10, 2)),
    ]
    points = np.concatenate(groups)
    points[:, 0] = (points[:, 0] + 180) % 360 - 180
    return points


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    (lon1, lat1), (lon2, lat2) = (
        np.radians(left).T[:, :, None],
        np.radians(right).T[:, None, :],
    )
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def make_points_df(spark, id_col: str, points: np.ndarray):
    """Build a DataFrame of points with ids from 0, plus one invalid point with id -1."""
    rows = [(n, *point) for n, point in enumerate(points.tolist())] + [
        (-1, math.nan, None)
    ]
    return make_df(spark, f"{id_col} long, lon double, lat double", rows)


@pytest.mark.parametrize("within_m", [300, math.inf])
def test_nearest(spark, cube_limits, within_m):
    queries = generate_points(1, 200)
    targets = generate_points(2, 400)
    input_dfs = make_points_df(spark, "home", queries), make_points_df(
        spark, "target", targets
    )
    actual = nearby.with_nearest(*input_dfs, "target", within_m=within_m)
    expected = [
        (
            (n, int(row.argmin()), float(row.min()))
            if row.min() <= within_m
            else (n, None, None)
        )
        for n, row in enumerate(pairwise_distances(queries, targets))
    ]
    assert_same_rows(actual.drop("lon", "lat"), [*expected, (-1, None, None)])


def test_nearest_matches_only_within_join_key(spark):
    queries = make_df(
        spark, "ano int, lon double, lat double", [(1, 5.0, 5.0), (3, 5.0, 5.0)]
    )
    schools = [(1, "b", 5.0, 6.0), (1, "a", 5.0, 6.0), (2, "c", 5.0, 5.0)]
    targets = make_df(spark, "ano int, school string, lon double, lat double", schools)
    actual = nearby.with_nearest(queries, targets, "school", keys=["ano"])
    assert_same_rows(actual.select("ano", "school"), [(1, "a"), (3, None)])


def test_counts_within_radii(spark, cube_limits):
    queries = generate_points(3, 200)
    targets = generate_points(4, 400)
    radii = {"close": 30, "walk": 800}
    input_dfs = make_points_df(spark, "home", queries), make_points_df(
        spark, "id", targets
    )
    actual = nearby.with_counts_within(*input_dfs, radii)
    distances_in_range = (
        row[row <= 800].tolist() for row in pairwise_distances(queries, targets)
    )
    expected = [
        (n, sum(distance <= 30 for distance in row), len(row), min(row, default=None))
        for n, row in enumerate(distances_in_range)
    ]
    assert_same_rows(actual.drop("lon", "lat"), [*expected, (-1, 0, 0, None)])


def test_density_clusters(spark, cube_limits):
    points = np.random.default_rng(0).permutation(generate_points(5, 400))
    is_neighbour = pairwise_distances(points, points) <= 100
    is_core = is_neighbour.sum(axis=1) >= 5
    labels = np.where(is_core, np.arange(len(points)), np.inf)
    for _ in range(100):
        labels = np.where(is_neighbour & is_core, labels, np.inf).min(axis=1)
    kinds = np.select(
        [is_core, np.isfinite(labels)], ["core", "border"], "noise"
    ).tolist()
    expected = [
        (n, kind, None if kind == "noise" else int(labels[n]))
        for n, kind in enumerate(kinds)
    ]
    assert {kind for _, kind, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        find_density_clusters(make_points_df(spark, "code_address", points)), expected
    )


def test_shuffled_query_count_stays_bounded_with_many_targets(spark, monkeypatch):
    original_by_cube = nearby._by_cube
    shuffled_counts = []

    def spy_by_cube(queries_df, *args):
        shuffled_counts.append(queries_df.count())
        return original_by_cube(queries_df, *args)

    monkeypatch.setattr(nearby, "MAX_LISTED_POINTS", 1_000)
    monkeypatch.setattr(nearby, "_by_cube", spy_by_cube)
    rng = np.random.default_rng(5)
    queries, targets = (
        rng.uniform((-60, -25), (-40, -5), (n, 2)) for n in (500, 3_000)
    )
    input_dfs = make_points_df(spark, "home", queries), make_points_df(
        spark, "target", targets
    )
    actual = nearby.with_nearest(*input_dfs, "target")
    nearest = pairwise_distances(queries, targets).argmin(axis=1).tolist()
    assert_same_rows(actual.select("home", "target"), [*enumerate(nearest), (-1, None)])
    assert sum(shuffled_counts) < 1.75 * len(queries)
