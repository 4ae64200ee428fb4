"""Tests for the equal-area grid, the H3 grid and polygon operations."""

import json
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from doorgrid.functions import hexgrid
from doorgrid.functions.geo import EARTH_RADIUS_M
from doorgrid.operators.h3 import with_h3_cells
from doorgrid.operators.polygons import covering_cells, with_containing_area
from doorgrid.plans import registers, spatial
from tests.support import (
    assert_same_rows,
    evaluate,
    make_df,
    collect_sorted_rows,
    validate_and_drop_h3,
)

POINT_SCHEMA = "lon double, lat double"
AREA_SCHEMA = "id int, boundary array<struct<lon: double, lat: double>>"
INVALID_POINTS = [
    (0.0, 0.0),
    (None, 1.0),
    (1.0, None),
    (math.nan, 1.0),
    (181.0, 1.0),
    (1.0, -math.inf),
]

# Reference H3 indexes keyed by (lat, lon), taken from public documentation and sample data.
H3_EXAMPLES = {
    (37.7752702151959, -122.418307270836): "8928308280fffff",
    (37.769377, -122.388903): "89283082e73ffff",
    (37.3615593, -122.0553238): "87283472bffffff",
    (40.689167, -74.044444): "8a2a1072b59ffff",
    (45.0, 40.0): "822d57fffffffff",
    (20.0, 123.0): "824b9ffffffffff",
    (-30.05385, -51.15825): "89a901291abffff",
    (-30.10058, -51.21138): "89a9012a3cfffff",
}


def nearest_hexagon(lon: float, lat: float, resolution: int) -> str:
    side = hexgrid.side_length_m(resolution)
    scale = math.cos(math.pi / 12)
    x = EARTH_RADIUS_M * math.radians(lon) * scale / side
    y = EARTH_RADIUS_M * math.sin(math.radians(lat)) / scale / side
    r0 = int(y / 1.5)
    q0 = int(x / math.sqrt(3) - y / 3)
    candidates = [(q, r) for q in range(q0 - 2, q0 + 3) for r in range(r0 - 2, r0 + 3)]
    centres = {(q, r): (math.sqrt(3) * (q + r / 2), 1.5 * r) for q, r in candidates}
    q, r = min(centres, key=lambda cell: math.dist((x, y), centres[cell]))
    return f"{resolution}:{q}:{r}"


@pytest.mark.parametrize("resolution", hexgrid.RESOLUTIONS)
def test_point_maps_to_cell_with_nearest_centre(spark, resolution):
    random_points = np.random.default_rng(resolution).uniform(
        (-180, -90), (180, 90), (3000, 2)
    )
    points = [
        *map(tuple, random_points.tolist()),
        (180.0, 90.0),
        (-180.0, -90.0),
        (0.0, 1e-9),
    ]
    cells = evaluate(
        spark, hexgrid.cell_of(resolution), POINT_SCHEMA, points + INVALID_POINTS
    )
    expected = [nearest_hexagon(*point, resolution) for point in points]
    assert cells == expected + [None] * len(INVALID_POINTS)


def test_h3_matches_published_indexes(spark):
    points = make_df(spark, "lat double, lon double", H3_EXAMPLES)
    for row in with_h3_cells(points, [2, 7, 9, 10]).collect():
        index = H3_EXAMPLES[row.lat, row.lon]
        assert row[f"h3_res{int(index[1], 16)}"] == index


def test_h3_returns_null_cells_for_invalid_points(spark):
    cells = with_h3_cells(make_df(spark, POINT_SCHEMA, INVALID_POINTS)).drop(
        "lon", "lat"
    )
    assert_same_rows(cells, [(None, None, None)] * len(INVALID_POINTS))


def test_h3_cells_tile_the_globe_across_faces_and_pentagons(spark):
    """Evenly spaced points must cover every cell, and each cell must be spatially compact."""
    n = 300_000
    spiral = spark.range(n).selectExpr(
        "pmod(id * 137.50776405003785d, 360) - 180 as lon",
        f"degrees(asin((2 * id + 1) / {n} - 1)) as lat",
    )
    indexed = with_h3_cells(spiral, [1, 2]).toArrow()
    lon = np.radians(indexed["lon"])
    lat = np.radians(indexed["lat"])
    vectors = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    for resolution in (1, 2):
        indices_by_cell = defaultdict(list)
        for i, cell in enumerate(indexed[f"h3_res{resolution}"].to_pylist()):
            indices_by_cell[cell].append(i)
        assert len(indices_by_cell) == 2 + 120 * 7**resolution
        mean_radius = 2 / math.sqrt(len(indices_by_cell))
        for points in (vectors[indices] for indices in indices_by_cell.values()):
            assert (
                np.linalg.norm(points - points.mean(axis=0), axis=1).max()
                < 1.4 * mean_radius
            )


def test_h3_cell_ids_preserves_census_rows(spark, village_dir):
    cells = {
        row[0]: row[1:] for row in spatial.h3_cell_ids(spark, village_dir).collect()
    }
    assert cells.pop(7) == cells.pop(8) == (None, None, None)
    assert sorted(cells) == [1, 2, 3, 4, 5, 6, 9]
    for ids in cells.values():
        assert all(
            re.fullmatch(f"8{n}[0-9a-f]{{13}}", cell) for n, cell in zip("987", ids)
        )


def test_family_coordinates_match_across_grids(spark, village_dir):
    geocoded = validate_and_drop_h3(registers.geolocate_family(spark, village_dir))
    points = geocoded.drop(*hexgrid.cell_columns())
    assert_same_rows(
        registers.geolocate_family_h3(spark, village_dir), with_h3_cells(points)
    )


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    return [
        {"lon": float(lon), "lat": float(lat)} for lon, lat in (*vertices, vertices[0])
    ]


CONCAVE_RING = make_ring((1, 1), (2, 1), (2, 2), (1.5, 1.3), (1, 2))


def test_points_in_concave_and_overlapping_areas(spark):
    overlapping = make_ring((1.8, 1), (3, 1), (1.8, 1.5))
    areas = make_df(spark, AREA_SCHEMA, [(2, CONCAVE_RING), (1, overlapping), (3, [])])
    cases = [
        (1.1, 1.3, 2),
        (1.5, 1.6, None),
        (1.9, 1.7, 2),
        (1.9, 1.1, 1),
        (0.9, 1.3, None),
    ]
    cases += [(*point, None) for point in INVALID_POINTS]
    points = make_df(spark, POINT_SCHEMA, [case[:2] for case in cases])
    assert_same_rows(with_containing_area(points, areas, "id", "found"), cases)


def test_covering_cells_returns_cells_with_centre_in_polygon(spark):
    areas = make_df(spark, AREA_SCHEMA, [(2, CONCAVE_RING)])
    grid = spark.range(150 * 150).selectExpr("id % 150 - 50 as q", "id div 150 as r")
    x, y = hexgrid.cell_centre(grid.q, grid.r, 7)
    centres = grid.withColumns({"lon": hexgrid.x_to_lon(x), "lat": hexgrid.y_to_lat(y)})
    expected = (
        with_containing_area(centres, areas, "id", "found")
        .dropna()
        .select("found", "q", "r")
    )
    assert expected.count() > 1000
    assert_same_rows(covering_cells(areas, "id", 7), expected)


def test_geojson_has_one_closed_ring_per_cell(spark, village_dir, tmp_path):
    vertices = collect_sorted_rows(
        spatial.export_cell_polygons(spark, village_dir, str(tmp_path))
    )
    files = tmp_path.glob("geojson/*/part-*")
    lines = [line for file in files for line in file.read_text().splitlines()]
    written = []
    for feature in map(json.loads, lines):
        (ring,) = feature["geometry"]["coordinates"]
        assert len(ring) == 7 and ring[0] == ring[-1]
        count = feature["properties"]["n_addresses"]
        written += [(feature["id"], n, *ring[n], count) for n in range(6)]
    assert_same_rows(written, vertices)
