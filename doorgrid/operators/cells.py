"""Assign cell IDs to points on the equal-area hexagonal grid, the H3 grid, or both."""

from pyspark.sql import DataFrame

from doorgrid.functions.hexgrid import cell_columns
from doorgrid.operators.h3 import with_h3_cells
from doorgrid.registers import EQUAL_AREA, GRIDS, H3


def with_cells(points: DataFrame, grid: str = EQUAL_AREA) -> DataFrame:
    """Add cell IDs for ``lon`` and ``lat`` at resolutions 9, 8 and 7 (null for invalid points).

    The columns are named ``cell_res<n>`` on the equal-area grid and ``h3_res<n>`` on the H3 grid.
    """
    if grid not in GRIDS:
        raise ValueError(f"the grid must be one of {GRIDS}, not {grid!r}")
    if grid != H3:
        points = points.withColumns(cell_columns())
    return points if grid == EQUAL_AREA else with_h3_cells(points)
