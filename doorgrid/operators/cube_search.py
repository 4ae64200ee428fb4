"""Executor-side step of ``operators.nearby``: match query points to one cube's bounding boxes.

Distances are Euclidean, in metres. The module is pickled by value and shipped with each task.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE_M = 1e-6

_POINTS_PER_TILE = 64


class Tile(NamedTuple):
    """Distance matrices between a chunk of query points (rows) and candidate boxes (columns).

    ``near`` and ``far`` are lower and upper bounds on the distance to a box's targets, and
    ``first`` is the distance to its target with the smallest ID. ``bound`` is each point's search
    limit: either a target is known to lie within it, or targets beyond it are not needed.
    """

    near: np.ndarray
    first: np.ndarray
    far: np.ndarray
    bound: np.ndarray
    can_open: np.ndarray
    weight: np.ndarray
    label: np.ndarray


# Maps a tile and radii to two masks: pairs to emit, and pairs whose box must be expanded.
PruningRule = Callable[[Tile, Sequence[float]], tuple[np.ndarray, np.ndarray]]


def nearest_and_counts(
    tile: Tile, radii: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Emit nearest-neighbour candidates, and expand their boxes and any that straddle a radius."""
    is_candidate = tile.near <= tile.bound[:, None] + TOLERANCE_M
    expand_mask = is_candidate & tile.can_open
    for radius in radii if tile.can_open.any() else ():
        expand_mask |= tile.can_open & (tile.near <= radius) & (radius < tile.far)
    return is_candidate, expand_mask


def one_per_label(tile: Tile, radii: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Emit one target per label within the radius, and expand boxes that may still contain one."""
    (radius,) = radii
    in_radius = tile.first <= radius
    labels, label_idx = np.unique(tile.label, return_inverse=True)
    point_idx, box_idx = np.nonzero(in_radius)
    selected_boxes = np.full((len(in_radius), len(labels)), -1)
    selected_boxes[point_idx, label_idx[box_idx]] = box_idx
    emit_mask = selected_boxes[:, label_idx] == np.arange(len(label_idx))
    return emit_mask, tile.can_open & (tile.near <= radius) & ~in_radius


def search(
    batches: Iterator[pa.RecordBatch],
    point: Sequence[str],
    rule: PruningRule,
    radii: Sequence[float],
) -> Iterator[pa.RecordBatch]:
    """Yield the point-box pairs selected by ``rule``.

    Input must be sorted by ``group``, with boxes before query points. Only one group's boxes are
    buffered between batches. The first pair for each query point holds its ``counts``: the number
    of targets within each radius, excluding boxes marked for expansion.
    """
    buffered_boxes = []
    for batch in batches:
        search_batch = _SearchBatch(pa.concat_batches([*buffered_boxes, batch]))
        results = [
            search_batch.pairs(point_idx, box_idx, rule, radii)
            for point_idx, box_idx in search_batch.tiles(radii)
        ]
        buffered_boxes = [search_batch.last_boxes()]
        if results:
            point_idx, box_idx, bound, expand_mask, counts = map(
                np.concatenate, zip(*results)
            )
            target = search_batch.batch.select(
                ["id", "lon", "lat", "x", "y", "z"]
            ).take(box_idx)
            offsets = np.arange(len(point_idx) + 1, dtype=np.int32) * len(radii)
            yield pa.record_batch(
                {
                    **{
                        name: search_batch.batch[name].take(point_idx) for name in point
                    },
                    "target": target.to_struct_array(),
                    "bound": bound,
                    "opens": expand_mask,
                    "counts": pa.ListArray.from_arrays(offsets, counts.ravel()),
                }
            )


class _SearchBatch:
    """A record batch of bounding boxes and query points, accessed by row index."""

    def __init__(self, batch: pa.RecordBatch):
        def to_numpy(name: str) -> np.ndarray:
            return batch[name].to_numpy(zero_copy_only=False)

        self.batch = batch
        self._at, self._low, self._high = (
            np.stack([to_numpy(prefix + axis) for axis in "xyz"])
            for prefix in ("", "low_", "high_")
        )
        self._can_open = (self._high - self._low).sum(axis=0) >= TOLERANCE_M
        self._bound = to_numpy("bound")
        self._weight = to_numpy("weight")
        self._label = batch["id"].dictionary_encode("encode").indices.to_numpy()
        group_ids = to_numpy("group")
        group_starts = np.flatnonzero(np.r_[True, group_ids[1:] != group_ids[:-1]])
        query_starts = group_starts + np.add.reduceat(
            ~to_numpy("is_query"), group_starts, dtype=int
        )
        self._groups = list(
            zip(group_starts, query_starts, [*group_starts[1:], len(batch)])
        )

    def last_boxes(self) -> pa.RecordBatch:
        group_start, query_start, _ = self._groups[-1]
        return self.batch[group_start:query_start]

    def tiles(self, radii: Sequence[float]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices for each chunk of query points and the boxes in range of its extent."""
        for group_start, query_start, group_end in self._groups:
            coords, low, high = (
                x[:, group_start:query_start] for x in (self._at, self._low, self._high)
            )
            for tile_start in range(query_start, group_end, _POINTS_PER_TILE):
                point_idx = np.arange(
                    tile_start, min(tile_start + _POINTS_PER_TILE, group_end)
                )
                tile_min = self._at[:, point_idx].min(axis=1, keepdims=True)
                tile_max = self._at[:, point_idx].max(axis=1, keepdims=True)
                upper_bound = _vector_norm(
                    np.maximum(coords - tile_min, tile_max - coords)
                ).min()
                limit = (
                    max([min(upper_bound, self._bound[point_idx].max()), *radii])
                    + TOLERANCE_M
                )
                in_range = (
                    _vector_norm(np.maximum(low - tile_max, tile_min - high).clip(0))
                    <= limit
                )
                if in_range.any():
                    yield point_idx, group_start + np.flatnonzero(in_range)

    def pairs(
        self,
        point_idx: np.ndarray,
        box_idx: np.ndarray,
        rule: PruningRule,
        radii: Sequence[float],
    ) -> tuple[np.ndarray, ...]:
        """Return the point index, box index, bound, expand flag and counts of each selected pair."""
        tile = self._tile(point_idx, box_idx)
        emit_mask, expand_mask = rule(tile, radii)
        counts = np.zeros((len(point_idx), len(radii)), np.int64)
        for i, radius in enumerate(radii):
            counts[:, i] = np.einsum(
                "ij,j", (tile.first <= radius) & ~expand_mask, tile.weight
            )
        keep_mask = emit_mask | expand_mask
        keep_mask[np.arange(len(point_idx)), tile.first.argmin(axis=1)] |= counts.any(
            1
        ) & ~keep_mask.any(1)
        row, column = np.nonzero(keep_mask)
        counts = counts[row] * (np.diff(row, prepend=-1) > 0)[:, None]
        return (
            point_idx[row],
            box_idx[column],
            tile.bound[row],
            expand_mask[row, column],
            counts,
        )

    def _tile(self, point_idx: np.ndarray, box_idx: np.ndarray) -> Tile:
        origin = self._at[:, point_idx, None]
        can_expand = self._can_open[box_idx]
        min_dist = first_dist = max_dist = _vector_norm(
            self._at[:, None, box_idx] - origin
        )
        if can_expand.any():
            below = self._low[:, None, box_idx] - origin
            above = origin - self._high[:, None, box_idx]
            min_dist = _vector_norm(np.maximum(below, above).clip(0))
            max_dist = _vector_norm(np.minimum(below, above))
        bound = np.minimum(self._bound[point_idx], first_dist.min(axis=1))
        return Tile(
            min_dist,
            first_dist,
            max_dist,
            bound,
            can_expand,
            self._weight[box_idx],
            self._label[box_idx],
        )


def _vector_norm(vectors: np.ndarray) -> np.ndarray:
    x, y, z = vectors
    return np.sqrt(x * x + y * y + z * z)
