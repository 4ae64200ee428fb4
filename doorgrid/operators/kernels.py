"""The few steps that run as Python inside tasks, each on a bounded piece of data.

They are sent to the executors with the task, so the package needn't be installed there.
"""

import heapq
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 100
_MAX_ELLIPSE_STEPS = 200


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers (SplitMix64)."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def local_components(
    edges: Iterator[pa.RecordBatch],
    seed: int,
    batches_per_chunk: int | None = _BATCHES_PER_CHUNK,
) -> Iterator[pa.RecordBatch]:
    """For each node of a chunk of edges, the node of lowest random priority that it reaches."""
    while chunk := list(islice(edges, batches_per_chunk)):
        table = pa.Table.from_batches(chunk)
        ends = np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()])
        priority, first, rank = np.unique(
            splitmix64(ends, seed).view(np.int64),
            return_index=True,
            return_inverse=True,
        )
        root = np.arange(len(priority))
        pairs = rank.reshape(2, -1)
        while (pairs[0] != pairs[1]).any():
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            pairs = root[pairs]
        nodes = ends[first]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priority[root]}
        )


def relax_hop_distances(tile: pa.Table, moves: list[tuple[int, int]]) -> pa.Table:
    """The cells of a tile that a path within it brings closer to a source, or to a smaller one."""
    best = {
        (row["q"], row["r"]): (row["hops"], row["source"]) for row in tile.to_pylist()
    }
    queue = sorted(
        (reach, cell) for cell, reach in best.items() if reach[0] is not None
    )
    improved = {}
    while queue:
        (hops, source), (q, r) = heapq.heappop(queue)
        offer = (hops + 1, source)
        for cell in ((q + dq, r + dr) for dq, dr in moves):
            if cell in best and (best[cell][0] is None or offer < best[cell]):
                best[cell] = improved[cell] = offer
                heapq.heappush(queue, (offer, cell))
    schema = tile.select(["q", "r", "hops", "source"]).schema
    rows = [dict(zip(schema.names, cell + offer)) for cell, offer in improved.items()]
    return pa.Table.from_pylist(rows, schema)


def weighted_medians(groups: pa.Array) -> pa.Array:
    """For each list of (x, y, weight), its geometric median and a floor for the mean distance.

    The ellipsoid method shrinks an ellipse that is known to hold the median. It needs no special
    care where points coincide, and the ellipse's width bounds the remaining error.
    """
    points, n = groups.flatten(), len(groups)
    group = np.repeat(np.arange(n), groups.value_lengths().to_numpy())
    xy = np.stack([points.field("x").to_numpy(), points.field("y").to_numpy()], axis=1)
    weight = points.field("weight").to_numpy()
    share = weight / np.bincount(group, weight, n)[group]

    def mean(vectors: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(group, share * axis, n) for axis in vectors.T], axis=1
        )

    def cost_and_slope(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        away = at[group] - xy
        distance = np.hypot(*away.T)[:, None]
        return mean(distance)[:, 0], mean(away / np.maximum(distance, 1e-12))

    centre = mean(xy)
    best = centre.copy()
    best_cost = cost_and_slope(centre)[0]
    floor = np.zeros(n)
    shape = best_cost[:, None, None] * np.eye(2)
    for _ in range(_MAX_ELLIPSE_STEPS):
        cost, slope = cost_and_slope(centre)
        best[cost < best_cost] = centre[cost < best_cost]
        normal = np.einsum("gij,gi->gj", shape, slope)
        width = np.hypot(*normal.T)
        best_cost = np.minimum(best_cost, cost)
        floor = np.maximum(floor, cost - width)
        unsettled = best_cost - floor > 1e-5 * best_cost + 0.01
        if not unsettled.any():
            break
        normal *= (unsettled / np.maximum(width, 1e-300))[:, None]
        step = np.einsum("gij,gj->gi", shape, normal)
        centre -= step / 3
        shape = (
            shape * 2 / 3**0.5
            + (2 / 3 - 2 / 3**0.5) * step[:, :, None] * normal[:, None, :]
        )
    return pa.StructArray.from_arrays([*best.T.copy(), floor], ["x", "y", "floor"])


def trigram_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    """For pairs of lines of three characters or more, the share of trigrams that both have."""
    n_pairs = len(left)
    texts = left.to_pylist() + right.to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    line = np.repeat(np.arange(len(texts)), [len(text) - 2 for text in texts])
    starts = np.arange(len(line)) + 2 * line
    packed = letters[starts] << 42 | letters[starts + 1] << 21 | letters[starts + 2]
    trigram = pa.array(packed).dictionary_encode().indices.to_numpy().astype(np.int64)
    entries = np.sort((line % n_pairs << 32 | trigram) << 1 | line // n_pairs)

    def distinct_per_pair(values: np.ndarray) -> np.ndarray:
        return np.bincount(entries[np.diff(values, prepend=-1) > 0] >> 33)

    in_each = distinct_per_pair(entries)
    in_either = distinct_per_pair(entries >> 1)
    return pa.array((in_each - in_either) / in_either)
