"""SimHash near-duplicate detection using a grid range join on per-segment bit counts.

Each fingerprint is split into segments whose bit counts form the coordinates of a *point*. The
Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance.
Coordinates are unary-encoded, so a point fits in one 64-bit word: each bit records which side of a
*boundary* between adjacent values it lies on, and the Manhattan distance is the number of
differing bits.

To join within distance d, the boundaries are assigned round-robin to d + 1 shifted grids. At most
d boundaries separate two matching points, so they share a cell in at least one grid. Oversized
cells are subdivided the same way using the remaining boundaries, and finally split into tiles.
Within a cell, candidate pairs that pass the Manhattan bound are verified against their
fingerprints. No match is missed, and only a spanning forest is emitted.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from doorgrid.functions.text import ColumnOrName, to_column
from doorgrid.llm.batches import iter_row_slices, iter_text_chunks
from doorgrid.llm.documents import (
    filter_by_decisions,
    text_hash,
    configure_arrow_batch_size,
)
from doorgrid.operators.graph import with_connected_component
from doorgrid.operators.joins import (
    repartition_for_compute,
    skew_aware_lookup_join,
    union_all,
)
from doorgrid.storage.scratch import materialize, materialize_with_cleanup

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_GRIDS = 1_000

_HASHES_PER_PASS = 2**16 - 1
_MEMBERS_PER_SWEEP = 2**14


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return simhash(to_column(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint, component_id, group_size, kept and text_hash for every row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, so all texts
    without words match each other. ``component_id`` is the smallest id in the row's connected
    component, with nulls ordered last. Exactly one row with that id is kept, even if it is
    duplicated. Other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    fingerprints_df = materialize(
        docs.select(
            col(id_col).alias("doc_id"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
            text_hash(text_col),
            monotonically_increasing_id().alias("serial"),
        )
    ).withColumn("claim", struct(isnull("doc_id"), "doc_id", "text_hash", "serial"))
    canonical = F.min("claim").alias("claim")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(canonical, count("*").alias("n"))
    )
    components_df = materialize_with_cleanup(
        lambda: with_connected_component(
            distinct_df, "fingerprint", find_spanning_edges(distinct_df, max_distance)
        )
    )
    groups_df = materialize(
        components_df.groupBy("component")
        .agg(F.min("claim").alias("best"), F.sum("n").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    members_df = components_df.select("fingerprint", "n", "component")
    duplicates_df = materialize(
        skew_aware_lookup_join(
            members_df, groups_df, ["component"], "group_size", "inner"
        )
    )
    canonical = coalesce("best", "claim")
    return skew_aware_lookup_join(
        fingerprints_df, duplicates_df, ["fingerprint"], "n"
    ).select(
        "doc_id",
        "fingerprint",
        canonical["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical["serial"] == col("serial")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the one row per group that ``find_near_duplicates`` keeps, with all columns."""
    decisions_df = find_near_duplicates(
        docs, id_col, text_col, shingle_words, max_distance
    )
    return filter_by_decisions(
        docs, decisions_df.filter(col("group_size") > 1), id_col, text_col
    )


def embed_fingerprints(fingerprints: ColumnOrName, segments: int) -> Column:
    """Map a fingerprint to a point by unary-encoding each segment's bit count in its low bits."""
    width = FINGERPRINT_BITS // segments
    mask = lit((1 << width) - 1).cast("long")

    def encode_segment(start: int) -> Column:
        zeros = width - bit_count(
            shiftrightunsigned(fingerprints, start).bitwiseAND(mask)
        )
        return shiftleft(call_function("shiftright", mask, zeros), start)

    return reduce(
        Column.bitwiseOR, map(encode_segment, range(0, FINGERPRINT_BITS, width))
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = 32,
    cell_limit: int = 4_096,
    max_grids: int = MAX_GRIDS,
) -> DataFrame:
    """Return edges (src, dst) connecting distinct ``fingerprint`` values within ``max_distance``.

    The other parameters only affect performance, never connectivity. More ``segments`` tighten the
    lower bound. Cells with more than ``cell_limit`` points are subdivided while the grid count
    stays within ``max_grids``, then tiled, so no group is much larger than twice ``cell_limit``.
    """
    if segments not in (2, 4, 8, 16, 32) or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "segments must be 2, 4, 8, 16 or 32, and the distance from 0 to 63"
        )
    n_shifts = max_distance + 1
    cell_keys = ["grid", "cell"]
    members_df = fingerprints.select(
        "fingerprint",
        embed_fingerprints("fingerprint", segments).alias("point"),
        lit(0).alias("grid"),
    )
    grids, assigned_dfs = [0], []
    while True:
        grids = [
            subgrid
            for grid_mask in grids
            for subgrid in _shifted_grids(grid_mask, n_shifts)
        ]
        grid_mask = get(lit(np.array(grids, np.uint64).view(np.int64)), "grid")
        first_subgrid = col("grid") * n_shifts
        members_df = materialize(
            members_df.select("fingerprint", "point", "grid")
            .withColumn(
                "grid", explode(sequence(first_subgrid, first_subgrid + max_distance))
            )
            .withColumn("cell", col("point").bitwiseAND(grid_mask))
        )
        oversized_df = materialize(
            members_df.groupBy(*cell_keys).count().filter(col("count") > cell_limit)
        )
        if oversized_df.isEmpty():
            assigned_dfs.append(members_df.withColumn("tile", lit(0)))
            break
        joined_df = skew_aware_lookup_join(members_df, oversized_df, cell_keys, "count")
        assigned_dfs.append(
            joined_df.filter(isnull("count")).withColumn("tile", lit(-len(grids)))
        )
        members_df = joined_df.filter(isnotnull("count"))
        if n_shifts == 1 or len(grids) * n_shifts > max_grids:
            assigned_dfs.append(
                members_df.withColumn("tile", explode(_split_into_tiles(cell_limit)))
            )
            break
    cells_df = (
        repartition_for_compute(union_all(assigned_dfs), *cell_keys, "tile")
        .groupBy(*cell_keys, "tile")
        .agg(collect_list(struct("point", "fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )
    return cells_df.mapInArrow(
        partial(_find_cell_edges, max_distance=max_distance), "src long, dst long"
    )


def _shifted_grids(grid_mask: int, n_shifts: int) -> list[int]:
    """Return one mask per shift, adding every ``n_shifts``-th unused boundary to ``grid_mask``."""
    unused_bits = [
        1 << bit for bit in range(FINGERPRINT_BITS) if not grid_mask >> bit & 1
    ]
    return [grid_mask | sum(unused_bits[shift::n_shifts]) for shift in range(n_shifts)]


def _split_into_tiles(cell_limit: int) -> Column:
    """Hash a cell's rows into buckets and return each row's tile ids.

    There is one tile for every unordered pair of buckets, including each bucket with itself.
    """
    n_buckets = ceil(col("count") / cell_limit)
    bucket = pmod(xxhash64("fingerprint"), n_buckets)
    all_buckets = sequence(lit(0), n_buckets - 1)
    return transform(
        all_buckets,
        lambda other: least(bucket, other) * n_buckets + greatest(bucket, other),
    )


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        largest_first = np.argsort(-sizes, kind="stable")
        for row_slice in iter_row_slices(
            np.append(0, np.cumsum(sizes[largest_first])), _MEMBERS_PER_SWEEP
        ):
            yield _sweep_cells(
                batch["members"].take(largest_first[row_slice]), max_distance
            )


def _sweep_cells(cells: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Find edges within cells by comparing members at increasing offsets.

    ``cells`` must be sorted by descending size. Some pairs span two cells, which is harmless
    because every edge is verified.
    """
    points, fingerprints = (
        field.to_numpy().view(np.uint64) for field in cells.flatten().flatten()
    )
    sizes = cells.value_lengths().to_numpy()
    offsets = np.arange(1, sizes[0])
    ends = np.cumsum(sizes)[np.searchsorted(-sizes, -offsets) - 1]
    roots = np.arange(len(points))
    for offset, end in zip(offsets.tolist(), ends.tolist()):
        manhattan = np.bitwise_count(points[: end - offset] ^ points[offset:end])
        if manhattan.min() <= max_distance:
            matches = np.flatnonzero(manhattan <= max_distance)
            matches = matches[
                np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
                <= max_distance
            ]
            _union_sets(roots, matches, matches + offset)
    non_roots = np.flatnonzero(fingerprints[roots] != fingerprints)
    signed = fingerprints.view(np.int64)
    return pa.record_batch({"src": signed[roots[non_roots]], "dst": signed[non_roots]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place in a union-find forest with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    shingles = chain.from_iterable(_iter_shingles(text, shingle_words))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _HASHES_PER_PASS), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles).view("<i8")[0]


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    """Yield the shingles ending in each text chunk; a text under ``size`` words is one shingle."""
    words = []
    for chunk in iter_text_chunks(text):
        if chunk_words := chunk.lower().split():
            words = words[max(len(words) - size + 1, 0) :] + chunk_words
            yield map(b" ".join, zip(*(words[i:] for i in range(size))))
    if 0 < len(words) < size:
        yield [b" ".join(words)]
