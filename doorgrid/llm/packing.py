"""Sequence packing with best-fit decreasing and optimality certificates.

Document chunks (pieces) are distributed round-robin across bounded-size partitions with the same
length distribution, and each partition is packed independently. Dual-feasible functions give a
lower bound on a partition's sequence count; a packing that reaches it is certified optimal. The
remaining partitions are paired, and each pair repacks the pieces of its partially filled sequences.
"""

import math
import uuid
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from doorgrid.llm.batches import to_binary_array, to_bytes_and_offsets
from doorgrid.llm.documents import select_id_and_text
from doorgrid.llm.tokenizing import TOKEN_ID_DTYPE, encode_batches, broadcast_encoder
from doorgrid.operators.joins import broadcast_if_small
from doorgrid.operators.ordering import with_row_numbers
from doorgrid.storage.scratch import materialize

_PLAN_SCHEMA = "row_no long, serial long, length long, part long, bin long, offset long, bound long"
_MAX_THRESHOLDS = 512
_MAX_STEPS = 32


class PackingResult(NamedTuple):
    """The ``pieces`` with their sequence assignments, and one ``certificates`` row per partition.

    A certificate has ``part``, ``n_pieces``, ``n_sequences``, ``lower_bound`` and ``is_optimal``.
    """

    pieces: DataFrame
    certificates: DataFrame


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Each output row has ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the
    document, its ``length``, and its token ``ids`` as a binary value of little-endian uint32s. A
    null or empty text yields only the end id. Duplicate rows and null ids are preserved; other
    columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, encoded in encode_batches(batches, encoder, end_id):
            data, offsets = to_bytes_and_offsets(encoded)
            offsets //= TOKEN_ID_DTYPE.itemsize
            n_pieces = -(np.diff(offsets) // -capacity)
            doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
            piece_index = (
                np.arange(len(doc_index)) - (np.cumsum(n_pieces) - n_pieces)[doc_index]
            )
            boundaries = np.append(
                offsets[doc_index] + piece_index * capacity, offsets[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": np.diff(boundaries),
                    "ids": to_binary_array(data, boundaries * TOKEN_ID_DTYPE.itemsize),
                }
            )

    texts_df = select_id_and_text(docs, id_col, text_col)
    schema = f"doc_id {texts_df.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts_df.mapInArrow(chunk_batches, schema)


def pack(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    partition_pieces: int = 65_536,
    exchanges: int = 3,
) -> PackingResult:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Every ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced; all others are preserved. Ties in length are broken by ``keys``, so the
    result doesn't depend on the input partitioning. Duplicate rows are assigned separately. Up to
    ``exchanges`` repacking rounds are run, while at least two partitions have an optimality gap.
    """
    row_id_col = f"serial_{uuid.uuid4().hex}"
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    n_partitions = max(1, math.ceil(indexed_df.count() / partition_pieces))
    lengths_df = indexed_df.select(
        col(row_id_col).alias("serial"),
        col("length").cast("long"),
        struct(*keys).alias("key"),
    )
    plan_df = materialize(
        with_row_numbers(lengths_df, [], ["length", "key", "serial"])
        .select(
            "row_no", "serial", "length", (col("row_no") % n_partitions).alias("part")
        )
        .groupBy("part")
        .applyInArrow(lambda table: _pack_partition(table, capacity), _PLAN_SCHEMA)
    )
    for seed in range(exchanges):
        uncertified_df = _build_certificates(plan_df).filter(~col("is_optimal"))
        if n_partitions < 2 or uncertified_df.count() < 2:
            break
        plan_df = _run_exchange_round(plan_df, uncertified_df, capacity, seed)
    assignments_df = plan_df.select(
        col("serial").alias(row_id_col),
        (shiftleft("part", 32) + col("bin")).alias("sequence_id"),
        "offset",
    )
    return PackingResult(
        indexed_df.join(assignments_df, row_id_col).drop(row_id_col),
        _build_certificates(plan_df),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    token_ids = aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences_df = packed_df.groupBy("sequence_id").agg(members)
    return sequences_df.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first into the fullest bin that fits; return their bins and offsets."""
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_bins, new_bin_ids = [], count()
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        index = bisect_left(open_bins, (length,))
        free_space, bin_id = (
            open_bins.pop(index)
            if index < len(open_bins)
            else (capacity, next(new_bin_ids))
        )
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the tightest lower bound on the bin count given by the dual-feasible functions."""
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        -int(new_sizes @ counts // -new_capacity)
        for new_sizes, new_capacity in iter_dual_feasible_transforms(sizes, capacity)
    )


def iter_dual_feasible_transforms(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield transformed (sizes, capacity) pairs under which every feasible bin stays feasible.

    The transforms are the identity, the Fekete-Schepers step functions, the Martello-Toth
    threshold functions, and the Carlier-Clautiaux-Moukrim rounding functions.
    """
    yield sizes, capacity
    for k in range(1, _MAX_STEPS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        yield np.where(remainder == 0, sizes * k, steps * capacity), capacity * k
    thresholds = np.unique(np.minimum(sizes, capacity + 1 - sizes))
    thresholds = thresholds[2 * thresholds <= capacity]
    for k in thresholds[:: len(thresholds) // _MAX_THRESHOLDS + 1].tolist():
        yield np.select([sizes > capacity - k, sizes >= k], [capacity, sizes]), capacity
        units_per_bin = capacity // k
        large = 2 * (units_per_bin - (capacity - sizes) // k)
        small = 2 * (sizes // k)
        rounded = np.select(
            [2 * sizes > capacity, 2 * sizes < capacity], [large, small], units_per_bin
        )
        yield rounded, 2 * units_per_bin


def _build_certificates(plan_df: DataFrame) -> DataFrame:
    totals_df = plan_df.groupBy("part").agg(
        F.count("*").alias("n_pieces"),
        (F.max("bin") + 1).alias("n_sequences"),
        F.max("bound").alias("lower_bound"),
    )
    return totals_df.withColumn("is_optimal", col("n_sequences") == col("lower_bound"))


def _run_exchange_round(
    plan_df: DataFrame, uncertified_df: DataFrame, capacity: int, seed: int
) -> DataFrame:
    """Randomly pair the partitions that have an optimality gap and repack each pair.

    The unpartitioned window only processes one row per uncertified partition.
    """
    row_number = F.row_number().over(Window.orderBy(xxhash64("part", lit(seed))))
    pairs_df = uncertified_df.select("part", ceil(row_number / 2).alias("pair"))
    pairs_df = broadcast_if_small(materialize(pairs_df))
    pair_groups = plan_df.join(pairs_df, "part").groupBy("pair")
    repacked_df = pair_groups.applyInArrow(
        lambda table: _repack_partition_pair(table, capacity), _PLAN_SCHEMA
    )
    return materialize(
        repacked_df.unionByName(plan_df.join(pairs_df, "part", "left_anti"))
    )


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by("row_no")
    lengths = pieces["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have a length between 1 and {capacity}")
    part_ids = pieces["part"].to_numpy()
    return _build_plan_rows(
        pieces, part_ids, *best_fit_decreasing(lengths, capacity), capacity
    )


def _repack_partition_pair(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack the partially filled bins of two partitions together, unless that needs more bins.

    The first partition receives the fullest new bins, up to the number of pieces it contributed.
    Even if no bin is saved, this consolidates free space in the second for the next round.
    """
    pieces = pieces.drop_columns("pair").sort_by("row_no")
    columns = ("length", "part", "bin", "offset")
    lengths, part_ids, bins, offsets = (
        pieces[name].to_numpy().copy() for name in columns
    )
    bins = np.unique(part_ids << 32 | bins, return_inverse=True)[1]
    has_free_space = np.bincount(bins, lengths) < capacity
    to_repack = np.flatnonzero(has_free_space[bins])
    new_bins, offsets[to_repack] = best_fit_decreasing(lengths[to_repack], capacity)
    if new_bins.max() + 1 > has_free_space.sum():
        return pieces
    fullest_first = np.argsort(
        -np.bincount(new_bins, lengths[to_repack]), kind="stable"
    )
    first_part_quota = (part_ids[to_repack] == part_ids.min()).sum()
    first_part_bins = fullest_first[
        np.cumsum(np.bincount(new_bins)[fullest_first]) <= first_part_quota
    ]
    part_ids[to_repack] = np.where(
        np.isin(new_bins, first_part_bins), part_ids.min(), part_ids.max()
    )
    bins[to_repack] = len(has_free_space) + new_bins
    return _build_plan_rows(pieces, part_ids, bins, offsets, capacity)


def _build_plan_rows(
    pieces: pa.Table,
    part_ids: np.ndarray,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Build plan rows, renumbering each partition's bins from 0 and adding its lower bound."""
    lengths = pieces["length"].to_numpy()
    bounds = np.empty_like(bins)
    for part_id in np.unique(part_ids):
        mask = part_ids == part_id
        bins[mask] = np.unique(bins[mask], return_inverse=True)[1]
        bounds[mask] = lower_bound(lengths[mask], capacity)
    passthrough_cols = {name: pieces[name] for name in ("row_no", "serial", "length")}
    return pa.table(
        {
            **passthrough_cols,
            "part": part_ids,
            "bin": bins,
            "offset": offsets,
            "bound": bounds,
        }
    )
