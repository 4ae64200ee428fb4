"""Tests for sequence packing against tokenizer output, and for lower bounds against brute force."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from doorgrid.llm import jobs
from doorgrid.llm.jobs import WORD_TOKENIZER
from doorgrid.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    chunk_documents,
    lower_bound,
    pack,
)
from doorgrid.llm.tokenizing import tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, pack_token_ids, token_ids
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def reference_pieces(docs, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        ids = [*token_ids(WORD_TOKENIZER, text), 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(chunk), pack_token_ids(chunk))
            )
    return pieces


def count_valid_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def min_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)} | {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(min_bin_count(rest, capacity, candidate) for candidate in candidates)


def make_pieces_df(spark, lengths):
    return make_df(spark, "doc_id long, length long", enumerate(lengths)).selectExpr(
        "*", "0 piece"
    )


def test_job_packs_all_pieces_with_high_utilization(spark, sample_dir, sample):
    rows = jobs.packed_sequences(spark, sample_dir).collect()
    pieces = reference_pieces([(n, doc["text"]) for n, doc in sample.items()], 4096)
    assert_same_rows(
        [row[:5] for row in rows], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    assert (
        count_valid_sequences(rows, 4096)
        <= 1.01 * sum(row.length for row in rows) / 4096 + 1
    )


def test_lower_bound_never_exceeds_optimum_and_is_tighter_than_total_length_bound():
    rng = random.Random(0)
    for _ in range(400):
        capacity = rng.randint(1, 30)
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        n_bins = best_fit_decreasing(lengths, capacity)[0].max() + 1
        assert (
            lower_bound(lengths, capacity)
            <= min_bin_count(lengths.tolist(), capacity)
            <= n_bins
        )
    assert lower_bound(np.array([34] * 20), 100) == 10
    assert lower_bound(np.array([60] * 4 + [45] * 4), 100) == 6


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 7, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [9, 5, 0, 0])


def test_exchanges_reduce_sequence_count_regardless_of_input_order(
    spark, many_partitions
):
    pieces_df = make_pieces_df(spark, random.Random(1).choices(range(15, 55), k=1_200))
    baseline = pack(pieces_df, 100, partition_pieces=100, exchanges=0)
    with_exchanges = pack(pieces_df, 100, partition_pieces=100)
    rows = with_exchanges.pieces.collect()
    certificates = with_exchanges.certificates.collect()
    assert_same_rows([row[:3] for row in rows], pieces_df)
    assert count_valid_sequences(rows, 100) < count_valid_sequences(
        baseline.pieces.collect(), 100
    )
    for certificate in certificates:
        partition_rows = [
            row for row in rows if row.sequence_id >> 32 == certificate.part
        ]
        assert certificate.n_sequences == count_valid_sequences(partition_rows, 100)
        assert certificate.lower_bound == lower_bound(
            np.array([row.length for row in partition_rows]), 100
        )
    assert_same_rows(
        pack(pieces_df.repartition(5), 100, partition_pieces=100).pieces, rows
    )


def test_chunks_packs_and_assembles_edge_case_documents(odd_docs):
    pieces_df = chunk_documents(odd_docs, tokenizer_path(WORD_TOKENIZER), 1, 512)
    colliding_cols = (
        "'own' as serial",
        "'own' as part",
        "'own' as row_no",
        "'replaced' as offset",
    )
    packed_df = pack(pieces_df.selectExpr("*", *colliding_cols), 512).pieces
    rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], reference_pieces(EDGE_CASE_DOCUMENTS, 512)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(rows, 512)
    for row in rows:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        assert row.serial == row.part == row.row_no == "own"


def test_handles_empty_input_and_rejects_invalid_lengths(spark, no_docs):
    assert collect_sorted_rows(jobs.build_sequence_layout(no_docs)) == []
    with pytest.raises(PythonException, match="between 1 and 10"):
        pack(make_pieces_df(spark, [3, None, 11]), 10)
