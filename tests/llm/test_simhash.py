"""Tests for SimHash near-duplicate groups against all-pairs fingerprint comparison."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from doorgrid.llm import jobs
from doorgrid.llm.simhash import (
    drop_near_duplicates,
    embed_fingerprints,
    fingerprint,
    find_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, evaluate, make_df, collect_sorted_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def brute_force_similar_pairs(
    fingerprints: dict[int, int], distance: int
) -> list[tuple]:
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]


def test_job_matches_brute_force(spark, sample_dir, sample):
    fingerprints = {n: reference_fingerprint(doc["text"]) for n, doc in sample.items()}
    group_ids = reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, 4)
    )
    assert any(fingerprints[n] != fingerprints[group_ids[n]] for n in fingerprints)
    result_df = jobs.near_duplicate_groups(spark, sample_dir).drop("group_size")
    assert_same_rows(
        result_df,
        [
            (n, f"{fingerprints[n]:016x}", group_ids[n], group_ids[n] == n)
            for n in fingerprints
        ],
    )


def test_fingerprint_includes_shingles_across_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr("doorgrid.llm.batches.SLICE_BYTES", 3)
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcAé   \n", k=length)) for length in range(80)]
    actual = evaluate(spark, fingerprint("text"), "text string", texts)
    assert actual == [signed(reference_fingerprint(text)) for text in texts]


@pytest.mark.parametrize("segments", [2, 8, 32])
def test_embedding_hamming_distance_equals_manhattan_distance_of_bit_counts(
    spark, segments
):
    def count_segment_bits(value):
        return np.array(list(f"{value:064b}"), int).reshape(segments, -1).sum(axis=1)

    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    points = evaluate(
        spark, embed_fingerprints("f", segments), "f long", map(signed, fingerprints)
    )
    for (a, p), (b, q) in zip(
        zip(fingerprints, points), zip(fingerprints[1:], points[1:])
    ):
        manhattan = np.abs(count_segment_bits(a) - count_segment_bits(b)).sum()
        assert ((p ^ q) % 2**64).bit_count() == manhattan <= (a ^ b).bit_count()


@pytest.mark.parametrize(
    ("distance", "options"),
    [
        (4, {}),
        (4, {"cell_limit": 12, "max_grids": 125}),
        (4, {"cell_limit": 20, "max_grids": 1, "segments": 4}),
        (2, {"cell_limit": 10, "max_grids": 9, "segments": 16}),
        (0, {"cell_limit": 10, "segments": 2}),
    ],
)
def test_partitioning_and_tiling_preserve_components(
    spark, many_partitions, distance, options
):
    def flip_bits(value, n_bits, positions):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(200)]
    neighbours = [
        flip_bits(seed, rng.choice([2, 3, 4, 4, 4, 5]), range(64)) for seed in seeds
    ]
    cluster = [flip_bits(seeds[0], 6, range(0, 64, 3)) for _ in range(200)]
    fingerprints = {
        signed(value): value for value in (*seeds, *neighbours, *cluster, 0, 2**64 - 1)
    }
    df = make_df(spark, "fingerprint long", zip(fingerprints))
    edges = collect_sorted_rows(find_spanning_edges(df, distance, **options))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, distance)
    )


def test_deduplicates_edge_case_documents(odd_docs):
    rows = find_near_duplicates(odd_docs).collect()
    expected = [
        (n, signed(reference_fingerprint(text))) for n, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row[2:4] for row in rows if row.group_size > 1} == {(1, 4), (4, 3)}
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([1, 4, 6, 6, None, -7, 8, 2**62])
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
