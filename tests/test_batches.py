"""Tests that batches are contiguous and evenly sized for any distribution of row positions."""

import math
import random
from itertools import batched

import pytest

from doorgrid.operators import batches
from tests.support import assert_same_rows, make_df

POSITIONS = {
    "none": [],
    "one": [7],
    "fewer than batches": [3, 1, 2],
    "short last batch": list(range(0, 360, 10)),
    "extremes": [-(2**63), -1, 0, 2**63 - 1, *range(2**40, 2**40 + 300)],
    "ever sparser": [n**7 for n in range(400)],
}


@pytest.mark.parametrize("case", POSITIONS)
def test_plan_matches_chunking_sorted_rows(spark, monkeypatch, case):
    monkeypatch.setattr(batches, "BUCKET_BITS", 5)
    positions, n_batches = sorted(POSITIONS[case]), 5
    batch_size = math.ceil(len(positions) / n_batches) or 1
    expected = [
        (
            f"{batch_index + 1:02d}",
            len(batch),
            batch_index * batch_size,
            batch[0],
            batch[-1],
        )
        for batch_index, batch in enumerate(batched(positions, batch_size))
    ]
    random.Random(0).shuffle(positions)
    df = make_df(spark, "file_offset bigint", zip(positions))
    assert_same_rows(batches.plan_batches(df, n_batches=n_batches), expected)


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(0, []), (60, [2] * 30), (101, [3] * 33 + [2])]
)
def test_batches_are_contiguous_and_non_empty(spark, many_partitions, n_rows, sizes):
    offsets = [n**6 - 5 for n in range(n_rows)]
    df = make_df(spark, "file_offset long", [(offset,) for offset in reversed(offsets)])
    labels = [f"{n + 1:02d}" for n, size in enumerate(sizes) for _ in range(size)]
    plan = batches.plan_batches(df)
    expected = [(size, sum(sizes[:n])) for n, size in enumerate(sizes)]
    assert_same_rows(plan.select("n_rows", "n_skip"), expected)
    assert_same_rows(
        df.withColumn("lote", batches.batch_by_position(df)), zip(offsets, labels)
    )
