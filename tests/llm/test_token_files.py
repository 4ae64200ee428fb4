"""Round-trip tests for writing and reading token shards."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from doorgrid.llm import jobs
from doorgrid.llm.jobs import WORD_TOKENIZER
from doorgrid.llm.token_files import (
    TRAILER_FORMAT,
    ShardReader,
    read_tokens,
    write_tokens,
)
from doorgrid.llm.tokenizing import tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, pack_token_ids, token_ids
from tests.support import assert_same_rows, collect_sorted_rows


def write(docs, output_dir, end_id=1, **options):
    return write_tokens(
        docs, str(output_dir), tokenizer_path(WORD_TOKENIZER), end_id, **options
    )


def test_job_round_trip_matches_tokenizer_output(spark, sample_dir, sample, tmp_path):
    ids = {
        n: [*token_ids(WORD_TOKENIZER, sample[n]["text"]), 1] for n in sorted(sample)
    }
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (n, offset, len(ids[n]), zlib.crc32(pack_token_ids(ids[n])))
        for n, offset in zip(ids, offsets)
    ]
    assert_same_rows(jobs.stored_tokens(spark, sample_dir, str(tmp_path)), expected)
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.planes"))
    assert total_bytes < 2 * sum(map(len, ids.values()))


@pytest.mark.parametrize(("plane_bits", "end_id"), [(1, 1), (8, 70_000)])
def test_edge_case_documents_round_trip_in_id_order(
    spark, odd_docs, tmp_path, plane_bits, end_id
):
    output_dir = tmp_path / "a folder é"
    write(odd_docs, output_dir, end_id, plane_bits=plane_bits, chunk_ids=1_001)
    rows = sorted(
        read_tokens(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (n, pack_token_ids([*token_ids(WORD_TOKENIZER, t), end_id]))
        for n, t in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -7,
        1,
        2,
        3,
        4,
        4,
        5,
        6,
        6,
        8,
        2**62,
    ]
    assert [row.start for row in rows[1:]] == list(
        accumulate(row.n_tokens for row in rows[:-1])
    )


def test_writer_rolls_over_shards_and_range_read_prunes_them(spark, tmp_path):
    n_docs = 3 * spark.sparkContext.defaultParallelism
    docs = spark.range(n_docs).selectExpr(
        "id as doc_id", "rpad('a b', 1100000) as text"
    )
    manifest = write(docs, tmp_path, shard_ids=1).collect()
    assert len(manifest) == n_docs
    for entry in manifest:
        if entry.first_id not in (1, 2):
            (tmp_path / entry.shard).write_bytes(b"damaged on purpose")
    result_df = read_tokens(spark, str(tmp_path), between=(1, 2)).drop("ids")
    assert collect_sorted_rows(result_df) == [(1, 3, 3), (2, 6, 3)]


def test_shard_stores_planes_separately_and_supports_random_access(spark, tmp_path):
    text = "the quick brown fox jumps over the lazy dog " * 5
    ids = np.array([*token_ids(WORD_TOKENIZER, text), 1])
    (entry,) = write(documents(spark, [(1, text)]), tmp_path, chunk_ids=8).collect()
    data = (tmp_path / entry.shard).read_bytes()
    *layout, index_offset, _, _ = struct.unpack(
        TRAILER_FORMAT, data[-struct.calcsize(TRAILER_FORMAT) :]
    )
    assert layout == [len(ids), 8, 8, 2]
    _, low_end, high_end = struct.unpack_from("<3Q", data, index_offset)
    assert list(zstandard.decompress(data[:low_end])) == (ids[:8] % 256).tolist()
    assert (
        list(zstandard.decompress(data[low_end:high_end])) == (ids[:8] // 256).tolist()
    )
    reader = ShardReader(pa.BufferReader(data))
    for start, end in [(0, len(ids)), (7, 9), (8, 16), (16, 16), (41, len(ids))]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(data[:-1]))


def test_ignores_orphaned_shards_and_rejects_overwrite(spark, no_docs, tmp_path):
    (tmp_path / "0000000-00000-lost.planes").write_bytes(b"half a shard")
    assert write(no_docs, tmp_path).collect() == []
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(no_docs, tmp_path)
