"""Test Arrow batching of texts sent to Python and filtering by keep/drop decisions."""

import pyarrow as pa
import pytest

from doorgrid.llm import documents
from doorgrid.llm.documents import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    SIEVE_WORDS,
    filter_by_decisions,
    select_id_and_text,
    text_hash,
)
from doorgrid.llm.exact_dedup import drop_exact_duplicates
from tests.support import assert_same_rows, collect_sorted_rows, count_shuffled_rows


@pytest.mark.parametrize("own_size", [None, 3 * ARROW_BATCH_BYTES])
def test_arrow_batch_size_uses_default_unless_session_overrides_it(spark, own_size):
    session = spark.newSession()
    if own_size:
        session.conf.set(ARROW_BATCH_BYTES_KEY, own_size)
    docs = session.range(200, numPartitions=1).selectExpr(
        "id", "repeat('x', 100000) as body"
    )

    def get_batch_sizes(batches):
        yield from (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    (max_size,) = max(
        select_id_and_text(docs, "id", "body")
        .mapInArrow(get_batch_sizes, "size long")
        .collect()
    )
    assert max_size == pytest.approx(own_size or ARROW_BATCH_BYTES, rel=0.1)


def test_retained_texts_skip_shuffle_when_drop_list_is_not_broadcast(
    spark, nothing_broadcast
):
    docs = spark.range(10_000).selectExpr("id", "string(id) as body", "'own' as bits")
    decisions_df = docs.selectExpr("id as doc_id", "id % 10 != 0 as kept", "body")
    filtered_df = filter_by_decisions(
        docs, decisions_df.select("*", text_hash("body")), "id", "body"
    )
    assert count_shuffled_rows(filtered_df) < 2_100
    assert_same_rows(filtered_df, docs.filter("id % 10 != 0"))


@pytest.mark.parametrize("words", [0, 1, SIEVE_WORDS])
def test_prefilter_size_does_not_affect_results(odd_docs, request, monkeypatch, words):
    duplicated_df = odd_docs.union(odd_docs.filter("doc_id != 8 or doc_id is null"))
    expected = collect_sorted_rows(drop_exact_duplicates(duplicated_df))
    request.getfixturevalue("nothing_broadcast")
    monkeypatch.setattr(documents, "SIEVE_WORDS", words)
    assert_same_rows(drop_exact_duplicates(duplicated_df), expected)
