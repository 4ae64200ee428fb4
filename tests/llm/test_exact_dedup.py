"""Test exact deduplication by progressive refinement against grouping on the full text."""

import pytest
from pyspark.sql.functions import isnotnull

from doorgrid.llm import jobs, jobs_sql
from doorgrid.llm.documents import SIEVE_WORDS
from doorgrid.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import documents, run_sql_on_table
from tests.support import (
    assert_same_rows,
    assert_same_table,
    executed_plan,
    collect_sorted_rows,
)


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = jobs.exact_duplicate_groups(spark, sample_dir)
    expected = run_sql_on_table(
        sample_dir, "documents", jobs_sql.EXACT_DUPLICATE_GROUPS_SQL
    )
    assert_same_table(result_df, expected)
    assert not any(
        keyword in executed_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("sieve_words", [1, SIEVE_WORDS])
def test_distinguishes_texts_differing_only_in_suffix_in_skewed_data(
    spark, sieve_words
):
    shared_prefix = [(n, "x" * 500 + f"{n:04}") for n in range(100)]
    unique_lengths = [(n, "y" * n) for n in range(100, 200)]
    duplicates = [
        (n, "same" + " " * (n in (250, 260)) + "text") for n in range(200, 300)
    ]
    result_df = find_exact_duplicates(
        documents(spark, shared_prefix + unique_lengths + duplicates),
        sieve_words=sieve_words,
    )
    expected = [(n, n, 1, True) for n in range(200)] + [
        (n, 250, 100, n == 250) for n, _ in duplicates
    ]
    assert_same_rows(result_df.drop("text_hash"), expected)


def test_only_duplicate_candidates_are_fully_hashed(spark):
    texts = [
        "short",
        "other length",
        "a" * 99,
        "b" * 99,
        "c" * 98 + "1",
        "c" * 98 + "2",
    ]
    result_df = find_exact_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        result_df.where(isnotnull("text_hash")).select("doc_id")
    ) == [(4,), (5,)]


def test_deduplicates_edge_case_documents(odd_docs):
    blank_group = [(n, 3, 4, n == 3) for n in (1, 2, 3, None)]
    text_group = [(n, 5, 3, n == 5) for n in (4, 4, 5)]
    singletons = [(n, n, 1, True) for n in (6, 6, None, -7, 8, 2**62)]
    assert_same_rows(
        find_exact_duplicates(odd_docs).drop("text_hash"),
        blank_group + text_group + singletons,
    )
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([3, 5, 6, 6, None, -7, 8, 2**62])
    )


def test_keeps_one_copy_of_duplicate_rows(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (2, "ab"), (3, "a\u00a0b")]).toDF(
        "id", "body"
    )
    assert find_exact_duplicates(docs, "id", "body").where("kept").count() == 2
    assert collect_sorted_rows(drop_exact_duplicates(docs, "id", "body")) == [
        (1, "a b"),
        (3, "a\u00a0b"),
    ]


def test_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
