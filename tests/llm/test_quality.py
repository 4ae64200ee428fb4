"""Tests for quality scoring on held-out labels and for shrinkage on sites of known quality."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from doorgrid.llm import jobs
from doorgrid.llm.quality import (
    filter_by_quality,
    estimate_prior_strength,
    compute_quality_scores,
    url_levels,
    with_site_priors,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_same_rows, make_df

LABEL_SCHEMA = "doc_id long, quality int"


def test_job_meets_per_class_recall_on_held_out_documents(spark, sample_dir, sample):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    rows = {
        row.doc_id: row for row in jobs.document_quality(spark, sample_dir).collect()
    }
    assert rows.keys() == sample.keys()
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        class_rows = [
            rows[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        assert (
            np.mean([row.kept == quality for row in class_rows if row.held_out])
            >= min_recall
        )


def test_identical_texts_are_scored_by_host_and_path(spark):
    site_labels = {
        "good.test/a/": [1] * 30,
        "good.test/b/": [1] * 30,
        "good.test/forum/": [0] * 27 + [1] * 3,
        "fine.test/a/": [1] * 28 + [0] * 2,
        "bad.test/a/": [0] * 30,
        "bad.test/b/": [0] * 28 + [1] * 2,
        "bad.test/new/": [],
        "fine.test/new/": [],
        "sparse.test/a/": [0],
        "unknown.test/a/": [],
    }
    rows = [
        (site, label)
        for site, labels in site_labels.items()
        for label in (*labels, None)
    ]
    pages = [
        (n, "The same words.", f"http://{site}{n}") for n, (site, _) in enumerate(rows)
    ]
    docs = make_df(spark, "doc_id long, text string, url string", pages)
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, label) for n, (_, label) in enumerate(rows)]
    )
    scores = compute_quality_scores(
        docs, labels_df, url_levels("url"), max_training_rows=150
    ).collect()
    by_site = {
        rows[row.doc_id][0]: row for row in scores if rows[row.doc_id][1] is None
    }
    assert (
        by_site["good.test/a/"].score > 0.9 and by_site["good.test/forum/"].score < 0.2
    )
    assert (
        by_site["fine.test/new/"].score > 0.8 and by_site["bad.test/new/"].score < 0.2
    )
    assert by_site["bad.test/a/"].score < by_site["sparse.test/a/"].score
    assert by_site["sparse.test/a/"].score < by_site["unknown.test/a/"].score
    assert by_site["unknown.test/a/"].score == pytest.approx(
        by_site["unknown.test/a/"].text_score
    )


def test_recovers_prior_strength_and_shrinkage_has_lower_mse_than_raw_means(spark):
    rng = np.random.default_rng(0)
    rates = rng.beta(6, 2, 1_500)
    sizes = rng.integers(2, 12, 1_500)
    sizes[0] = 5_000
    positives = rng.binomial(sizes, rates)
    site_stats = zip(sizes[1:].tolist(), positives[1:].tolist(), positives[1:].tolist())
    assert (
        6
        < estimate_prior_strength(
            make_df(spark, "n long, s double, q double", site_stats), []
        )
        < 11
    )

    outcomes = [
        (i, float(n < positives[i]))
        for i, size in enumerate(sizes)
        for n in range(size)
    ]
    unlabelled = [(site, None) for site in range(len(sizes))]
    priors_df = with_site_priors(
        make_df(spark, "site int, outcome double", outcomes + unlabelled), ["site"]
    )
    estimates = [
        row.site_priors[1]
        for row in sorted(priors_df.filter("outcome is null").collect())
    ]
    assert (
        np.square(estimates - rates).mean()
        < 0.7 * np.square(positives / sizes - rates).mean()
    )


def test_keeps_non_blank_edge_case_documents_without_valid_labels(spark, odd_docs):
    labels_df = make_df(spark, LABEL_SCHEMA, [(None, 0), (4, None), (5, 7), (999, 0)])
    docs = odd_docs.selectExpr("*", "string(null) as host")
    result_df = compute_quality_scores(docs, labels_df, ["host", "label"]).select(
        "doc_id", "kept", "score"
    )
    has_words = [(n, bool((text or "").strip())) for n, text in EDGE_CASE_DOCUMENTS]
    assert_same_rows(
        result_df, [(n, is_kept, 0.5 * is_kept) for n, is_kept in has_words]
    )


def test_filter_preserves_columns_and_duplicate_labels_do_not_duplicate_rows(
    spark, odd_docs
):
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(4, 1), (4, 1), (5, 1), (5, 0), (6, 1), (8, 1), (2**62, 1)],
    )
    filtered_df = filter_by_quality(odd_docs.filter("doc_id > 0"), labels_df, [])
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(filtered_df.select("doc_id"), zip([4, 4, 5, 6, 6, 8, 2**62]))


def test_handles_empty_input(spark, no_docs):
    assert (
        filter_by_quality(
            no_docs, make_df(spark, LABEL_SCHEMA, []), ["doc_id"]
        ).collect()
        == []
    )
