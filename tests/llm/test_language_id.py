"""Test PPM code lengths against a reference coder and predictions against held-out labels."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from doorgrid.llm import jobs
from doorgrid.llm.context_trees import TableBackedTrees
from doorgrid.llm.language_id import (
    count_contexts,
    fit_language_model,
    filter_by_language,
    build_language_model,
    merge_counts,
    with_language,
)
from doorgrid.operators import joins
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import get_dataset_path, executed_plan, make_df, collect_sorted_rows

TRAINING_SAMPLES = [
    ("en", "the cat and the dog sat on the mat"),
    ("en", "a"),
    ("en", "this is the other plain line of text"),
    ("de", "der hund und die katze saßen auf der matte"),
    ("de", ""),
    ("de", None),
    ("fr", None),
    (None, "ceci n'a pas de langue"),
]
TEXTS = ["", "t", "the hund saß on the other cat", "", "漢字 😀\x00", "the the the", ""]


@pytest.fixture(scope="module")
def training(spark):
    return make_df(spark, "lang string, text string", TRAINING_SAMPLES)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the byte-level PPM code length in bits, using escape method C and full exclusion."""
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for depth in range(min(order, pos) + 1):
                counts_by_context[data[pos - depth : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for depth in range(min(order, pos), -1, -1):
            if counts := counts_by_context.get(data[pos - depth : pos]):
                total = len(counts) + sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                )
                bits += math.log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def assert_code_lengths_match_reference(model, lengths_by_language) -> None:
    assert model.languages == ("de", "en")
    for language, lengths in zip(model.languages, lengths_by_language, strict=True):
        training_texts = [
            text for lang, text in TRAINING_SAMPLES if lang == language and text
        ]
        assert lengths == pytest.approx(
            [reference_code_length(training_texts, t, model.order) for t in TEXTS]
        )


@pytest.mark.parametrize(
    ("order", "bytes_per_pass"), [(0, 999), (2, 999), (4, 3), (6, 999)]
)
def test_code_lengths_match_reference(training, monkeypatch, order, bytes_per_pass):
    monkeypatch.setattr("doorgrid.llm.context_trees.BYTES_PER_PASS", bytes_per_pass)
    model = fit_language_model(training, order=order)
    assert_code_lengths_match_reference(
        model, model.trees.code_lengths(pa.array(TEXTS)).T
    )


@pytest.mark.parametrize(("order", "held_grams"), [(0, 20), (4, 0), (6, 150)])
def test_table_backed_code_lengths_match_reference(
    spark, training, monkeypatch, order, held_grams
):
    monkeypatch.setattr("doorgrid.llm.context_trees.BYTES_PER_PASS", 7)
    model = fit_language_model(training, order=order, held_grams=held_grams)
    lengths_df = model.trees.code_lengths(
        make_df(spark, "key int, text string", enumerate(TEXTS))
    )
    assert_code_lengths_match_reference(
        model, zip(*(row.bits for row in sorted(lengths_df.collect())))
    )


def test_saved_counts_can_be_updated_incrementally(spark, training, model, tmp_path):
    initial_df = training.filter("text like '%mat%'")
    count_contexts(initial_df).write.parquet(str(tmp_path / "counts"))
    saved_df = spark.read.parquet(str(tmp_path / "counts"))
    merged_model = build_language_model(
        merge_counts(saved_df, count_contexts(training.exceptAll(initial_df)))
    )
    assert merged_model.prior_bits == model.prior_bits
    assert_code_lengths_match_reference(
        merged_model, merged_model.trees.code_lengths(pa.array(TEXTS)).T
    )


def test_next_byte_probabilities_sum_to_one(model):
    prefix_bits = model.trees.code_lengths(pa.array([b"the "]))
    extended_bits = model.trees.code_lengths(
        pa.array([b"the " + bytes([byte]) for byte in range(256)])
    )
    assert (2 ** (prefix_bits - extended_bits)).sum(axis=0) == pytest.approx([1, 1])


def test_table_backed_model_matches_in_memory_model(
    spark, odd_docs, request, monkeypatch
):
    docs = jobs.read_table(spark, get_dataset_path("sf0.001"), "documents")
    duplicates_df = spark.range(100).selectExpr(
        "-id as doc_id", "'The very same words.' as text"
    )
    input_df = joins.union_all([docs, odd_docs, duplicates_df])
    in_memory_model = fit_language_model(docs)
    expected_df = with_language(input_df, in_memory_model)
    expected_filtered = collect_sorted_rows(
        filter_by_language(input_df, in_memory_model)
    )

    request.getfixturevalue("nothing_broadcast")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 40)
    table_backed_model = fit_language_model(docs, held_grams=20_000)
    result_df = with_language(input_df, table_backed_model)
    assert (
        isinstance(table_backed_model.trees, TableBackedTrees)
        and result_df.dtypes == expected_df.dtypes
    )
    sorted_results = (
        df.orderBy("doc_id", "text").collect() for df in (result_df, expected_df)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row.asDict() == pytest.approx(expected_row.asDict())
    assert Counter(
        collect_sorted_rows(filter_by_language(input_df, table_backed_model))
    ) == Counter(expected_filtered)


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample):
    rows = jobs.identify_languages(spark, sample_dir).collect()
    held_out_matches = [
        row.lang_pred == sample[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(sample) and all(0 <= row.score <= 1 for row in rows)
    assert 0.2 < len(held_out_matches) / len(rows) < 0.3
    assert sum(held_out_matches) / len(held_out_matches) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = spark.range(40).selectExpr(
        "id as doc_id",
        "'some text' as text",
        "if(crc32(string(id)) % 4 = 2, 'aa', 'en') as lang",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.identify_languages(spark, str(tmp_path)).select(
        "held_out", "lang_pred", "score"
    )
    assert set(collect_sorted_rows(result_df)) == {
        (True, "en", 1.0),
        (False, "en", 1.0),
    }


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    odd_docs, model
):
    result_df = with_language(odd_docs, model)
    rows = result_df.collect()
    assert (
        len(rows) == len(EDGE_CASE_DOCUMENTS) and result_df.columns.count("score") == 1
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (row.score >= 0.5)
    plan = executed_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_filters_by_confidence_and_language_without_modifying_rows(spark, model):
    texts = [
        "the dog sat",
        "die katze und der hund",
        "42",
        None,
        "это совсем другой язык",
    ]
    docs = make_df(
        spark, "text string, score string", [(text, "own") for text in texts]
    )
    assert collect_sorted_rows(filter_by_language(docs, model)) == [
        (texts[1], "own"),
        (texts[0], "own"),
    ]
    assert collect_sorted_rows(filter_by_language(docs, model, ["de"])) == [
        (texts[1], "own")
    ]
    assert executed_plan(filter_by_language(docs, model)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("held_grams", [100, 2])
def test_ties_resolve_to_first_language_and_fail_confidence_filter(
    spark, no_docs, held_grams
):
    docs = make_df(spark, "lang string, text string", [("b", "same"), ("a", "same")])
    model = fit_language_model(docs, held_grams=held_grams)
    assert (
        collect_sorted_rows(with_language(docs, model).select("lang_pred", "score"))
        == [("a", 0.5)] * 2
    )
    assert (
        filter_by_language(docs, model).isEmpty()
        and with_language(no_docs, model).isEmpty()
    )


def test_handles_empty_input_and_empty_training_set(training, no_docs, model):
    assert with_language(no_docs, model).collect() == []
    empty_model = fit_language_model(training.limit(0))
    assert {
        row.lang_pred for row in with_language(training, empty_model).collect()
    } == {"und"}
    assert filter_by_language(training, empty_model).isEmpty()
