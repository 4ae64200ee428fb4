"""End-to-end tests of the five-stage pipeline on sample data with cases injected per stage."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from doorgrid.llm.jobs import EOS_TOKEN_ID, WORD_TOKENIZER
from tests.llm.corpus import pack_token_ids, token_ids
from tests.support import get_parquet_mtimes


def write_tables(target_dir, sample_dir, documents):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet").append(
        pa.field("kept", pa.string())
    )
    pq.write_table(
        pa.Table.from_pylist(documents, schema), target_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), target_dir / "labels.parquet"
    )
    return schema.names


def test_each_stage_drops_injected_cases_and_keeps_clean_texts(
    spark, sample_dir, sample, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"] == 1}
    original = max((sample[doc_id]["text"] for doc_id in high_quality_ids), key=len)
    texts_by_stage = {
        "quality_classifier": [None, "", "BUY!!! NOW$$$ ### " * 200],
        "language_id": ["1.", "Этот текст написан на языке, которого нет в корпусе."],
        "exact_dedup": [original.replace("\n", "", 1)],
        "simhash_near_dedup": [f"{original} The end."],
    }
    cases = dict(
        enumerate(((s, t) for s, texts in texts_by_stage.items() for t in texts), 10**6)
    )
    duplicate = {
        "doc_id": -1,
        "text": " ".join(reversed(original.split())),
        "kept": "own",
    }
    injected = [{"doc_id": doc_id, "text": text} for doc_id, (_, text) in cases.items()]
    columns = write_tables(
        tmp_path, sample_dir, [*sample.values(), *injected, duplicate, duplicate]
    )

    pieces = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    remaining_ids = {*sample, *cases, -1}
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pq.read_table(tmp_path / "out" / stage_name)
        output_ids = set(stage_output["doc_id"].to_pylist())
        assert stage_output.column_names == columns and output_ids <= remaining_ids
        assert (remaining_ids - output_ids) & cases.keys() == {
            n for n in cases if cases[n][0] == stage_name
        }
        if "dedup" not in stage_name:
            assert len((remaining_ids - output_ids) & high_quality_ids) <= 0.01 * len(
                high_quality_ids
            )
        remaining_ids = output_ids
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == sorted(
        remaining_ids
    )
    assert -1 in remaining_ids


@pytest.mark.parametrize("documents", [[], [{}]])
def test_corpus_without_text_produces_no_sequences(
    spark, sample_dir, tmp_path, documents
):
    write_tables(tmp_path, sample_dir, documents)
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_token_sequences_match_layout_from_previous_run(
    spark, sample_dir, sample, tmp_path
):
    longest_doc = max(sample.values(), key=lambda row: len(row["text"] or ""))
    write_tables(tmp_path, sample_dir, [longest_doc, *list(sample.values())[:100]])
    out_dir = tmp_path / "out"
    expected = defaultdict(bytes)
    for piece in (
        corpus_pipeline.run_pipeline(spark, str(tmp_path), str(out_dir))
        .orderBy("offset")
        .collect()
    ):
        ids = [*token_ids(WORD_TOKENIZER, sample[piece.doc_id]["text"]), EOS_TOKEN_ID]
        expected[piece.sequence_id] += pack_token_ids(
            ids[piece.start : piece.start + piece.length]
        )
    dedup_mtimes = get_parquet_mtimes(out_dir / "simhash_near_dedup")

    corpus_pipeline.main(
        ["--input", str(tmp_path), "--output", str(out_dir), "--tokens"]
    )

    sequences = pq.read_table(out_dir / "token_sequences").to_pylist()
    assert (
        len(expected) > 1
        and {row["sequence_id"]: row["ids"] for row in sequences} == expected
    )
    assert get_parquet_mtimes(out_dir / "simhash_near_dedup") == dedup_mtimes


def test_cli_rewrites_output_only_when_documents_change(
    spark, sample_dir, sample, tmp_path, capsys
):
    def run_cli():
        corpus_pipeline.main(
            ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
        )
        return [
            int(line.split("\t")[1]) for line in capsys.readouterr().out.splitlines()
        ]

    write_tables(tmp_path, sample_dir, list(sample.values())[:100])
    row_counts = run_cli()
    mtimes = get_parquet_mtimes(tmp_path / "out")
    assert (
        min(row_counts) > 0
        and run_cli() == row_counts
        and get_parquet_mtimes(tmp_path / "out") == mtimes
    )
    write_tables(tmp_path, sample_dir, [])
    assert run_cli() == [0] * len(corpus_pipeline.STAGES)
