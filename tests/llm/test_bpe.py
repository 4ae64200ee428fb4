"""Test forced-boundary encoding, decoding and per-word encoding against ``tokenizers``."""

import random
import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest

from doorgrid.llm import bpe, jobs, tokenizing
from doorgrid.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from doorgrid.llm.tokenizing import HuggingFaceEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    pack_token_ids,
    token_ids,
    tokenizer,
)
from tests.support import assert_same_rows, make_df, collect_sorted_rows

TEXT_FRAGMENTS = (
    *"  ''astdmlrveAS019.!<|>`\n\t\r\x00\x0b\x1c\x85\xa0\u2003\u0301éİΣ漢😀²",
    *(
        "'ll",
        "'re",
        "'ve",
        " the",
        "ing",
        "aaaa",
        "....",
        "<|endoftext|>",
        "<|end",
        "oftext|>",
    ),
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def jumbles() -> list[str]:
    """Generate random texts from characters that pre-tokenizer patterns treat specially."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]


def test_job_matches_reference_tokenizer(spark, sample_dir, sample):
    def build_expected_row(doc_id):
        ids = token_ids(BYTE_TOKENIZER, sample[doc_id]["text"])
        texts = ",".join(map(str, ids)), tokenizer(BYTE_TOKENIZER).decode(ids, False)
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    assert_same_rows(
        jobs.token_round_trip(spark, sample_dir), map(build_expected_row, sample)
    )


def test_edge_case_texts_match_reference_and_round_trip(spark, vocabulary, jumbles):
    code_points = [
        code for code in range(0, sys.maxunicode, 7) if not 0xD800 <= code < 0xE000
    ]
    unicode_text = "".join(f"{chr(code)}'s" for code in code_points)
    long_word = "".join(random.Random(1).choices("etaoin", k=20_000))
    texts = [*jumbles, unicode_text, long_word, "a" * 100_001, " " * 5_000, "=" * 777]
    encoded_df = bpe.encode(
        documents(spark, enumerate(texts)), vocabulary, round_trip=True
    )
    expected = [
        (n, token_ids(BYTE_TOKENIZER, text), text) for n, text in enumerate(texts)
    ]
    assert_same_rows(encoded_df, expected)


def test_chunked_encoding_of_long_text_matches_reference(
    spark, vocabulary, jumbles, monkeypatch
):
    monkeypatch.setattr("doorgrid.llm.batches.SLICE_BYTES", 50)
    text = "".join(jumbles[:3_000])
    (row,) = bpe.encode(documents(spark, [(1, text)]), vocabulary).collect()
    assert row.ids == token_ids(BYTE_TOKENIZER, text)
    encoder = HuggingFaceEncoder(
        Path(tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )
    assert encoder.encode(pa.array([text])).to_pylist() == [
        pack_token_ids(token_ids(WORD_TOKENIZER, text))
    ]


def test_pre_tokenize_splits_words_at_boundaries_no_token_spans(vocabulary):
    pieces, offsets = bpe.pre_tokenize(pa.array(["the qjword", "", "x"]), vocabulary)
    assert pieces.to_pylist() == [b"the", b" q", b"j", b"word", b"x"]
    assert offsets.tolist() == [0, 4, 4, 5]


def test_disabled_special_tokens_are_encoded_as_plain_text(spark):
    plain_vocabulary = bpe.Vocabulary(
        tokenizer_path(BYTE_TOKENIZER), special_tokens=False
    )
    (row,) = bpe.encode(
        documents(spark, [(1, "<|endoftext|>")]), plain_vocabulary
    ).collect()
    parts = ("<|", "endoftext", "|>")
    assert row.ids == [
        token_id for part in parts for token_id in token_ids(BYTE_TOKENIZER, part)
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary):
    rng = random.Random(2)
    id_pool = [*range(94, 256), *range(30_000, 30_050), 50_256, 60_000]
    id_lists = [rng.choices(id_pool, k=rng.randrange(9)) for _ in range(2_000)]
    df = make_df(spark, "ids array<int>", zip([*id_lists, None, [None, -1, 64]]))
    expected = [(ids, tokenizer(BYTE_TOKENIZER).decode(ids, False)) for ids in id_lists]
    assert_same_rows(
        bpe.decode(df, vocabulary), [*expected, (None, ""), ([None, -1, 64], "a")]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, vocabulary):
    expected = [
        (doc_id, token_ids(BYTE_TOKENIZER, text))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(bpe.encode(odd_docs, vocabulary), expected)
    assert (
        collect_sorted_rows(bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary))
        == []
    )


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary(tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_word_cache_preserves_ids_even_when_full(name, jumbles, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_PIECES", 500)
    encoder = HuggingFaceEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    for texts in ([text for text in jumbles if "`" not in text], jumbles[:3_000]):
        expected = [pack_token_ids(token_ids(name, text)) for text in texts]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected
