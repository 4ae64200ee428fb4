"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last filter documents and preserve
every input column, regardless of its name. All stages process full texts without truncation,
accept null ids, and return an empty table for empty input.
"""

import argparse
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from doorgrid import __version__, build_session
from doorgrid.llm import exact_dedup, jobs, language_id, quality, simhash, stages
from doorgrid.llm.tokenizing import tokenizer_path
from doorgrid.storage.files import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text and site.

    Null and blank texts are dropped. A null source or language is treated as a separate site.
    Documents with a probability of exactly 0.5 are kept, and duplicate rows get the same result.
    """
    labels = jobs.read_table(spark, sf_dir, "labels")
    return quality.filter_by_quality(docs, labels, jobs.SITE_LEVELS)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages declared in the corpus.

    Null texts, texts without letters and ties between languages are dropped. Rows with a null
    language are classified like any other, and duplicate rows get the same result.
    """
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest.

    Ties go to the smallest id, null text is treated as empty, and identical rows are kept once.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Documents are linked if their SimHashes over four-word shingles are within Hamming distance 4.
    Null and blank texts have fingerprint 0, null ids sort last, and identical rows are kept once.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 4,096 tokens.

    Null or empty text becomes a single EOS token, long texts are split into chunks, and duplicate
    rows are each packed.
    """
    return jobs.build_sequence_layout(docs)


def pack_token_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Like ``pack_sequences``, but return one row per sequence with its token ids."""
    return jobs.token_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]
TOKEN_STAGES = [*STAGES[:-1], ("token_sequences", pack_token_sequences)]


def run_pipeline(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    steps: stages.Stages = STAGES,
) -> DataFrame:
    """Run ``steps`` on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet for the next stage to read. If ``out_dir`` is set, all outputs are
    retained and a rerun resumes after the last completed stage, unless the documents, labels,
    tokenizer or package version have changed.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    if out_dir is None:
        return stages.apply_stages(steps, docs, sf_dir)
    table_versions = [
        Folder(spark, sf_dir).version(f"{name}.parquet")
        for name in ("documents", "labels")
    ]
    tokenizer_hash = sha256(
        Path(tokenizer_path(jobs.WORD_TOKENIZER)).read_bytes()
    ).hexdigest()
    inputs = [sf_dir, table_versions, tokenizer_hash, __version__]
    return stages.materialize_stages(steps, docs, sf_dir, out_dir, inputs)


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, then print each stage's row count and output paths."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    parser.add_argument(
        "--tokens", action="store_true", help="store token ids, not their layout"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    steps = TOKEN_STAGES if args.tokens else STAGES
    run_pipeline(spark, args.input, args.output, steps)
    for name, _ in steps:
        table = stages.stage_table(spark, args.output, name)
        print(name, table.read().count(), *table.live_paths(), sep="\t")


if __name__ == "__main__":
    main()
