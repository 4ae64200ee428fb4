"""Jobs that run each operator on a directory of corpus tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from doorgrid.llm import (
    bpe,
    exact_dedup,
    language_id,
    licenses,
    neighbours,
    packing,
    quality,
    simhash,
    token_files,
    url_filter,
)
from doorgrid.llm.documents import is_held_out
from doorgrid.llm.tokenizing import tokenizer_path
from doorgrid.storage.scratch import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MAX_SEQUENCE_TOKENS = 4096

N_NEIGHBOURS = 5
QUERY_STRIDE = 50
SEARCH_RELAXATION = 3.0

URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)

# Documents have no URL, so treat source as the host and lang as the site's per-language directory.
SITE_LEVELS = ("source", "lang")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and score, excluding ``held_out`` rows from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    return language_id.with_language(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    index = neighbours.build_index(vectors)
    return neighbours.find_nearest_neighbours(
        index, queries, N_NEIGHBOURS, SEARCH_RELAXATION
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its whitespace-free text."""
    docs = read_table(spark, data_dir, "documents")
    digest = exact_dedup.content_sha256("text").alias("text_sha256")
    return exact_dedup.find_exact_duplicates(docs, carried=[digest]).drop("text_hash")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models trained from them."""
    rules = url_filter.build_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = bpe.Vocabulary(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token shards, then read back each document's location and checksum."""
    path = out_dir or create_scratch_folder(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, path, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    return _with_checksum(token_files.read_tokens(spark, path))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 4,096 tokens."""
    return build_sequence_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk and pack documents, replacing each chunk's token ids with their checksum."""
    return packing.pack(
        _with_checksum(_tokenize_and_chunk(docs, tokenizer_dir)), MAX_SEQUENCE_TOKENS
    ).pieces


def token_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assemble the sequences described by ``build_sequence_layout``, one row of token ids each."""
    return packing.assemble_sequences(
        packing.pack(
            _tokenize_and_chunk(docs, tokenizer_dir), MAX_SEQUENCE_TOKENS
        ).pieces
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find built-in licences and notices matching a whole document, passage, paragraph or line."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.build_default_catalog(spark))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.withColumn("fingerprint", fingerprint_hex).drop("text_hash")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without ``held_out`` labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = quality.compute_quality_scores(
        read_table(spark, data_dir, "documents"), labels, SITE_LEVELS
    )
    return scores.withColumn("held_out", is_held_out()).drop("text_hash")


def _tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return packing.chunk_documents(docs, tokenizer, EOS_TOKEN_ID, MAX_SEQUENCE_TOKENS)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
