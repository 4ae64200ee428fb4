"""Exact deduplication by progressive candidate filtering, using only DataFrame functions.

Two texts are duplicates if they are identical after removing all ASCII whitespace. Texts are
grouped by length, then by a prefix hash, and only the remaining duplicate candidates are read
again to hash their full content. The text itself is never shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    xxhash64,
)

from doorgrid.functions.text import ColumnOrName
from doorgrid.llm.documents import (
    SIEVE_WORDS,
    IdBloomFilter,
    filter_by_decisions,
    text_hash,
)
from doorgrid.operators.joins import skew_aware_lookup_join
from doorgrid.storage.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARS = 64


def strip_whitespace(text: ColumnOrName) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    filled = coalesce(text, lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, filled)


def content_sha256(text: ColumnOrName) -> Column:
    return sha2(strip_whitespace(text), 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: Sequence[ColumnOrName] = (),
    sieve_words: int = SIEVE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the group's ``keep_id``, ``group_size`` and ``kept`` for each row.

    Each duplicate group keeps the text with the most characters, breaking ties by smallest id
    (nulls last). Null, empty and whitespace-only texts form one group. Repeated rows each count
    towards the group size, and only one copy is kept. Other columns are dropped unless listed in
    ``carried``. ``text_hash`` is null for rows that skip the second pass.

    Rows for the second pass are selected by a Bloom filter on ids, capped at ``sieve_words`` * 64
    bits to bound the broadcast size. A false positive only costs some unnecessary hashing.
    """
    passthrough_cols = {
        f"carried_{i}": name for i, name in enumerate(docs.select(*carried).columns)
    }
    input_df = docs.select(id_col, text_col, *carried).toDF(
        "doc_id", "text", *passthrough_cols
    )
    signatures = materialize(
        input_df.withColumn("content", strip_whitespace("text")).select(
            "doc_id",
            *passthrough_cols,
            octet_length("content").alias("length"),
            xxhash64(substring("content", 1, PREFIX_CHARS)).alias("prefix"),
        )
    )
    same_length = _filter_duplicate_keys(signatures.drop(*passthrough_cols), ["length"])
    bloom_filter = IdBloomFilter(
        _filter_duplicate_keys(same_length, ["length", "prefix"]), sieve_words
    )
    hashed = materialize(
        bloom_filter.select(input_df, True).select(
            "doc_id",
            *passthrough_cols,
            text_hash("text"),
            content_sha256("text").alias("digest"),
            struct(
                -coalesce(length("text"), lit(0)),
                isnull("doc_id"),
                "doc_id",
                text_hash("text"),
                monotonically_increasing_id(),
            ).alias("claim"),
        )
    )
    groups = materialize(
        hashed.groupBy("digest").agg(
            F.min("claim").alias("best"), count("*").alias("group_size")
        )
    )
    candidate_decisions = skew_aware_lookup_join(
        hashed, groups, ["digest"], "group_size"
    ).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("claim") == col("best")).alias("kept"),
        "text_hash",
        *passthrough_cols,
    )
    singletons = bloom_filter.select(signatures, False).select(
        "doc_id", "doc_id", lit(1), lit(True), lit(None), *passthrough_cols
    )
    return candidate_decisions.union(singletons).withColumnsRenamed(passthrough_cols)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all columns."""
    decisions = find_exact_duplicates(docs, id_col, text_col).filter(
        col("group_size") > 1
    )
    return filter_by_decisions(docs, decisions, id_col, text_col)


def _filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = materialize(df.groupBy(*keys).count().filter(col("count") > 1))
    return skew_aware_lookup_join(df, duplicate_keys, keys, "count", "left_semi")
