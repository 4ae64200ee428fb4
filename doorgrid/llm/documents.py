"""Shared helpers for document tables: text preparation, holdout splits and keep/drop decisions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    xxhash64,
)

from doorgrid.functions.text import ColumnOrName
from doorgrid.operators.joins import broadcast_if_small, fits_broadcast
from doorgrid.storage.partitioned import estimate_size_bytes
from doorgrid.storage.scratch import materialize

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024
SIEVE_WORDS = 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    With Spark's 64 MB default, each task holds several times that amount in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(
    docs_df: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, the full sanitized ``text`` and ``extra_cols`` as Python UDF input."""
    configure_arrow_batch_size(docs_df.sparkSession)
    return docs_df.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text"), *extra_cols
    )


def text_hash(text: ColumnOrName) -> Column:
    """Hash the text to distinguish rows that share an id when applying decisions."""
    return xxhash64(text).alias("text_hash")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return true for the 25% of ids reserved for evaluation and excluded from training."""
    return (crc32(col(id_col).cast("string")) % 4).eqNullSafe(2)


class IdBloomFilter:
    """A single-hash Bloom filter of ``doc_id`` values, including null. May give false positives.

    The bitmap has at most ``n_words`` rows of 64 bits, which bounds its broadcast size.
    """

    def __init__(self, members_df: DataFrame, n_words: int = SIEVE_WORDS):
        self._words = n_words
        word_index, bit_mask = self._place(members_df["doc_id"])
        bitmap_df = members_df.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
        self._bitmap = materialize(bitmap_df)

    def select(
        self, df: DataFrame, is_member: bool, id_col: str = "doc_id"
    ) -> DataFrame:
        """Return rows matching the filter if ``is_member``, else the rest, without a shuffle."""
        word_index, bit_mask = self._place(df[id_col])
        is_set = (self._bitmap["word"] == word_index) & (
            self._bitmap["bits"].bitwiseAND(bit_mask) != 0
        )
        return df.join(broadcast(self._bitmap), is_set, "semi" if is_member else "anti")

    def _place(self, doc_id: Column) -> tuple[Column, Column]:
        id_hash = xxhash64(doc_id)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), id_hash.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(id_hash, 6), lit(self._words)), bit_mask


def filter_by_decisions(
    docs_df: DataFrame, decisions_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Apply keep/drop decisions to ``docs_df``, leaving all columns unchanged.

    ``decisions_df`` has ``doc_id``, ``text_hash`` and ``kept``. If rows share both id and text and
    only some of them are marked as kept, they are deduplicated to one row.

    Only the keys of rows to drop are joined. They are broadcast if their stored size allows, so no
    text is shuffled. Otherwise a Bloom filter of their ids lets most other documents bypass the
    shuffle, unless there are enough ids to saturate it.
    """
    drop_keys_df = materialize(
        decisions_df.groupBy("doc_id", "text_hash")
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
    )

    def join_on_id_and_hash(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        same_id = df[id_col].eqNullSafe(keys_df["doc_id"])
        same_text = text_hash(df[text_col]) == keys_df["text_hash"]
        return df.join(broadcast_if_small(keys_df), same_id & same_text, how)

    candidates_df, retained_dfs = docs_df, []
    if (
        not fits_broadcast(estimate_size_bytes(drop_keys_df))
        and drop_keys_df.count() <= 64 * SIEVE_WORDS
    ):
        bloom_filter = IdBloomFilter(drop_keys_df, SIEVE_WORDS)
        candidates_df = bloom_filter.select(docs_df, True, id_col)
        retained_dfs = [bloom_filter.select(docs_df, False, id_col)]
    retained_dfs.append(join_on_id_and_hash(candidates_df, drop_keys_df, "anti"))
    if not (duplicate_keys_df := drop_keys_df.filter("one_stays")).isEmpty():
        retained_dfs.append(
            join_on_id_and_hash(
                candidates_df, duplicate_keys_df, "semi"
            ).dropDuplicates([id_col, text_col])
        )
    return reduce(lambda acc, df: acc.union(df), retained_dfs)
