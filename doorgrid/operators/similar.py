"""An exact trigram similarity join, implemented as an equi-join on each string's rarest trigrams.

Given a global trigram order, two strings with similarity t share a trigram within the first
1 - t fraction of each (the prefix filter). Rare trigrams sort first, so common words like 'RUA'
generate no candidates. A tiled join spreads the pairs of a skewed trigram over many tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    explode_outer,
    expr,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

from doorgrid.functions.reuse import evaluate_once, constant_lookup_sql
from doorgrid.operators import kernels
from doorgrid.operators.joins import repartition_for_compute, tiled_join
from doorgrid.storage.scratch import materialize

_FREQUENCY_BUCKETS = 2**14
_BITMAP_WORDS = 2
_EPSILON = 1e-9


def trigram_similarity_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    text_col: str,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Join on ``keys`` where ``text_col`` has trigram Jaccard similarity >= ``min_similarity``.

    The result has the keys, the strings ``left`` and ``right``, and their ``similarity``. Both
    inputs must be deduplicated. Trigram frequencies come from ``left``, which is read twice.
    """
    log_frequencies = _trigram_log_frequencies(
        repartition_for_compute(left.select(text_col), text_col), text_col
    )
    left_index, right_index = (
        _build_prefix_index(
            df.withColumnRenamed(text_col, side),
            side,
            keys,
            log_frequencies,
            min_similarity,
        )
        for df, side in ((left, "left"), (right, "right"))
    )
    jaccard_udf = arrow_udf(kernels.trigram_similarities, "double")
    return (
        tiled_join(left_index, right_index, ["_trigram", *keys])
        .filter(_similarity_prefilter_sql(min_similarity))
        .select(*keys, "left", "right")
        .distinct()
        .withColumn("similarity", evaluate_once(jaccard_udf("left", "right")))
        .filter(col("similarity") >= min_similarity)
    )


def trigrams(text: Column | str) -> Column:
    """Return all three-character substrings of ``text``."""
    return regexp_extract_all(text, lit("(?s)(?=(...))."), 1)


def _trigram_log_frequencies(df: DataFrame, text_col: str) -> list[int]:
    """Return the log-scaled trigram count for each of a fixed number of hash buckets."""
    exploded = df.select(explode_outer(trigrams(text_col)).alias("trigram"))
    counts = dict(
        exploded.groupBy(pmod(xxhash64("trigram"), _FREQUENCY_BUCKETS))
        .count()
        .collect()
    )
    return [
        round(4 * math.log2(1 + counts.get(bucket, 0)))
        for bucket in range(_FREQUENCY_BUCKETS)
    ]


def _build_prefix_index(
    df: DataFrame,
    side: str,
    keys: Sequence[str],
    log_frequencies: list[int],
    min_similarity: float,
) -> DataFrame:
    """Return one row per string and prefix ``_trigram``, with position, set size and bitmap."""
    hashes = transform(
        array_distinct(trigrams(side)), lambda trigram: xxhash64(trigram)
    )
    frequency_sql = constant_lookup_sql(
        log_frequencies, f"int(pmod(h, {_FREQUENCY_BUCKETS}))", "bigint"
    )
    sorted_hashes_sql = f"sort_array(transform(_hashes, h -> shiftleft({frequency_sql}, 54) | h >>> 10))"
    max_unmatched_sql = f"int(size(_hashes) * {1 - min_similarity + _EPSILON}d)"
    prefix = expr(f"slice({sorted_hashes_sql}, 1, {max_unmatched_sql} + 1)")
    bitmap = {
        f"{side}_bits{word}": expr(
            f"""aggregate(filter(_hashes, h -> pmod(h >> 6, {_BITMAP_WORDS}) = {word}), 0L,
                (bits, h) -> bits ^ shiftleft(1L, int(h & 63)))"""
        )
        for word in range(_BITMAP_WORDS)
    }
    signatures = materialize(
        repartition_for_compute(df.filter(length(side) >= 3), *keys, side)
        .withColumn("_hashes", evaluate_once(hashes))
        .withColumns({f"{side}_size": size("_hashes"), **bitmap, "_prefix": prefix})
        .drop("_hashes")
    )
    exploded_prefix = posexplode("_prefix").alias(f"{side}_place", "_trigram")
    return signatures.select("*", exploded_prefix).drop("_prefix")


def _similarity_prefilter_sql(min_similarity: float) -> str:
    """Build a cheap SQL predicate that every similar pair satisfies at its rarest shared trigram.

    The positional filter requires enough remaining trigrams in both strings. The bitmap filter
    relies on the Hamming distance never exceeding the number of differing trigrams.
    """
    total_size = "(left_size + right_size)"
    min_overlap = f"{min_similarity / (1 + min_similarity) - _EPSILON}d * {total_size}"
    max_overlap = "least(left_size - left_place, right_size - right_place)"
    hamming_terms = (
        f"bit_count(left_bits{word} ^ right_bits{word})"
        for word in range(_BITMAP_WORDS)
    )
    return f"{max_overlap} >= {min_overlap} and {' + '.join(hamming_terms)} <= {total_size} - 2 * {min_overlap}"
