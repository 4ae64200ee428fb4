"""Static PPM context trees of any size, used to compute the code lengths of texts.

Code lengths follow prediction by partial matching with escape method C and full exclusion. Trees
that fit in memory are shipped to every task. Larger ones stay in a table: tasks receive the bit
costs of the most frequent n-grams, and only the rare ones are looked up with a join. The trees are
never pruned, so both strategies produce the same code lengths.

An n-gram (``gram``) is a context plus the following byte, packed into one integer: a leading 1,
then its bytes, oldest first. Shifting off the last byte gives its context; the empty context is 1.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    rint,
    shiftright,
    struct,
    transform,
    when,
    zip_with,
)

from doorgrid.llm.batches import to_bytes_and_offsets, iter_text_batches
from doorgrid.operators.joins import skew_aware_lookup_join
from doorgrid.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)

MAX_ORDER = 6
BYTES_PER_PASS = 1024 * 1024

# Stored costs are rounded to multiples of this so that summation order cannot affect ties.
_COST_QUANTUM = 2.0**-30


def count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count the occurrences in ``text`` of each ``gram`` per ``lang``, as ``n``.

    ``uses`` counts only the positions where no longer n-gram ends, and is null if there are none.
    """
    is_longest = col("suffix") == col("gram")
    return (
        labelled_df.mapInArrow(
            partial(_count_batch_ngrams, order=order), "lang string, gram long, n long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("suffix", explode(_suffixes(order)))
        .dropna(subset="suffix")
        .groupBy("lang", "suffix")
        .agg(F.sum("n").alias("n"), F.sum(when(is_longest, col("n"))).alias("uses"))
        .withColumnRenamed("suffix", "gram")
    )


class ContextTree:
    """A static model of one language, stored as the bit cost of each prediction and escape.

    A byte seen after a context was also seen after every suffix of that context. An escape
    therefore excludes exactly the bytes seen in the context it leaves, and the resulting saving in
    the next shorter context can be subtracted from the escape cost in advance.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(ngrams)
        self._grams = ngrams[sort_indices]
        counts = counts[sort_indices]
        self._contexts, context_starts, n_symbols = np.unique(
            self._grams >> 8, return_index=True, return_counts=True
        )
        context_weights = np.add.reduceat(counts, context_starts) + n_symbols
        ngram_weights = np.repeat(context_weights, n_symbols)
        self._gram_bits = np.log2(ngram_weights / counts)

        ngram_lengths = np.searchsorted(
            1 << 8 * np.arange(1, MAX_ORDER + 2), self._grams, "right"
        )
        backoff_indices = np.searchsorted(
            self._grams, _suffix(self._grams, ngram_lengths - 1)
        )
        excluded_counts = np.add.reduceat(
            np.where(ngram_lengths > 1, counts[backoff_indices], 1), context_starts
        )
        backoff_weights = np.where(
            ngram_lengths > 1, ngram_weights[backoff_indices], 256
        )[context_starts]
        self._escape_bits = np.log2(
            context_weights
            / n_symbols
            * (backoff_weights - excluded_counts)
            / backoff_weights
        )

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte, backing off to shorter contexts."""
        bits = np.zeros(len(ngrams))
        is_unresolved = np.ones(len(ngrams), bool)
        for length in range(order + 1, 0, -1):
            indices = np.flatnonzero(is_unresolved & (ngrams >= 1 << 8 * length))
            suffixes = _suffix(ngrams[indices], length)
            is_seen, costs = _lookup_sorted(self._grams, self._gram_bits, suffixes)
            costs[~is_seen] = _lookup_sorted(
                self._contexts, self._escape_bits, suffixes[~is_seen] >> 8
            )[1]
            bits[indices] += costs
            is_unresolved[indices[is_seen]] = False
        return bits + 8 * is_unresolved


class InMemoryTrees:
    """In-memory context trees for all ``languages``. ``counts`` must be small enough to collect."""

    def __init__(self, counts: DataFrame, languages: Sequence[str], order: int):
        counts_table = counts.select("lang", "gram", "n").toArrow()
        language_tables = (
            counts_table.filter(pc.field("lang") == language) for language in languages
        )
        self._trees = [
            ContextTree(table["gram"].to_numpy(), table["n"].to_numpy())
            for table in language_tables
        ]
        self._order = order

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        lengths = np.zeros((len(texts), len(self._trees)))
        for ngrams, text_offsets in _grams(*to_bytes_and_offsets(texts), self._order):
            unique_ngrams, inverse = _unique_with_inverse(ngrams)
            costs_by_language = (
                tree.bits(unique_ngrams, self._order) for tree in self._trees
            )
            _accumulate_code_lengths(lengths, costs_by_language, inverse, text_offsets)
        return lengths


class TableBackedTrees:
    """Context trees for all ``languages`` in a table, with up to ``max_cached_costs`` in memory."""

    def __init__(
        self,
        counts: DataFrame,
        languages: Sequence[str],
        order: int,
        max_cached_costs: int,
    ):
        self._languages = list(languages)
        self._order = order
        self._nodes = materialize_with_cleanup(partial(_nodes, counts, order))
        with scratch_scope():
            frequent_costs = self._priced(
                _select_frequent_ngrams(counts, max_cached_costs // len(languages))
            ).toArrow()
        self._common = NgramCostTable(frequent_costs, len(languages), order)

    def code_lengths(self, texts_df: DataFrame) -> DataFrame:
        """Return each row's ``key`` and the code length of its ``text`` per language, as ``bits``.

        The texts are read once and never shuffled; only their rare n-grams are.
        """
        schema = f"serial long, key {dict(texts_df.dtypes)['key']}, bits array<double>"
        indexed_df = texts_df.withColumn("serial", monotonically_increasing_id())
        scored_df = materialize(
            indexed_df.mapInArrow(self._common.code, f"{schema}, gram long, n long")
        )
        rare_df = scored_df.select("serial", "gram", "n").dropna()
        costs_df = materialize(
            self._priced(materialize(rare_df.groupBy("gram").count()))
        )
        rare_bits_df = (
            skew_aware_lookup_join(rare_df, costs_df, ["gram"], "count")
            .groupBy("serial")
            .agg(self._sums(col("n")).alias("rest"))
        )
        total_bits = coalesce(
            zip_with(
                "bits", "rest", lambda cached_bits, rare_bits: cached_bits + rare_bits
            ),
            "bits",
        )
        joined_df = scored_df.filter(isnull("gram")).join(
            rare_bits_df, "serial", "left"
        )
        return joined_df.select("key", total_bits.alias("bits"))

    def _priced(self, ngrams_df: DataFrame) -> DataFrame:
        """Add each ``gram``'s cost per language as ``bits``. Hot nodes near the root are salted."""
        path_nodes_df = (
            ngrams_df.withColumn("suffix", explode(_suffixes(self._order)))
            .dropna(subset="suffix")
            .withColumn("node", explode(array("suffix", -shiftright("suffix", 8))))
            .drop("suffix")
        )
        ordered_costs = transform(
            lit(self._languages), lambda lang: col("shares")[lang]
        )
        node_costs_df = materialize(
            path_nodes_df.groupBy("node")
            .agg(count("*").alias("visits"))
            .join(self._nodes, "node")
            .select("node", "visits", ordered_costs.alias("bits"))
        )
        return (
            skew_aware_lookup_join(
                path_nodes_df, node_costs_df, ["node"], "visits", "inner"
            )
            .groupBy(*ngrams_df.columns)
            .agg(
                transform(self._sums(lit(1)), lambda path_cost: path_cost + 8).alias(
                    "bits"
                )
            )
        )

    def _sums(self, weight: Column) -> Column:
        return array(
            *(
                F.sum(col("bits")[index] * weight)
                for index in range(len(self._languages))
            )
        )


class NgramCostTable:
    """Lookup table of the last byte's cost per language for selected n-grams, including escapes."""

    def __init__(self, costs: pa.Table, n_languages: int, order: int):
        costs = costs.sort_by("gram")
        bits = costs["bits"].combine_chunks().flatten().to_numpy()
        # 0 is never a valid n-gram. This sentinel avoids special-casing lookups in an empty table.
        self._grams = np.append(0, costs["gram"].to_numpy())
        self._bits = np.append(np.zeros(n_languages), bits).reshape(-1, n_languages).T
        self._order = order

    def code(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text, yield a row of total ``bits`` for cached n-grams, plus one per miss."""
        for batch in iter_text_batches(batches):
            types = {"key": batch["key"].type, "bits": pa.list_(pa.float64())}
            schema = pa.schema(
                {"serial": pa.int64(), **types, "gram": pa.int64(), "n": pa.int64()}
            )
            lengths = np.zeros((batch.num_rows, len(self._bits)))
            for ngrams, text_offsets in _grams(
                *to_bytes_and_offsets(batch["text"]), self._order
            ):
                unique_ngrams, inverse = _unique_with_inverse(ngrams)
                is_cached, indices = _lookup_sorted(
                    self._grams, np.arange(len(self._grams)), unique_ngrams
                )
                _accumulate_code_lengths(
                    lengths,
                    (bits[indices] for bits in self._bits),
                    inverse,
                    text_offsets,
                )
                miss_positions = np.flatnonzero(~is_cached[inverse])
                row_ids = batch["serial"].take(
                    np.searchsorted(text_offsets, miss_positions, "right") - 1
                )
                rare_ngrams = pa.table(
                    {"serial": row_ids, "gram": ngrams[miss_positions]}
                )
                rare_ngrams = rare_ngrams.group_by(
                    rare_ngrams.column_names, False
                ).aggregate([([], "count_all")])
                yield from _align_to_schema(
                    rare_ngrams.rename_columns({"count_all": "n"}), schema
                )
            bits = pa.array(list(lengths), types["bits"])
            yield from _align_to_schema(
                pa.table(batch).append_column("bits", bits), schema
            )


def _nodes(counts: DataFrame, order: int) -> DataFrame:
    """Return each ``node``'s cost contribution per language, as ``shares``.

    A node is an n-gram or a negated context. A byte costs 8 bits plus the contributions of all
    nodes on its path. A context contributes its escape cost. An n-gram contributes its own cost
    minus that escape cost and the cost of its next shorter suffix. No window partition or join key
    here has more rows than there are byte values.
    """
    context = shiftright("gram", 8)
    context_window = Window.partitionBy("lang", context)
    weight = F.sum(col("n") + 1).over(context_window).alias("weight")
    weighted_df = materialize(counts.select("lang", "gram", "n", weight))
    backoff_df = weighted_df.toDF("lang", "shorter", "next_n", "next_weight")
    remaining_weight = col("next_weight") - F.sum("next_n").over(context_window)
    escape_ratio = (
        col("weight")
        / count("*").over(context_window)
        * remaining_weight
        / col("next_weight")
    )
    gain_ratio = col("weight") / col("n") * col("next_n") / col("next_weight")
    costs_df = materialize(
        weighted_df.withColumn(
            "shorter", array_max(array_remove(_suffixes(order), col("gram")))
        )
        .join(backoff_df, ["lang", "shorter"], "left")
        .fillna({"next_n": 1, "next_weight": 256})
        .select(
            "lang",
            "gram",
            _bits(escape_ratio).alias("escape"),
            _bits(gain_ratio).alias("gain"),
        )
    )
    ngram_nodes_df = costs_df.select("gram", "lang", col("gain") - col("escape"))
    return (
        ngram_nodes_df.union(costs_df.select(-context, "lang", "escape").distinct())
        .toDF("node", "lang", "share")
        .groupBy("node")
        .agg(map_from_entries(collect_list(struct("lang", "share"))).alias("shares"))
    )


def _select_frequent_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent n-grams.

    ``uses`` is bucketed on a log scale in steps of about 20%, and only whole buckets are selected.
    """
    bucket = floor(4 * log2(F.sum("uses"))).alias("level")
    ngrams_df = materialize(counts.dropna(subset="uses").groupBy("gram").agg(bucket))
    histogram = sorted(ngrams_df.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = accumulate(row["count"] for row in histogram)
    selected_buckets = [
        row["level"]
        for row, total in zip(histogram, cumulative_counts)
        if total <= limit
    ]
    return ngrams_df.filter(col("level").isin(selected_buckets)).select("gram")


def _bits(ratio: Column) -> Column:
    return rint(log2(ratio) / _COST_QUANTUM) * _COST_QUANTUM


def _suffixes(order: int) -> Column:
    """Return the suffix of ``gram`` for each length, or null where the n-gram is too short."""
    ngram = col("gram")
    markers = (1 << 8 * length for length in range(1, order + 2))
    return array(
        *(when(ngram >= marker, ngram % marker + marker) for marker in markers)
    )


def _count_batch_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for ngrams, _ in _grams(*to_bytes_and_offsets(texts), order):
                unique_ngrams, counts = pc.value_counts(ngrams).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": unique_ngrams,
                        "n": counts,
                    }
                )


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> Iterator[tuple]:
    """For each chunk, yield the n-gram ending at each byte and the text offsets within the chunk.

    A text may span several chunks. The context is truncated only at the start of a text.
    """
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    for start in range(0, len(data), BYTES_PER_PASS):
        ngrams = _suffix(byte_windows[start : start + BYTES_PER_PASS], order + 1)
        for position in range(order):
            indices = offsets[:-1][np.diff(offsets) > position] + position - start
            indices = indices[(indices >= 0) & (indices < len(ngrams))]
            ngrams[indices] = _suffix(ngrams[indices], position + 1)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _suffix(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    marker = 1 << 8 * length
    return ngrams & (marker - 1) | marker


def _unique_with_inverse(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique n-grams and the inverse indices, deduplicating before the sort."""
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_ngrams, ranks[encoded.indices.to_numpy()]


def _accumulate_code_lengths(
    lengths: np.ndarray,
    costs_by_language: Iterable[np.ndarray],
    inverse: np.ndarray,
    text_offsets: np.ndarray,
) -> None:
    """Add each text's n-gram costs under each language to ``lengths`` in place."""
    is_non_empty = np.diff(text_offsets) > 0
    for language_index, costs in enumerate(costs_by_language):
        lengths[is_non_empty, language_index] += np.add.reduceat(
            costs[inverse], text_offsets[:-1][is_non_empty]
        )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple:
    """Look up ``query_keys`` in sorted ``keys``; return a match mask and values (0 if missing)."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    is_found = keys[indices] == query_keys
    return is_found, values[indices] * is_found


def _align_to_schema(table: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    """Convert the table to batches matching ``schema``, filling missing columns with nulls."""
    columns = [
        (
            table[field.name]
            if field.name in table.column_names
            else pa.nulls(len(table), field.type)
        )
        for field in schema
    ]
    return pa.table(columns, schema=schema).to_batches()
