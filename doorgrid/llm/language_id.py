"""Language identification using prediction by partial matching (PPM).

Each language has a tree of variable-length byte contexts, counted over all its training texts.
A text is assigned to the language whose static tree would compress it into the fewest bits. See
``context_trees`` for the trees and the code length computation.
"""

import math
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from doorgrid.llm.context_trees import (
    MAX_ORDER,
    InMemoryTrees,
    TableBackedTrees,
    count_ngrams,
)
from doorgrid.llm.documents import (
    filter_by_decisions,
    text_hash,
    configure_arrow_batch_size,
    sanitize_text,
)
from doorgrid.operators.joins import skew_aware_lookup_join, union_all
from doorgrid.storage.scratch import materialize, materialize_with_cleanup, release

UNDETERMINED = "und"
DEFAULT_ORDER = 4
MAX_IN_MEMORY_NGRAMS = 2_000_000
MAX_LANGUAGES = 2_000

_PREDICTION_SCHEMA = "lang_pred string, score double, code_bits double"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, with their context trees and negative log2 priors."""

    order: int
    languages: tuple[str, ...]
    trees: InMemoryTrees | TableBackedTrees
    prior_bits: tuple[float, ...]


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = DEFAULT_ORDER,
    held_grams: int = MAX_IN_MEMORY_NGRAMS,
) -> LanguageModel:
    """Fit a model on labelled documents using ``count_contexts`` and ``build_language_model``."""
    return build_language_model(
        count_contexts(docs, text_col, lang_col, order), order, held_grams
    )


def count_contexts(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = DEFAULT_ORDER,
) -> DataFrame:
    """Count contexts of up to ``order`` bytes over the full text of each labelled document.

    Null and empty texts contribute no counts, and duplicate rows are counted each time. The result
    is a plain DataFrame that can be saved to reuse the model in later runs.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    configure_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    return count_ngrams(labelled.filter(isnotnull("lang")), order)


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Sum the n-gram counts of several corpora. All must have been counted with the same order."""
    sums = (F.sum(name).alias(name) for name in ("n", "uses"))
    return union_all(counts).groupBy("lang", "gram").agg(*sums)


def build_language_model(
    counts: DataFrame,
    order: int = DEFAULT_ORDER,
    held_grams: int = MAX_IN_MEMORY_NGRAMS,
) -> LanguageModel:
    """Build a model from n-gram counts of the given ``order``, without pruning any contexts.

    A model with more than ``held_grams`` n-grams is backed by a table in scratch storage, with only
    that many code lengths cached in memory. This affects performance but not predictions.
    """
    counts = materialize(counts)
    n_bytes = F.sum(when(col("gram") < 1 << 16, col("n"))).alias("n_bytes")
    per_language = counts.groupBy("lang").agg(count("*").alias("n_grams"), n_bytes)
    language_stats = sorted(per_language.take(MAX_LANGUAGES + 1))
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"over {MAX_LANGUAGES} distinct labels can't all be languages")
    languages = tuple(row.lang for row in language_stats)
    if sum(row.n_grams for row in language_stats) <= held_grams:
        trees = InMemoryTrees(counts, languages, order)
    else:
        trees = TableBackedTrees(counts, languages, order, held_grams)
    release(counts)
    total_bytes = sum(row.n_bytes for row in language_stats)
    prior_bits = tuple(math.log2(total_bytes / row.n_bytes) for row in language_stats)
    return LanguageModel(order, languages, trees, prior_bits)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` and the full text's ``code_bits``.

    All rows are preserved, including duplicates, and existing columns with these names are
    replaced. Ties between languages are broken alphabetically. Texts that are null or contain no
    letters get 'und' with score 0 and a null code length, as do all texts if the model is empty.

    In-memory trees need no shuffle. With table-backed trees, predictions are joined back to the
    input rows, so select only the columns you need from the result.
    """
    if isinstance(model.trees, InMemoryTrees):
        return docs.withColumns(_answer(_predict_in_memory(docs, text_col, model)))
    digest_col, prediction_col, count_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "found", "copies")
    )
    predictions = _predict_by_join(docs, text_col, model).select(
        "digest", "found", "copies"
    )
    keyed = docs.withColumn(digest_col, _digest(text_col))
    joined = skew_aware_lookup_join(
        keyed,
        predictions.toDF(digest_col, prediction_col, count_col),
        [digest_col],
        count_col,
    )
    return joined.withColumns(_answer(col(prediction_col))).drop(
        digest_col, prediction_col, count_col
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 6.0,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows confidently identified as one of ``languages`` (default: all).

    The score is only relative to the model's languages. Text in an unknown language is rejected
    when its code length exceeds ``max_bits_per_byte``, with an allowance for the first bytes, which
    have little context.
    """
    target_languages = model.languages if languages is None else languages

    def should_keep(prediction: Column, n_bytes: Column) -> Column:
        language, score, code_bits = _answer(prediction).values()
        is_confident = (score >= min_score) & (
            code_bits <= max_bits_per_byte * (n_bytes + model.order)
        )
        return language.isin(*target_languages) & is_confident.eqNullSafe(True)

    if isinstance(model.trees, InMemoryTrees):
        return docs.filter(
            should_keep(
                _predict_in_memory(docs, text_col, model), octet_length(text_col)
            )
        )
    keep_flag = should_keep(col("found"), col("n_bytes")).alias("kept")
    predictions = _predict_by_join(docs, text_col, model)
    rejected = predictions.select(
        col("digest").alias("doc_id"), "text_hash", keep_flag
    ).filter("not kept")
    digest_col = f"digest_{uuid.uuid4().hex}"
    keyed = docs.withColumn(digest_col, _digest(text_col))
    return filter_by_decisions(keyed, rejected, digest_col, text_col).drop(digest_col)


def _predict_in_memory(docs: DataFrame, text_col: str, model: LanguageModel) -> Column:
    """Build a prediction column from in-memory trees, null where no prediction is possible."""
    configure_arrow_batch_size(docs.sparkSession)
    if not model.languages:
        return lit(None).cast(f"struct<{_PREDICTION_SCHEMA}>")
    trees = model.trees
    predict = partial(_predict_from_code_lengths, model.languages, model.prior_bits)

    @arrow_udf(_PREDICTION_SCHEMA)
    def identify_language(texts: pa.Array) -> pa.Array:
        return predict(trees.code_lengths(texts))

    return when(_has_letter(text_col), identify_language(sanitize_text(text_col)))


def _predict_by_join(docs: DataFrame, text_col: str, model: LanguageModel) -> DataFrame:
    """Return digest, text_hash, n_bytes, copies and the prediction (``found``) per distinct text."""
    configure_arrow_batch_size(docs.sparkSession)
    predict = partial(_predict_from_code_lengths, model.languages, model.prior_bits)

    @arrow_udf(_PREDICTION_SCHEMA)
    def identify_language(bits: pa.Array) -> pa.Array:
        return predict(bits.flatten().to_numpy().reshape(len(bits), -1))

    key = struct(
        _digest(text_col).alias("digest"),
        text_hash(text_col),
        octet_length(text_col).alias("n_bytes"),
        _has_letter(text_col).alias("has_letter"),
    )
    texts = docs.select(key.alias("key"), sanitize_text(text_col).alias("text"))
    prediction = when(col("key.has_letter"), identify_language("bits")).alias("found")
    return materialize_with_cleanup(
        lambda: model.trees.code_lengths(texts)
        .groupBy("key")
        .agg(F.min("bits").alias("bits"), count("*").alias("copies"))
        .select("key.*", "copies", prediction)
    )


def _predict_from_code_lengths(
    languages: Sequence[str], prior_bits: Sequence[float], bits: np.ndarray
) -> pa.Array:
    """Predict the most probable language for each row of per-language code lengths."""
    total_bits = bits + prior_bits
    best_idx = total_bits.argmin(axis=1)
    score = 1 / np.exp2(total_bits.min(axis=1, keepdims=True) - total_bits).sum(axis=1)
    columns = [
        pa.array(languages).take(best_idx),
        score,
        bits[np.arange(len(best_idx)), best_idx],
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "code_bits"])


def _answer(prediction: Column) -> dict[str, Column]:
    return {
        "lang_pred": coalesce(prediction["lang_pred"], lit(UNDETERMINED)),
        "score": coalesce(prediction["score"], lit(0.0)),
        "code_bits": prediction["code_bits"],
    }


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _digest(text_col: str) -> Column:
    return unhex(sha2(text_col, 256))
