"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier scores each text from its surface features. The prior comes from the *other*
documents with the same host and path. Each level of the site hierarchy is shrunk toward its parent,
and the top level toward the corpus mean. Shrinkage strength is estimated from the corpus: the lower
the between-site variance, the more documents it takes to move a site away from its parent.
"""

import math
import operator
import unicodedata
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    regexp_extract,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from doorgrid.functions.text import ColumnOrName, to_column
from doorgrid.llm.batches import iter_text_batches, iter_text_chunks
from doorgrid.llm.documents import filter_by_decisions, select_id_and_text, text_hash
from doorgrid.llm.url_filter import url_host, url_path
from doorgrid.operators.joins import lookup_join, skew_aware_lookup_join
from doorgrid.storage.scratch import materialize

FEATURES = (
    "log_words",
    "log_word_length",
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "repeated_words",
    "stuttered_words",
    "repeated_lines",
)
MAX_TRAINING_ROWS = 100_000
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e12

_PUNCTUATION = ".,;:?'\"()-’“”«»¿，。、"
_LETTER, _CAPITAL, _DIGIT, _SPACE, _MARK, _SYMBOL = range(6)
# Pseudocounts added to the ratio denominators so that very short texts don't get extreme values.
_PLAIN_CHARS, _PLAIN_WORDS = 20, 4
_L2_PENALTY = 1.0
_MAX_ITERATIONS = 100


def url_levels(url: ColumnOrName) -> list[Column]:
    """Return a URL's host and top-level directory as levels for ``compute_quality_scores``."""
    return [url_host(url), regexp_extract(url_path(url), "^/([^/]*)/", 1)]


def compute_quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[ColumnOrName],
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return doc_id, text_score, site_priors, score, kept and text_hash for every row.

    ``levels`` identify a document's site from coarse to fine, such as host and path; null is
    treated as a regular site. ``site_priors`` holds the expected fraction of good documents in the
    corpus, then its leave-one-out estimate at each level. ``text_score`` is the classifier's
    probability that the row is good, and ``score`` is the posterior. A row is kept if its score is
    at least ``threshold``.

    ``labels`` holds the id and a label of 1 (good) or 0 (bad). Other values are ignored, and
    multiple labels for an id are averaged. The classifier is fitted on a hash-based sample of at
    most ``max_training_rows`` labelled rows. Site priors use all documents, taking the label where
    available and the classifier's prediction otherwise. Without labels, every text scores 0.5. A
    null or blank text scores 0 and does not affect its site's prior. Duplicate rows get identical
    results, and other columns are ignored.
    """
    site_cols = [f"level_{i}" for i in range(len(levels))]
    level_exprs = [
        to_column(level).cast("string").alias(name)
        for level, name in zip(levels, site_cols)
    ]
    texts_df = select_id_and_text(
        docs, id_col, text_col, text_hash(text_col), *level_exprs
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts_df.drop("text").dtypes
    )
    doc_labels_df = (
        labels.select(
            col(id_col).alias("doc_id"), col(label_col).cast("double").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .dropna()
    )
    features_df = texts_df.mapInArrow(
        _extract_batch_features, f"{schema}, features array<float>"
    )
    df = materialize(lookup_join(features_df, doc_labels_df, ["doc_id"]))
    text_log_odds = _fit_classifier(df, max_training_rows)
    outcome = when(isnotnull("features"), coalesce("label", _sigmoid(col("text_odds"))))
    df = df.withColumn("text_odds", text_log_odds).withColumn("outcome", outcome)

    df = with_site_priors(df, site_cols)
    priors = col("site_priors")
    prior_shift = _logit(priors[len(site_cols)]) - _logit(priors[0])
    score = coalesce(_sigmoid(col("text_odds") + prior_shift), lit(0.0))
    return df.select(
        "doc_id",
        coalesce(_sigmoid(col("text_odds")), lit(0.0)).alias("text_score"),
        priors,
        score.alias("score"),
        (score >= threshold).alias("kept"),
        "text_hash",
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[ColumnOrName],
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Return the rows that ``compute_quality_scores`` keeps given ``options``, with all columns."""
    scores_df = compute_quality_scores(
        docs, labels, levels, id_col, text_col, **options
    )
    return filter_by_decisions(docs, scores_df.filter(~col("kept")), id_col, text_col)


def with_site_priors(df: DataFrame, site_cols: Sequence[str]) -> DataFrame:
    """Add ``site_priors``: the mean ``outcome``, then its leave-one-out posterior at each level.

    The input is aggregated once, to the finest level, and joined once. All other work runs on the
    per-site aggregates.
    """
    outcome = col("outcome")
    site_stats_df = materialize(
        df.filter(outcome.isNotNull())
        .groupBy(*site_cols)
        .agg(
            count("*").alias("n"),
            F.sum(outcome).alias("s"),
            F.sum(outcome**2).alias("q"),
        )
    )
    n, outcome_sum = site_stats_df.agg(F.sum("n"), F.sum("s")).first()
    priors = [lit(((outcome_sum or 0) + 1) / ((n or 0) + 2))]
    totals_df = site_stats_df.select(*site_cols, col("n").alias("site_rows"))
    for depth, site_col in enumerate(site_cols, 1):
        level_stats_df = site_stats_df.groupBy(*site_cols[:depth]).agg(
            *(F.sum(name).alias(name) for name in "nsq")
        )
        strength = estimate_prior_strength(level_stats_df, site_cols[: depth - 1])
        sums_df = level_stats_df.select(
            *site_cols[:depth], struct("n", "s").alias(f"{site_col}_sums")
        )
        totals_df = lookup_join(totals_df, sums_df, site_cols[:depth])
        n = zeroifnull(f"{site_col}_sums.n") - outcome.isNotNull().cast("int")
        outcome_sum = greatest(
            zeroifnull(f"{site_col}_sums.s") - zeroifnull(outcome), lit(0.0)
        )
        priors.append((least(outcome_sum, n) + strength * priors[-1]) / (n + strength))
    joined_df = (
        skew_aware_lookup_join(df, materialize(totals_df), site_cols, "site_rows")
        if site_cols
        else df
    )
    return joined_df.select(*df.columns, array(*priors).alias("site_priors"))


def estimate_prior_strength(
    level_stats_df: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the prior's effective sample size: within-site over between-site variance.

    ``level_stats_df`` holds each site's outcome count ``n``, sum ``s`` and sum of squares ``q``.
    Both variances are method-of-moments estimates from a nested ANOVA.
    """
    n, s = col("n").cast("double"), col("s")
    parent_stats_df = level_stats_df.groupBy(*parent_cols).agg(
        (count("*") - 1).alias("free_between"),
        F.sum(n - 1).alias("free_within"),
        (F.sum(s * s / n) - F.sum(s) ** 2 / F.sum(n)).alias("between"),
        F.sum(col("q") - s * s / n).alias("within"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
    )
    sums_df = parent_stats_df.drop(*parent_cols)
    dof_between, dof_within, ss_between, ss_within, weight = (
        sums_df.groupBy().sum().first()
    )
    if not (dof_between and dof_within):
        return MAX_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / weight
    return (
        min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
        if var_between > 0
        else MAX_STRENGTH
    )


def _fit_classifier(df: DataFrame, max_rows: int) -> Column:
    """Fit an L2-regularized logistic regression and return its log-odds expression.

    Uses Newton's method on standardized features.
    """
    sample = _sample_by_hash(
        df.dropna(subset=["label", "features"]), max_rows
    ).toArrow()
    weights = np.zeros(len(FEATURES) + 1)
    mean = np.zeros(len(FEATURES))
    scale = np.ones(len(FEATURES))
    if sample.num_rows:
        flat_values = (
            sample["features"].combine_chunks().flatten().to_numpy().astype(np.float64)
        )
        features = flat_values.reshape(sample.num_rows, -1)
        labels = sample["label"].to_numpy()
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.01)
        design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
        ridge = _L2_PENALTY * np.eye(len(weights))
        for _ in range(_MAX_ITERATIONS):
            probs = (1 + np.tanh(design @ weights / 2)) / 2
            hessian = (design.T * (probs * (1 - probs))) @ design + ridge
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - ridge @ weights
            )
            weights += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
    coefs = weights[1:] / scale
    terms = [col("features")[i] * coef for i, coef in enumerate(coefs.tolist())]
    return reduce(operator.add, terms) + float(weights[0] - coefs @ mean)


def _sample_by_hash(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the lowest-hash rows, prefiltering so that only about ``2 * max_rows`` are sorted."""
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", "text_hash"), 11) / 2.0**53
    fraction = (2 * max_rows + 100) / max(labelled_df.count(), 1)
    return (
        labelled_df.filter(uniform_hash < fraction)
        .orderBy(uniform_hash)
        .limit(max_rows)
        .select("features", "label")
    )


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    char_classes = None
    for batch in iter_text_batches(batches):
        if char_classes is None:
            char_classes = np.array(
                [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
                np.intp,
            )
        features = [
            _extract_text_features(text, char_classes)
            for text in batch["text"].cast("binary").to_pylist()
        ]
        feature_array = pa.array(features, pa.list_(pa.float32()))
        yield batch.drop_columns("text").append_column("features", feature_array)


def _extract_text_features(text: bytes, char_classes: np.ndarray) -> list[float] | None:
    """Compute the ``FEATURES`` values from counts summed over all chunks of a text."""
    chunk_stats = (
        _count_text_stats(chunk.decode(), char_classes)
        for chunk in iter_text_chunks(text)
    )
    (
        *class_counts,
        word_count,
        repeated_words,
        consecutive_repeats,
        repeated_line_chars,
    ) = map(sum, zip(*chunk_stats))
    if not word_count:
        return None
    length = sum(class_counts) + _PLAIN_CHARS
    n_chars = length - class_counts[_SPACE]
    n_words = word_count + _PLAIN_WORDS
    return [
        math.log(n_words),
        math.log(n_chars / n_words),
        *(
            class_counts[char_class] / n_chars
            for char_class in (_CAPITAL, _DIGIT, _SYMBOL, _MARK)
        ),
        repeated_words / n_words,
        consecutive_repeats / n_words,
        repeated_line_chars / length,
    ]


def _count_text_stats(text: str, char_classes: np.ndarray) -> list[int]:
    """Count characters per class, words and repetitions.

    Code points beyond the ``char_classes`` lookup table are counted as symbols.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    words, lines = text.split(), text.splitlines()
    return [
        *np.bincount(
            char_classes.take(code_points, mode="clip"), minlength=_SYMBOL + 1
        ).tolist(),
        len(words),
        len(words) - len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        sum(map(len, lines)) - sum(map(len, set(lines))),
    ]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _MARK if character in _PUNCTUATION else _SYMBOL


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-12)), lit(1 - 1e-12))
    return log(clipped / (1 - clipped))
