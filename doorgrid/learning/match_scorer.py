"""Estimate the probability that an input address and a census address are the same place."""

import time

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
)

from doorgrid.functions.reuse import evaluate_once
from doorgrid.functions.street import clean_line, expand_abbreviations
from doorgrid.functions.text import empty_to_null, standardize_cep, standardize_text
from doorgrid.operators.gazetteer import MATCH_FIELDS, with_census_fields
from doorgrid.storage.files import Folder
from doorgrid.storage.scratch import materialize

N_FEATURES = 12

_SUCCESS_MARKER = "_complete"

# Looser than the geocoder's rule: a last word such as '12A' or '420-1' counts as a number too.
_TRAILING_NUMBER_PATTERN = (
    r"(?s)\A([^ ]++ [^ ]++.*?)(?: Nº?)? (?:S/N|(?=[0-9])0*+([0-9]*+)[^ ]*+)\z"
)


def with_features(pairs: DataFrame, census: DataFrame) -> DataFrame:
    """Add ``features`` comparing an input address with the census row for ``code_address``.

    Every feature has low cardinality, so training rows aggregate into a bounded number of
    distinct vectors. Pairs with a missing candidate also get features.
    """
    candidate = struct(*MATCH_FIELDS).alias("_census")
    candidates = with_census_fields(census).select("code_address", candidate)
    street = regexp_replace("_line", _TRAILING_NUMBER_PATTERN, "$1")
    input_fields = {
        "_rua": expand_abbreviations("_typed_street"),
        "_numero": empty_to_null(regexp_extract("_line", _TRAILING_NUMBER_PATTERN, 2)),
        "_bairro": standardize_text("bairro"),
    }
    comparisons = {
        "_street": _edit_similarity("_rua", "_census.rua"),
        "_number": col("_numero") == col("_census.numero"),
        "_cep": standardize_cep("cep") == col("_census.cep"),
    }
    compared = (
        pairs.withColumn("_line", clean_line("logr_completo"))
        .withColumn("_typed_street", evaluate_once(street))
        .withColumns(input_fields)
        .join(candidates, "code_address", "left")
        .withColumns(comparisons)
    )
    same_street = col("_street") >= 0.8
    both_numbers_null = col("_numero").isNull() & col("_census.numero").isNull()
    # Features capture field agreement, or nulls on a matching street. With neither, all are zero.
    features = [
        col("_street"),
        col("_number"),
        col("_cep"),
        col("_census.rua").endswith(col("_rua")),
        col("code_muni") == col("_census.code_muni"),
        _edit_similarity("_bairro", "_census.bairro"),
        same_street,
        same_street & col("_number"),
        same_street & both_numbers_null,
        *(same_street & col(name).isNull() for name in ("_numero", "_bairro", "_cep")),
    ]
    feature_array = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    return compared.select(*pairs.columns, feature_array.alias("features"))


def train(
    labelled_df: DataFrame, label_col: str = "same_place"
) -> LogisticRegressionModel:
    """Fit a logistic regression on distinct examples weighted by count, scanning the input once.

    One all-zero example per class acts as a prior, so a model can be fitted even without labels.
    """
    examples = labelled_df.select(
        "features", col(label_col).cast("double").alias("label")
    )
    classes = labelled_df.sparkSession.range(2, numPartitions=1)
    prior = classes.select(array_repeat(lit(0.0), N_FEATURES), "id")
    weighted_examples = materialize(
        examples.union(prior).groupBy("features", "label").count()
    )
    # Sort the input so that floating-point sums, and therefore the model, are deterministic.
    sorted_examples = weighted_examples.orderBy("features", "label")
    estimator = LogisticRegression(
        featuresCol="vector", weightCol="count", regParam=0.003, maxIter=30, tol=1e-4
    )
    return estimator.fit(
        sorted_examples.withColumn("vector", array_to_vector("features"))
    )


def with_scores(features_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the match probability ``score`` and the boolean ``predicted`` to rows with features."""
    scored = model.transform(
        features_df.withColumn("vector", array_to_vector("features"))
    )
    score = F.round(vector_to_array("probability")[1], 9).alias("score")
    return scored.select(*features_df.columns, score).withColumn(
        "predicted", col("score") >= 0.5
    )


def save_model(spark: SparkSession, model: LogisticRegressionModel, path: str) -> None:
    """Save a model to a new subfolder of ``path``, keeping earlier versions."""
    folder = Folder(spark, path)
    version = f"v{time.time_ns()}"
    model.save(folder.path(version))
    folder.write_text(f"{version}/{_SUCCESS_MARKER}", "")


def load_model(spark: SparkSession, path: str) -> LogisticRegressionModel:
    """Load the latest model version under ``path`` that has a success marker."""
    folder = Folder(spark, path)
    complete_versions = [
        name for name in folder.names() if folder.exists(f"{name}/{_SUCCESS_MARKER}")
    ]
    if not complete_versions:
        raise FileNotFoundError(f"no model has been saved in {path}")
    return LogisticRegressionModel.load(folder.path(complete_versions[-1]))


def _edit_similarity(left_col: str, right_col: str) -> Column:
    """Return one minus the normalized Levenshtein distance, rounded to one decimal place."""
    max_length = greatest(length(left_col), length(right_col))
    return F.round(1 - try_divide(levenshtein(left_col, right_col), max_length), 1)
