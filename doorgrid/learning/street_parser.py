"""Parse street lines into type, title, name and number with a model trained on structured fields.

The model stores value frequencies for each component. Every candidate segmentation of a line is
scored by the product of its components' frequencies. Unseen names are scored by their word shape.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    greatest,
    lit,
    log,
    regexp_replace,
    sequence,
    size,
    split,
    stack,
    when,
)

from doorgrid.functions.text import empty_to_null, standardize_text
from doorgrid.operators.joins import lookup_join
from doorgrid.operators.ordering import top_per_group

PARTS = ("tipo", "titulo", "nome", "numero")

# Smoothing: the probability of an unseen word and the pseudocount for an unseen value.
_UNSEEN_WORD_PROBABILITY = 1e-4
_UNSEEN_COUNT = 0.1


def build_labelled_lines(census_df: DataFrame) -> DataFrame:
    """Return ``code_address``, ``street_line`` and component labels for rows with a street name."""
    components_df = census_df.select(
        "code_address",
        standardize_text("nom_tipo_seglogr").alias("tipo"),
        standardize_text("nom_titulo_seglogr").alias("titulo"),
        standardize_text("nom_seglogr").alias("nome"),
        when(col("num_andress") > 0, col("num_andress").cast("string")).alias("numero"),
    )
    named_df = components_df.filter(col("nome").isNotNull())
    return named_df.select(
        "code_address", concat_ws(" ", *PARTS).alias("street_line"), *PARTS
    )


def train(labelled_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each (``feature``, ``value``) pair in the labelled examples."""
    features = _feature_columns()
    stack_args = [arg for name, value in features.items() for arg in (lit(name), value)]
    stacked = stack(lit(len(features)), *stack_args).alias("feature", "value")
    return labelled_df.select(stacked).groupBy("feature", "value").count()


def parse(lines_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the most likely components of each distinct ``street_line``.

    Joining the components with spaces reproduces the original line.
    """

    def join_feature_counts(candidates_df: DataFrame, feature: str) -> DataFrame:
        counts_df = model_df.filter(col("feature") == feature)
        lookup_df = counts_df.select("value", col("count").alias(f"n_{feature}"))
        return lookup_join(
            candidates_df.withColumn("value", _feature_columns()[feature]),
            lookup_df,
            ["value"],
        )

    remaining = col("rest")
    n_consumed = col("taken")
    candidates_df = (
        lines_df.select("street_line")
        .distinct()
        .withColumn("rest", split("street_line", " "))
    )
    for component in ("tipo", "titulo"):
        candidates_df = candidates_df.withColumn(
            "taken", explode(sequence(lit(0), size(remaining) - 1))
        )
        candidates_df = candidates_df.withColumns(
            {
                component: _words_to_text(F.slice(remaining, 1, n_consumed)),
                "rest": F.slice(remaining, n_consumed + 1, size(remaining)),
            }
        )
        candidates_df = join_feature_counts(candidates_df, component).filter(
            (n_consumed == 0) | col(f"n_{component}").isNotNull()
        )

    has_trailing_number = (size(remaining) > 1) & element_at(remaining, -1).rlike(
        r"\A[1-9][0-9]*\z"
    )
    candidates_df = candidates_df.withColumn(
        "taken", explode(sequence(lit(0), has_trailing_number.cast("int")))
    )
    candidates_df = candidates_df.withColumns(
        {
            "nome": _words_to_text(F.slice(remaining, 1, size(remaining) - n_consumed)),
            "numero": when(n_consumed == 1, element_at(remaining, -1)),
        }
    )
    for feature in ("nome", "shape"):
        candidates_df = join_feature_counts(candidates_df, feature)

    def smoothed_count(feature: str) -> Column:
        return coalesce(f"n_{feature}", lit(_UNSEEN_COUNT))

    unseen_name_score = log(smoothed_count("shape")) + (
        size(remaining) - n_consumed
    ) * log(lit(_UNSEEN_WORD_PROBABILITY))
    log_likelihood = (
        log(smoothed_count("tipo") * smoothed_count("titulo"))
        + greatest(log("n_nome"), unseen_name_score)
        + n_consumed * log(lit(_UNSEEN_WORD_PROBABILITY))
    )
    best_df = top_per_group(
        candidates_df, ["street_line"], [log_likelihood.desc(), *PARTS], 1
    )
    return best_df.select("street_line", *PARTS)


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name.

    A null type or title counts as a value. ``shape`` is the name's pattern of words and numbers.
    """
    shape = regexp_replace(regexp_replace("nome", "[^0-9 ]+", "w"), "[0-9]+", "9")
    return {
        "tipo": col("tipo"),
        "titulo": col("titulo"),
        "nome": col("nome"),
        "shape": shape,
    }


def _words_to_text(words: Column) -> Column:
    return empty_to_null(array_join(words, " "))
