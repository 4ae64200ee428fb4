"""Infer a person's municipality from the rest of their address.

The model is a lookup table of feature values, such as a postal code or a street within a state.
Each value votes for its most frequent municipality; a lower error rate gives a higher weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, log, min_by, struct

from doorgrid.functions.text import standardize_cep, standardize_text
from doorgrid.operators.joins import lookup_join
from doorgrid.operators.ordering import top_per_group
from doorgrid.operators.places import Places

# The SQL expressions that make up each feature. The empty feature matches every address. Coarse
# features use only the state and at most five CEP digits, giving about 140,000 values in total.
_COARSE_FEATURES = (
    (),
    ("state",),
    ("left(cep, 3)",),
    ("left(cep, 4)",),
    ("left(cep, 5)",),
    ("state", "left(cep, 3)"),
)
_FEATURES = (
    *_COARSE_FEATURES,
    ("state", "cep"),
    ("state", "bairro"),
    ("state", "street"),
    ("bairro", "street"),
)


def select_feature_fields(
    persons: DataFrame, places: Places, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols``, the label ``known_muni`` and the feature input fields."""
    return places.with_place(persons, "uf_dom", "codmun_dom").select(
        *passthrough_cols,
        col("muni.code").alias("known_muni"),
        col("state.code").alias("state"),
        standardize_cep("cep").alias("cep"),
        standardize_text("bairro").alias("bairro"),
        standardize_text("logradouro").alias("street"),
    )


def train(labelled_df: DataFrame) -> DataFrame:
    """Return the most frequent ``code_muni`` and its vote ``weight`` per (``kind``, ``clue``)."""
    n = col("count")
    error_rate = (F.sum(n) - F.max(n) + 1) / (F.sum(n) + 1)
    return (
        _explode_features(labelled_df)
        .groupBy("kind", "clue", "known_muni")
        .count()
        .groupBy("kind", "clue")
        .agg(
            min_by("known_muni", struct(-n, "known_muni")).alias("code_muni"),
            # Integer weights keep sums independent of aggregation order.
            ceil(-1000 * log(error_rate)).alias("weight"),
        )
    )


def with_prediction(df: DataFrame, id_col: str, model: DataFrame) -> DataFrame:
    """Add ``predicted_muni``, the municipality with the highest total vote weight.

    Coarse features are heavily skewed, so they use a broadcast join. Only the others are shuffled.
    """
    features = _explode_features(df).select(id_col, "kind", "clue")
    is_coarse = col("kind") < len(_COARSE_FEATURES)
    coarse_votes = features.filter(is_coarse).join(
        broadcast(model.filter(is_coarse)), ["clue", "kind"]
    )
    fine_votes = lookup_join(
        features.filter(~is_coarse), model.filter(~is_coarse), ["clue", "kind"], "inner"
    )
    votes = coarse_votes.unionByName(fine_votes)
    totals = votes.groupBy(id_col, "code_muni").agg(F.sum("weight").alias("weight"))
    top_candidates = top_per_group(totals, [id_col], [desc("weight"), "code_muni"], 1)
    predictions = top_candidates.select(
        id_col, col("code_muni").alias("predicted_muni")
    )
    return df.join(predictions, id_col, "left")


def _explode_features(df: DataFrame) -> DataFrame:
    """Return one row per address and hashed feature, skipping features with a null input."""

    def build_hash_sql(feature_index: int, exprs: tuple[str, ...]) -> str:
        all_not_null = " and ".join(
            ["true", *(f"{expr} is not null" for expr in exprs)]
        )
        return f"if({all_not_null}, xxhash64({', '.join([str(feature_index), *exprs])}), null)"

    hashes_sql = ", ".join(
        build_hash_sql(i, exprs) for i, exprs in enumerate(_FEATURES)
    )
    exploded = df.selectExpr("*", f"posexplode(array({hashes_sql})) as (kind, clue)")
    return exploded.filter("clue is not null")
