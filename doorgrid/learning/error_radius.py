"""Estimate the radius around a geocoded point that contains the true point 90% of the time.

The model is a lookup table of error quantiles by match tier and by the spatial dispersion of the
addresses sharing the match key. Groups with too few examples fall back to a coarser grouping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    log1p,
    percentile_approx,
    try_divide,
)

from doorgrid.functions.geo import distance_m
from doorgrid.operators.gazetteer import MATCH_FIELDS, tier_key, explode_by_tier
from doorgrid.operators.joins import lookup_join

QUANTILE = 0.9
MIN_EXAMPLES = 30

# Ordered from finest to coarsest.
_GROUPINGS = (("tier", "scatter"), ("tier",), ())


def with_scatter(errors: DataFrame, is_known: Column) -> DataFrame:
    """Add ``scatter``, the dispersion around the matched point of other addresses with its key.

    It is floor(2 * mean(ln(1 + metres))), or null if there are no other addresses. Only points
    from rows satisfying ``is_known`` are used, excluding the row's own (leave-one-out).
    """
    join_keys = ["tier", *MATCH_FIELDS]
    matched = errors.filter(col("tier").isNotNull()).withColumns(tier_key())
    # A key has at most two matches: its first address, and its second when geocoding the first.
    distinct_matches = matched.select(
        *join_keys, "matched_address", "matched_point"
    ).distinct()
    known_points = errors.filter(is_known).select(
        "code_address", *MATCH_FIELDS, "lon", "lat"
    )
    log_distance = log1p(
        distance_m("lon", "lat", "matched_point.lon", "matched_point.lat")
    )
    sums = (
        lookup_join(
            explode_by_tier(known_points).hint("merge"),
            distinct_matches,
            join_keys,
            "inner",
        )
        .filter(col("code_address") != col("matched_address"))
        .groupBy("tier", "matched_address")
        .agg(F.sum(_to_fixed_point(log_distance)).alias("_sum"), count("*").alias("_n"))
    )
    self_count = is_known.cast("int")
    mean = try_divide(
        col("_sum") - self_count * _to_fixed_point(log1p("error_m")),
        col("_n") - self_count,
    )
    return (
        lookup_join(matched, sums, ["tier", "matched_address"])
        .withColumn("scatter", floor(mean * 2e-6))
        .drop("_sum", "_n")
    )


def train(examples: DataFrame) -> DataFrame:
    """Compute ``radius_m`` for each ``group`` with enough examples, plus the global fallback."""
    return (
        examples.select(explode(array(*_groups())).alias("group"), "error_m")
        .groupBy("group")
        .agg(
            percentile_approx("error_m", QUANTILE).alias("radius_m"),
            count("*").alias("n"),
        )
        .filter((col("n") >= MIN_EXAMPLES) | (col("group") == _groups()[-1]))
    )


def with_radius(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``radius_m`` from the finest matching group in the model, defaulting to 0."""
    radius_cols = [f"_radius{i}" for i in range(len(_GROUPINGS))]
    for group, radius_col in zip(_groups(), radius_cols):
        radius_lookup = model.select("group", col("radius_m").alias(radius_col))
        df = lookup_join(df.withColumn("group", group), radius_lookup, ["group"])
    return df.withColumn("radius_m", coalesce(*radius_cols, lit(0.0))).drop(
        "group", *radius_cols
    )


def _groups() -> list[Column]:
    return [concat_ws("/", lit(len(columns)), *columns) for columns in _GROUPINGS]


def _to_fixed_point(value: Column) -> Column:
    """Scale to an integer, so sums are order-independent and a row's value subtracts exactly."""
    return floor(value * 1e6)
