"""Geometric medians (points that minimize mean distance) for groups of any size."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    col,
    collect_list,
    floor,
    hypot,
    log2,
    percentile_approx,
    struct,
)

from doorgrid.operators import kernels
from doorgrid.operators.joins import lookup_join, union_all
from doorgrid.storage.scratch import materialize

_SECTORS = 256
_RINGS_PER_DOUBLING = 8
_PASSES_PER_REFINEMENT = 6


def geometric_medians(
    points_df: DataFrame,
    key: str,
    relative_error: float = 0.0009,
    absolute_error: float = 0.45,
) -> DataFrame:
    """Return ``n_points``, a median (``x``, ``y``) and its exact ``mean_distance`` per ``key``.

    Each iteration bins a group's points by ring and sector around its current centre, then finds
    the median of this bounded-size summary. Binning can only reduce distances, so the summary
    gives a lower bound on the optimal mean distance. A group has converged when the exact mean
    distance from its centre is within the error tolerances of that bound.
    """
    weighted_df = materialize(
        points_df.groupBy(key, "x", "y").agg(F.count("*").alias("weight"))
    )
    centres_df = weighted_df.groupBy(key).agg(
        *(percentile_approx(axis, 0.5, 100).alias(f"centre_{axis}") for axis in "xy")
    )
    has_converged = (
        col("mean_distance")
        <= col("move.floor") * (1 + relative_error) + absolute_error
    )
    converged_dfs = []
    for iteration in count():
        refinement_factor = 2 ** (iteration // _PASSES_PER_REFINEMENT)
        unconverged_df = lookup_join(weighted_df, centres_df, [key], "inner")
        step_df = materialize(
            _compute_median_step(unconverged_df, key, refinement_factor)
        )
        converged_dfs.append(step_df.filter(has_converged))
        # Damp every third step to prevent oscillation between two equally weighted clusters.
        step_size = 0.5 if iteration % 3 == 2 else 1.0
        new_centre = {
            f"centre_{a}": col(f"centre_{a}") + step_size * col(f"move.{a}")
            for a in "xy"
        }
        centres_df = (
            step_df.filter(~has_converged)
            .withColumns(new_centre)
            .select(key, *new_centre)
        )
        if centres_df.isEmpty():
            break
    result_df = union_all(converged_dfs).withColumnsRenamed(
        {"centre_x": "x", "centre_y": "y"}
    )
    return result_df.select(key, "n_points", "x", "y", "mean_distance")


def _compute_median_step(
    points_df: DataFrame, key: str, refinement_factor: int
) -> DataFrame:
    """Compute each group's mean distance from its centre and offset ``move`` to its binned median."""
    dx = col("x") - col("centre_x")
    dy = col("y") - col("centre_y")
    distance = hypot(dx, dy)
    weight = col("weight")
    ring = floor(log2(distance + 1) * (_RINGS_PER_DOUBLING * refinement_factor))
    sector = floor(atan2(dy, dx) * (_SECTORS * refinement_factor / math.tau))
    median_udf = arrow_udf(kernels.weighted_medians, "x double, y double, floor double")
    group_cols = [key, "centre_x", "centre_y"]
    return (
        points_df.groupBy(*group_cols, ring, sector)
        .agg(
            (F.sum(dx * weight) / F.sum(weight)).alias("x"),
            (F.sum(dy * weight) / F.sum(weight)).alias("y"),
            F.sum(distance * weight).alias("distance"),
            F.sum(weight).alias("weight"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("n_points"),
            (F.sum("distance") / F.sum("weight")).alias("mean_distance"),
            collect_list(struct("x", "y", "weight")).alias("move"),
        )
        .withColumn("move", median_udf("move"))
    )
