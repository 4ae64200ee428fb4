"""Approximate geocoding workload sizes. Each takes one pass and shuffles only small sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    least,
    lit,
    split,
)

from doorgrid.functions.text import serialize_row
from doorgrid.registers import ADDRESS

# 2^14 HyperLogLog buckets give a standard error of 0.8 percent.
_LOG2_BUCKETS = 14


def count_distinct_addresses(addresses: DataFrame) -> DataFrame:
    """Count rows and estimate distinct addresses by register and year, by register, and overall."""
    yearly = addresses.groupBy("register", "ano").agg(*_count_and_sketch_aggs())
    rollup_levels = expr(
        "stack(3, register, string(ano), register, 'all', 'all', 'all')"
    )
    return (
        yearly.select(rollup_levels.alias("register", "period"), "n_rows", "sketch")
        .filter(col("period").isNotNull())
        .groupBy("register", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_addresses"),
        )
    )


def estimate_cache_reuse(addresses: DataFrame) -> DataFrame:
    """Estimate distinct, cumulative and previously seen addresses per register and year."""
    year_window = Window.partitionBy("register").orderBy("ano")
    yearly_count = col("approx_addresses")
    cumulative_count = col("approx_cumulative")
    overlap = yearly_count + lag(cumulative_count).over(year_window) - cumulative_count
    return (
        addresses.groupBy("register", "ano")
        .agg(*_count_and_sketch_aggs())
        .withColumn("approx_addresses", hll_sketch_estimate("sketch"))
        .withColumn("sketch", hll_union_agg("sketch").over(year_window))
        .withColumn("approx_cumulative", hll_sketch_estimate("sketch"))
        .withColumn("approx_reused", least(greatest(overlap, lit(0)), yearly_count))
        .drop("sketch")
    )


def find_frequent_addresses(fields: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find addresses with a frequency of at least ``1 / one_in``, using a frequent-items sketch.

    The sketch error is under 25% of that threshold and the reporting cutoff is 75% of it, so no
    frequent address is missed and none below half the threshold is reported.
    """
    address_key = concat(
        col("code_muni").cast("string"), lit("|"), "numero", lit("|"), "rua"
    )
    top_k = expr(f"approx_top_k(door, {2 * one_in + 1}, {16 * one_in})")
    parts = split("item", r"\|", 3)
    return (
        fields.select(address_key.alias("door"))
        .agg(count("door").alias("total"), top_k.alias("frequent"))
        .select("total", inline("frequent"))
        .filter(
            col("item").isNotNull() & (col("count") >= 0.75 * col("total") / one_in)
        )
        .select(
            parts[0].cast("long").alias("code_muni"),
            parts[2].alias("rua"),
            parts[1].alias("numero"),
            col("count").alias("approx_rows"),
        )
    )


def _count_and_sketch_aggs() -> tuple[Column, Column]:
    sketch = hll_sketch_agg(serialize_row(*ADDRESS), _LOG2_BUCKETS)
    return count("*").alias("n_rows"), sketch.alias("sketch")
