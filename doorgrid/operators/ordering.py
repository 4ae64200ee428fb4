"""Ordered computations within groups that may be too large for one task.

A window function processes a whole group in one task. Here rows are range-partitioned into slices
instead, so a large group spans many tasks. Each slice is processed independently, and one summary
row per group and slice propagates counts or values across slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from doorgrid.functions.text import ColumnOrName
from doorgrid.operators.joins import lookup_join, prepare_for_join
from doorgrid.storage.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so hot keys don't cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def mode_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by smallest value.

    ``weight_col`` names a column holding the number of rows that each input row represents.
    """
    frequency = F.sum(
        when(col(value_col).isNotNull(), col(weight_col) if weight_col else 1)
    ).alias("_n")
    value_counts = df.groupBy(*keys, value_col).agg(frequency).filter(col("_n") > 0)
    return top_per_group(value_counts, keys, [desc("_n"), value_col], 1).select(
        *keys, value_col
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and the group size ``n_rows``."""
    return with_row_numbers_from_slices(
        _range_partition(df, keys, order), keys, ["_slice"]
    ).drop("_slice")


def with_row_numbers_from_slices(
    df: DataFrame,
    keys: Sequence[str],
    slice_cols: Sequence[str],
    order: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Add ``row_no`` and ``n_rows`` to materialized rows already split into consecutive slices.

    ``slice_cols`` identify a slice and, unless ``order`` is given, also order the slices.
    The ``_position`` column must increase by one within each group and slice. The windows run
    over only one summary row per slice.
    """
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_size").over(
        group_window.orderBy(*(order or slice_cols))
    ) - col("_size")
    offsets = (
        df.groupBy(*keys, *slice_cols)
        .agg(count("*").alias("_size"), F.min("_position").alias("_first"))
        .select(
            *keys,
            *slice_cols,
            (preceding_count - col("_first") + 1).alias("_shift"),
            F.sum("_size").over(group_window).alias("n_rows"),
        )
    )
    return (
        lookup_join(df, prepare_for_join(offsets), [*keys, *slice_cols])
        .withColumn("row_no", col("_position") + col("_shift"))
        .drop("_position", "_shift")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median`` and its count of non-null values as ``n_rows``."""
    numbered = with_row_numbers(
        df.select(*keys, value_col).dropna(subset=[value_col]), keys, [value_col]
    )
    is_middle_row = F.abs(2 * col("row_no") - col("n_rows") - 1) <= 1
    return (
        numbered.filter(is_middle_row)
        .groupBy(*keys, "n_rows")
        .agg(avg(value_col).alias("median"))
    )


def with_adjacent_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add the nearest non-null values before and after each row within its group.

    The new columns are ``previous`` and ``next``. Ties in ``order`` are broken arbitrarily.
    """
    partitioned = _range_partition(df, keys, order)

    def last_non_null(
        col_name: str, partition_cols: Sequence[str], order_by: ColumnOrName
    ):
        window = Window.partitionBy(*partition_cols).orderBy(order_by)
        return last(col_name, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    non_null_position = when(col(value_col).isNotNull(), col("_position"))
    boundary_values = (
        partitioned.groupBy(*keys, "_slice")
        .agg(
            min_by(value_col, non_null_position).alias("_head"),
            max_by(value_col, non_null_position).alias("_tail"),
        )
        .select(
            *keys,
            "_slice",
            last_non_null("_tail", keys, "_slice").alias("_before"),
            last_non_null("_head", keys, desc("_slice")).alias("_after"),
        )
    )
    slice_keys = [*keys, "_slice"]
    return lookup_join(partitioned, boundary_values, slice_keys).select(
        *df.columns,
        coalesce(last_non_null(value_col, slice_keys, "_position"), "_before").alias(
            "previous"
        ),
        coalesce(
            last_non_null(value_col, slice_keys, desc("_position")), "_after"
        ).alias("next"),
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, adding ``_slice`` and ``_position``.

    The result is materialized because the range boundaries are sampled.
    """
    partitioned = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_cols))
