"""Split a register into consecutive batches of equal size, without sorting or shuffling it."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from doorgrid.functions.text import zero_pad
from doorgrid.registers import PERSON_BATCHES

LABEL_DIGITS = 2

# Each histogram pass splits a position range into 2^10 buckets.
BUCKET_BITS = 10


def batch_labels(n_batches: int = PERSON_BATCHES) -> list[str]:
    return [str(number).zfill(LABEL_DIGITS) for number in range(1, n_batches + 1)]


def batch_label_for_row(
    n_batches: int = PERSON_BATCHES, row_no: str = "row_no"
) -> Column:
    """Compute the batch label from a 1-based row number and the total row count column ``n_rows``."""
    batch_size_sql = f"((n_rows + {n_batches - 1}) div {n_batches})"
    return zero_pad(expr(f"({row_no} - 1) div {batch_size_sql} + 1"), LABEL_DIGITS)


def batch_by_position(
    df: DataFrame, position_col: str = "file_offset", n_batches: int = PERSON_BATCHES
) -> Column:
    """Return each row's batch label, assigned in order of the unique integer ``position_col``.

    The start position of each batch is embedded in the expression as a literal.
    """
    return _compute_batch_label_and_size(df, position_col, n_batches)[0]


def plan_batches(
    df: DataFrame, position_col: str = "file_offset", n_batches: int = PERSON_BATCHES
) -> DataFrame:
    """Return the row count, rows to skip and position range of each non-empty batch."""
    label, batch_size = _compute_batch_label_and_size(df, position_col, n_batches)
    n_skip = (col("lote").cast("long") - 1) * batch_size
    return (
        df.groupBy(label.alias("lote"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min(position_col).alias("first_offset"),
            F.max(position_col).alias("last_offset"),
        )
        .select("lote", "n_rows", n_skip.alias("n_skip"), "first_offset", "last_offset")
    )


def _compute_batch_label_and_size(
    df: DataFrame, position_col: str, n_batches: int
) -> tuple[Column, int]:
    """Return the batch label expression and the batch size. The last batch may be smaller."""
    positions = df.select(col(position_col).cast("long").alias("at"))
    low, high, n_rows = positions.agg(F.min("at"), F.max("at"), F.count("at")).first()
    if not n_rows:
        return lit(batch_labels(n_batches)[0]), 0
    batch_size = (n_rows + n_batches - 1) // n_batches
    starts = _find_positions_at_ranks(
        positions, range(0, n_rows, batch_size), n_rows, high - low
    )
    return (
        expr(
            _binary_search_sql(position_col, list(zip(starts, batch_labels(n_batches))))
        ),
        batch_size,
    )


def _find_positions_at_ranks(
    positions: DataFrame, ranks: Sequence[int], n_rows: int, span: int
) -> list[int]:
    """Find the exact ``at`` values for the ascending ``ranks`` by iterative histogram refinement.

    Each pass counts rows by the leading bits of their position, within the previous pass's buckets
    that contain a target rank. It collects at most about a thousand counts per rank, regardless
    of row count or skew.
    """
    shift = span.bit_length()
    while True:
        can_collect_all = n_rows <= len(ranks) << BUCKET_BITS
        shift = 0 if can_collect_all else max(shift - BUCKET_BITS, 0)
        bucket_sql = f"shiftright(at, {shift})"
        histogram = sorted(positions.groupBy(expr(bucket_sql)).count().collect())
        buckets, ranks, n_rows = _select_rank_buckets(histogram, ranks)
        if shift == 0:
            return buckets
        positions = positions.filter(
            f"{bucket_sql} in ({', '.join(map(str, buckets))})"
        )


def _select_rank_buckets(
    histogram: Sequence[tuple[int, int]], ranks: Sequence[int]
) -> tuple[list[int], list[int], int]:
    """Return the buckets containing the ascending ``ranks``, the ranks rebased to them, and their row total."""
    cumulative_counts = list(accumulate(count for _, count in histogram))
    selected_buckets, new_ranks = {}, []
    for rank in ranks:
        index = bisect_right(cumulative_counts, rank)
        selected_buckets.update([histogram[index]])
        new_ranks.append(
            sum(selected_buckets.values()) - (cumulative_counts[index] - rank)
        )
    return list(selected_buckets), new_ranks, sum(selected_buckets.values())


def _binary_search_sql(position_col: str, starts: Sequence[tuple[int, str]]) -> str:
    """Build a SQL binary search for the label of the last start at or before ``position_col``."""
    if len(starts) == 1:
        return f"'{starts[0][1]}'"
    mid = len(starts) // 2
    left_sql = _binary_search_sql(position_col, starts[:mid])
    right_sql = _binary_search_sql(position_col, starts[mid:])
    return f"if(`{position_col}` < {starts[mid][0]:d}, {left_sql}, {right_sql})"
