"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from doorgrid.storage.partitioned import estimate_size_bytes
from doorgrid.storage.scratch import materialize, materialize_if_nonempty

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_TILE_SIDE = 1_000
ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 10_000


def fits_broadcast(size_bytes: int) -> bool:
    return size_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a stored table's file size is within the broadcast threshold."""
    return broadcast(table) if fits_broadcast(estimate_size_bytes(table)) else table


def prepare_for_join(table: DataFrame) -> DataFrame:
    """Prepare a filtered or aggregated table that is likely to be small for a broadcast join.

    The optimizer estimates it at about the size of its source, and would shuffle the other side
    before runtime statistics are available. Unless the source is small, materialize it to get an
    accurate size from its files.
    """
    is_known_small = fits_broadcast(estimate_size_bytes(table))
    return broadcast_if_small(table if is_known_small else materialize(table))


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table with one row per key, using null-safe equality.

    Use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    partitioning, which prevents adaptive query execution (AQE) from splitting a hot key. The
    null-safe condition forces a new shuffle on both sides, which AQE can split.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "left",
) -> DataFrame:
    """Run ``lookup_join`` against a stored table whose ``size`` column holds each key's row count.

    A small table is broadcast. Otherwise up to ``MAX_SALTED_KEYS`` of the hottest keys are salted,
    with one salt per ``ROWS_PER_SALT`` rows, and their lookup rows are replicated for each salt.
    """
    if fits_broadcast(estimate_size_bytes(lookup_df)):
        return lookup_join(df, broadcast(lookup_df), keys, how)
    salts_df = lookup_df.select(*keys, ceil(col(size) / ROWS_PER_SALT).alias("_salts"))
    hot_keys_df = materialize(
        salts_df.filter("_salts > 1").orderBy(desc("_salts")).limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*df.columns), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_dfs = (
        lookup_join(side_df, broadcast(hot_keys_df), keys)
        .withColumn("_salt", salt)
        .drop("_salts")
        for side_df, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    return lookup_join(*salted_dfs, [*keys, "_salt"], how).drop("_salt")


def null_safe_anti_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is missing from a stored table, using null-safe equality.

    A plain anti join would shuffle all of a large table. ``df`` is usually small, in which case
    its keys are broadcast to prefilter the table with a semi join.
    """
    table_keys_df = table.select(*keys)
    if not fits_broadcast(estimate_size_bytes(table_keys_df)):
        df = materialize(df)
        if fits_broadcast(estimate_size_bytes(df)):
            table_keys_df = lookup_join(
                table_keys_df, broadcast(df.select(*keys)), keys, "left_semi"
            )
    return lookup_join(df, table_keys_df, keys, "left_anti")


def repartition_for_compute(df: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition across all shuffle partitions before a compute-intensive step.

    AQE coalesces partitions by byte size, and would run such a step in too few tasks.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n_partitions, at_least), *keys)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Both inputs are read twice.

    AQE splits a skewed key by input size and ignores join fan-out. Here each side of a hot key is
    hashed into buckets of about ``MAX_TILE_SIDE`` rows, and every pair of buckets becomes a
    separate join key, so each pair of rows is still produced exactly once.
    """
    sides = {"_left": left, "_right": right}
    tagged_df = union_all(
        df.select(*keys, lit(1).alias(side)) for side, df in sides.items()
    )
    bucket_counts = (
        ceil(count(side) / MAX_TILE_SIDE).alias(f"{side}_strips") for side in sides
    )
    hot_keys_df = materialize_if_nonempty(
        tagged_df.groupBy(*keys)
        .agg(*bucket_counts)
        .filter("_left_strips * _right_strips > 1")
    )
    # The optimizer's size estimate ignores exploded rows, so it could broadcast a large side.
    if hot_keys_df is None:
        return left.join(right.hint("merge"), list(keys))

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        row_bucket = pmod(xxhash64(*df.columns), coalesce(f"{side}_strips", lit(1)))
        other_buckets = explode(
            sequence(lit(0), coalesce(f"{other_side}_strips", lit(1)) - 1)
        )
        bucketed_df = lookup_join(df, broadcast_if_small(hot_keys_df), keys).withColumn(
            side, row_bucket
        )
        return bucketed_df.select(*df.columns, side, other_buckets.alias(other_side))

    join_keys = [*keys, *sides]
    left_df, right_df = (
        repartition_for_compute(assign_tiles(*pair), *join_keys)
        for pair in (sides, reversed(sides))
    )
    return left_df.join(right_df.hint("merge"), join_keys).drop(*sides)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
