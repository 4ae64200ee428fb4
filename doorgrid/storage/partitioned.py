"""Parquet tables partitioned by year, batch or state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorgrid.storage.files import Folder

_SMALL_TABLE_BYTES = 8 * 1024 * 1024
# Used for register-sized tables. Other tables keep the session's codec, because their on-disk
# size determines whether they are broadcast.
_COMPACT_CODEC = "zstd"


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    There is no shuffle: each task writes one file per output partition it has rows for.
    """
    Folder(df.sparkSession, path).create()
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path, compression=_COMPACT_CODEC)


def write_empty_partition(
    df: DataFrame, partition_path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite a partition with an empty one, which ``write_partitions`` cannot do."""
    df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(partition_path)


def write_new_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> None:
    """Write a table to a path that must not exist yet. ``compact`` uses stronger compression."""
    output_df = rebalance_if_small(df, partition_by) if partition_by else df
    codec = _COMPACT_CODEC if compact else None
    output_df.write.partitionBy(*partition_by).parquet(path, compression=codec)


def rebalance_if_small(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance a small table to avoid small files. Large tables have enough rows per task."""
    return (
        rebalance_by(df, columns)
        if estimate_size_bytes(df) <= _SMALL_TABLE_BYTES
        else df
    )


def rebalance_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shuffle by ``columns`` so that the output is written as a few evenly sized files.

    Adaptive query execution (AQE) coalesces small partitions and splits skewed ones. It would
    coalesce a small table into one task, so those are repartitioned across the cores instead.
    """
    if estimate_size_bytes(df) <= _SMALL_TABLE_BYTES:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)
    return df.hint("rebalance", *columns)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate, which ignores exploded rows."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the schema's column order and types, so batch '01' isn't inferred as 1."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
