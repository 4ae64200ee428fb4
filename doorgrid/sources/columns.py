"""Validation of required input columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise an error naming the source and its missing columns, if any (case-insensitive)."""
    available = list(available)
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the columns {missing}; it has {available}"
        )


def read_parquet_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read only the given columns from a Parquet file or folder."""
    df = spark.read.parquet(path)
    require_columns(df.columns, columns, path)
    return df.select(*columns)
