"""Helpers for comparing Spark results with DuckDB results and with plain rows."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorgrid.operators.h3 import with_h3_cells
from doorgrid.sources.schemas import SCHEMAS


def get_dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable
) -> list:
    """Evaluate the expression for each row, in order. Single-column rows may be bare values."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value for (value,) in make_df(spark, schema, rows).select(expression).collect()
    ]


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def get_parquet_mtimes(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet part file under `folder` to its modification time."""
    return {
        str(p.relative_to(folder)): p.stat().st_mtime_ns
        for p in Path(folder).rglob("part-*")
    }


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        n_rows = metric.get().value() if metric.isDefined() else 0
        return n_rows + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def validate_and_drop_h3(df: DataFrame) -> DataFrame:
    """Validate any H3 columns against lon/lat, then drop them because SQL can't compute them."""
    without_h3_df = df.drop("h3_res9", "h3_res8", "h3_res7")
    if without_h3_df.columns != df.columns:
        cells_df = df.select("lon", "lat", "h3_res9", "h3_res8", "h3_res7")
        assert_same_rows(cells_df, with_h3_cells(without_h3_df.select("lon", "lat")))
    return without_h3_df


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as sorted tuples.

    Floats come last in the sort key so that rounding errors don't change the row order.
    """
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6f}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a tolerance for floating-point values."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_is_close, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert_same_rows(actual, expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _is_close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-7)
    return first == second
