"""CSV and text file I/O, with parallel reads that track each row's position in its file."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    get,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    when,
)

from doorgrid.functions.delimited import split_raw_fields, unquote
from doorgrid.functions.reuse import evaluate_once
from doorgrid.operators.joins import union_all
from doorgrid.operators.ordering import with_row_numbers_from_slices
from doorgrid.sources.columns import require_columns
from doorgrid.storage.files import Folder
from doorgrid.storage.scratch import materialize

SEPARATORS = ",;\t|"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_lines(
    spark: SparkSession, path: str, columns: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read and validate all non-header lines of an uncompressed CSV file or folder.

    Each row has ``file_path``, ``raw_line``, ``reason`` and the requested columns as strings.
    Column positions and the separator are inferred from each file's header. Empty fields become
    null, and all other values are preserved exactly.

    Lines are parsed independently, so files stay splittable and a malformed line cannot corrupt
    others. ``reason`` is 'bad_quoting' for a stray or unclosed quote, 'field_count' if the field
    count differs from the header's, and null for valid lines. The requested columns are null for
    malformed lines.
    """

    def read_file_group(header: str, paths: list[str]) -> DataFrame:
        separator = max(SEPARATORS, key=header.count)
        names = [
            name.strip().lower()
            for name in next(csv.reader([header], delimiter=separator))
        ]
        require_columns(names, columns, paths[0])
        is_utf8 = encoding.upper() == "UTF-8"
        line = make_valid_utf8("value") if is_utf8 else decode("value", encoding)
        fields = col("_fields")
        is_valid = size("_fields") == len(names)
        reason = when(fields.isNull(), "bad_quoting").when(~is_valid, "field_count")
        values = {
            name: unquote(get(fields, names.index(name.lower()))) for name in columns
        }
        return (
            spark.read.text(paths)
            .select(line.alias("raw_line"), *_file_split_columns())
            .filter(col("raw_line") != header)
            .withColumn(
                "_fields", evaluate_once(split_raw_fields(col("raw_line"), separator))
            )
            .select(
                *("file_path", "_split", "raw_line"),
                reason.alias("reason"),
                *(when(is_valid, value).alias(name) for name, value in values.items()),
            )
        )

    return union_all(
        read_file_group(*group)
        for group in _group_files_by_header(spark, path, encoding).items()
    )


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read the given columns with ``read_csv_lines``, dropping malformed lines."""
    return (
        read_csv_lines(spark, path, columns, encoding)
        .filter(isnull("reason"))
        .select(*columns)
    )


def read_numbered_csv(
    spark: SparkSession, path: str, columns: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Like ``read_csv``, but add ``row_no`` and ``n_rows``, both counting only valid lines."""
    valid_lines = read_csv_lines(spark, path, columns, encoding).filter(
        isnull("reason")
    )
    return number_lines(valid_lines.drop("raw_line", "reason")).select(
        "row_no", "n_rows", *columns
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a global ``row_no`` and ``n_rows``. ``lines`` must come directly from a file scan.

    Files are ordered by name using natural sort. The text is parsed once, and row numbers are
    derived from the row count of each split, which avoids sorting the rows.
    """
    sort_keys = [_natural_sort_key(col("file_path")), "file_path", "_split"]
    return with_row_numbers_from_slices(
        _materialize_with_position(lines), [], ["file_path", "_split"], sort_keys
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all lines as undecoded bytes, returning ``file_path``, ``line_no`` and ``raw_line``."""
    raw_line = col("value").cast("binary").alias("raw_line")
    text_df = spark.read.text(list(paths), recursiveFileLookup=True)
    lines = _materialize_with_position(text_df.select(raw_line, *_file_split_columns()))
    numbered_lines = with_row_numbers_from_slices(lines, ["file_path"], ["_split"])
    return numbered_lines.select(
        "file_path", col("row_no").alias("line_no"), "raw_line"
    )


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write a new CSV folder, replacing line breaks with spaces so ``read_csv`` can split files."""
    for line_break in map(lit, "\r\n"):
        sanitized_columns = {
            name: replace(name, line_break, lit(" ")) for name in df.columns
        }
        df = df.withColumns(sanitized_columns)
    df.write.options(**_VERBATIM_CSV_OPTIONS, encoding=encoding).csv(path)


def _group_files_by_header(
    spark: SparkSession, path: str, encoding: str
) -> dict[str, list[str]]:
    parent, _, name = path.rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    files = [file.path for file in folder.files(name) if file.size_bytes]
    if not files:
        raise FileNotFoundError(f"no CSV data at {path}")
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        headers = pool.map(lambda file: folder.first_line(file, encoding), files)
        for file, header in zip(files, headers):
            paths_by_header[header.removeprefix(_BYTE_ORDER_MARK)].append(
                folder.path(file)
            )
    return paths_by_header


def _file_split_columns() -> list[Column]:
    return [
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("_split"),
    ]


def _materialize_with_position(lines: DataFrame) -> DataFrame:
    return materialize(lines.withColumn("_position", monotonically_increasing_id()))


def _natural_sort_key(name: Column) -> Column:
    """Zero-pad every number to 20 digits so that 'part-2' sorts before 'part-10'."""
    padded = regexp_replace(name, "[0-9]+", "0" * 20 + "$0")
    return regexp_replace(padded, "(?<![0-9])0+([0-9]{20})", "$1")
