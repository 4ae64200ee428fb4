"""Readers for each register's raw source files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract, xxhash64

from doorgrid.functions.text import null_text
from doorgrid.operators.joins import union_all
from doorgrid.registers import (
    CENSUS_ADDRESS,
    ESTABLISHMENT,
    ESTABLISHMENT_EARLY_CSV_YEAR,
    ESTABLISHMENT_FIRST_BAIRRO_YEAR,
    FAMILY,
    PERSON,
    SCHOOL,
)
from doorgrid.sources.catalog import Source
from doorgrid.sources.columns import read_parquet_columns
from doorgrid.sources.schemas import column_names, typed_columns
from doorgrid.sources.text_files import (
    read_csv,
    read_csv_lines,
    read_lines,
    read_numbered_csv,
)

PERSON_CSV_COLUMNS = column_names(PERSON.table, without="file_offset")

_YEAR_OF_SCHOOL_FILE = r".*/school/[^/]*_([0-9]{4})\.csv"


def read_families(
    spark: SparkSession, root: str, sources: Sequence[Source]
) -> DataFrame:
    """Read the family register from one Parquet file per year."""
    return _read_yearly_parquet(spark, root, sources, FAMILY.table)


def read_census_addresses(
    spark: SparkSession, root: str, sources: Sequence[Source]
) -> DataFrame:
    """Read one census Parquet file per year and state, adding its path as ``source``."""
    return _read_yearly_parquet(spark, root, sources, CENSUS_ADDRESS.table)


def get_establishment_columns(ano: int) -> list[str]:
    """Return the establishment register's columns for the given year."""
    has_bairro = ano >= ESTABLISHMENT_FIRST_BAIRRO_YEAR
    street_col = (
        "logradouro"
        if has_bairro or ano == ESTABLISHMENT_EARLY_CSV_YEAR
        else "endereco"
    )
    return [
        "id_estab",
        "uf",
        "codemun",
        "cep",
        street_col,
        *(["bairro"] if has_bairro else []),
    ]


def read_establishments(
    spark: SparkSession, root: str, sources: Sequence[Source]
) -> DataFrame:
    """Read one CSV file or Parquet folder per year. Columns missing from a year are null."""

    def read_year(source: Source) -> DataFrame:
        reader = read_csv if source.path.endswith(".csv") else read_parquet_columns
        columns = get_establishment_columns(source.ano)
        cast_exprs = [f"cast({name} as string) as {name}" for name in columns]
        year_df = reader(spark, f"{root}/{source.path}", columns)
        return year_df.selectExpr(*cast_exprs).withColumn("ano", lit(source.ano))

    df = union_all(map(read_year, sources))
    output_columns = column_names(ESTABLISHMENT.table)
    missing_columns = {
        name: null_text() for name in output_columns if name not in df.columns
    }
    return df.withColumns(missing_columns).select(*output_columns)


def read_persons(
    spark: SparkSession, root: str, sources: Sequence[Source]
) -> DataFrame:
    """Read the single large person CSV, adding ``file_offset`` (row number) and ``n_rows``."""
    (source,) = sources
    df = read_numbered_csv(spark, f"{root}/{source.path}", PERSON_CSV_COLUMNS)
    return df.withColumnRenamed("row_no", "file_offset")


def is_checked_csv(source: Source) -> bool:
    """Return True for the person and establishment CSVs that ``read_validated_lines`` supports."""
    return source.path.endswith(".csv") and source.register in (
        PERSON.name,
        ESTABLISHMENT.name,
    )


def read_validated_lines(spark: SparkSession, root: str, source: Source) -> DataFrame:
    """Read all CSV data lines with ``register``, ``ano`` and a ``reason`` for malformed ones."""
    is_person = source.register == PERSON.name
    columns = PERSON_CSV_COLUMNS if is_person else get_establishment_columns(source.ano)
    source_metadata = {
        "register": lit(source.register),
        "ano": lit(source.ano).cast("int"),
    }
    return read_csv_lines(spark, f"{root}/{source.path}", columns).withColumns(
        source_metadata
    )


def read_school_lines(
    spark: SparkSession, root: str, sources: Sequence[Source]
) -> DataFrame:
    """Read the yearly school CSVs as raw lines so malformed ones can be quarantined."""
    lines = read_lines(spark, [f"{root}/{source.path}" for source in sources])
    return lines.select(
        xxhash64("file_path").alias("file_id"),
        regexp_extract("file_path", _YEAR_OF_SCHOOL_FILE, 1).cast("int").alias("ano"),
        "line_no",
        "raw_line",
    )


def _read_yearly_parquet(
    spark: SparkSession, root: str, sources: Sequence[Source], table: str
) -> DataFrame:
    columns = column_names(table, without="ano")
    cast_exprs = typed_columns(table)
    return union_all(
        read_parquet_columns(spark, f"{root}/{source.path}", columns)
        .withColumn("ano", lit(source.ano))
        .select(*cast_exprs, lit(source.path).alias("source"))
        for source in sources
    )


READERS = {
    FAMILY: read_families,
    ESTABLISHMENT: read_establishments,
    PERSON: read_persons,
    SCHOOL: read_school_lines,
    CENSUS_ADDRESS: read_census_addresses,
}
