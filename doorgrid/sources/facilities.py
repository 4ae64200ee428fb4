"""Parser for the health facility register, whose sheets each have a preamble and a header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    count_if,
    get,
    lit,
    size,
    transform,
    when,
)

from doorgrid.functions.reuse import evaluate_once
from doorgrid.functions.text import empty_to_null, join_words
from doorgrid.operators.joins import lookup_join, prepare_for_join
from doorgrid.registers import AddressColumns

HEADER_ROW = 16

# Header names of the address fields.
FACILITY_FIELDS = ("UF", "MUNICÍPIO", "LOGRADOURO", "NUMERO", "BAIRRO", "CEP")

FACILITY_ADDRESS = AddressColumns("logradouro_completo", estado="uf")


def extract_facility_addresses(sheet_rows: DataFrame) -> DataFrame:
    """Extract addresses from sheets with a complete header, concatenating street and number."""
    positions = array(*(array_position("header", name) for name in FACILITY_FIELDS))
    headers = (
        _extract_headers(sheet_rows)
        .select("sheet_id", evaluate_once(positions).alias("_positions"))
        .filter(array_min("_positions") > 0)
    )

    def get_field(name: str) -> Column:
        position = get("_positions", FACILITY_FIELDS.index(name)).cast("int")
        return _trim_to_null(get("cells", position - 1))

    data_rows = sheet_rows.filter(col("row_no") > HEADER_ROW)
    return lookup_join(
        data_rows, prepare_for_join(headers), ["sheet_id"], "inner"
    ).select(
        "sheet_id",
        "row_no",
        get_field("UF").alias("uf"),
        get_field("MUNICÍPIO").alias("municipio"),
        join_words(get_field("LOGRADOURO"), get_field("NUMERO")).alias(
            "logradouro_completo"
        ),
        get_field("BAIRRO").alias("bairro"),
        get_field("CEP").alias("cep"),
    )


def find_unreadable_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return sheets without a complete header, with their missing fields and dropped row counts."""
    row_counts = sheet_rows.groupBy("sheet_id").agg(
        count_if(col("row_no") > HEADER_ROW).alias("n_rows")
    )
    required = array(*map(lit, FACILITY_FIELDS))
    problem = when(col("header").isNull(), "no_header").otherwise("incomplete_header")
    return (
        row_counts.join(_extract_headers(sheet_rows), "sheet_id", "left")
        .select(
            "sheet_id",
            problem.alias("problem"),
            coalesce(array_except(required, "header"), required).alias("missing"),
            "n_rows",
        )
        .filter(size("missing") > 0)
    )


def _extract_headers(sheet_rows: DataFrame) -> DataFrame:
    header = transform("cells", _trim_to_null).alias("header")
    return sheet_rows.filter(col("row_no") == HEADER_ROW).select("sheet_id", header)


def _trim_to_null(cell: Column) -> Column:
    return empty_to_null(btrim(cell, lit(" \t")))
