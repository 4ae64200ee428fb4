"""Parser for school census files: Latin-1, semicolon-delimited, each with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    decode,
    expr,
    length,
    size,
    struct,
    transform,
    when,
)

from doorgrid.functions.delimited import split_raw_fields, unquote
from doorgrid.functions.reuse import evaluate_once
from doorgrid.operators.joins import lookup_join, prepare_for_join
from doorgrid.sources.catalog import SCHOOL_ENCODING

# Header names of the school ID and address fields.
SCHOOL_FIELDS = (
    "CO_ENTIDADE",
    "CO_UF",
    "CO_MUNICIPIO",
    "DS_ENDERECO",
    "NU_ENDERECO",
    "NO_BAIRRO",
    "CO_CEP",
)


def parse_school_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and, when it is 'ok', the ID and address fields.

    The status is 'bad_header' if the file's header is missing, has invalid quoting or lacks a
    required column, and 'malformed' if the line has invalid quoting or the wrong field count.
    Empty lines are skipped. ``raw_line`` is kept so invalid lines can be quarantined unchanged.
    """
    fields = split_raw_fields(decode("raw_line", SCHOOL_ENCODING))
    positions = array(*(array_position("_names", name) for name in SCHOOL_FIELDS))
    headers = (
        lines.filter(col("line_no") == 1)
        .select("file_id", evaluate_once(transform(fields, unquote)).alias("_names"))
        .select(
            "file_id", size("_names").alias("_width"), positions.alias("_positions")
        )
        .filter(array_min("_positions") > 0)
    )
    data_lines = lines.filter((col("line_no") > 1) & (length("raw_line") > 0))
    status = (
        when(col("_width").isNull(), "bad_header")
        .when(size("_fields") == col("_width"), "ok")
        .otherwise("malformed")
    )
    field_names = [name.lower() for name in SCHOOL_FIELDS]
    field_exprs = (
        f"if(status = 'ok', get(_fields, int(_positions[{index}]) - 1), null) as {name}"
        for index, name in enumerate(field_names)
    )
    return (
        lookup_join(data_lines, prepare_for_join(headers), ["file_id"])
        .withColumn("_fields", evaluate_once(fields))
        .withColumn("status", status)
        .withColumn("_picked", evaluate_once(struct(*map(expr, field_exprs))))
        .select(
            "file_id",
            "line_no",
            "ano",
            "status",
            *(unquote(col("_picked")[name]).alias(name) for name in field_names),
            "raw_line",
        )
    )
