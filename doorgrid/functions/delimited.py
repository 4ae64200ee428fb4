"""Strict parsing of delimited lines.

Spark's CSV reader silently repairs stray quotes and applies one header to all files. These
expressions let a job detect malformed lines and parse each file with its own header.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from doorgrid.functions.text import empty_to_null


def split_raw_fields(line: Column, separator: str = ";") -> Column:
    """Split a line into fields, preserving quotes; null if a quote is stray or unclosed."""
    escaped_sep = re.escape(separator)
    # Match a quoted or unquoted field and its trailing separator, anchored to the previous match.
    field_pattern = rf'\G("[^"]*+(?:""[^"]*+)*+"|[^"{escaped_sep}]*+){escaped_sep}'
    fields = regexp_extract_all(concat(line, lit(separator)), lit(field_pattern), 1)
    return when(~line.contains('"'), split(line, escaped_sep, -1)).when(
        array_join(fields, separator) == line, fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes; null if the result is empty."""
    unquoted = regexp_replace(field, r'\A"|"\z|"(")', "$1")
    return empty_to_null(when(field.startswith('"'), unquoted).otherwise(field))
