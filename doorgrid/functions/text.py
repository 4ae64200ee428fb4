"""Standardization of free text, postal codes and house numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    to_json,
    translate,
    trim,
    when,
)

from doorgrid.functions.reuse import built_once

ColumnOrName = Column | str

# Accented uppercase letters and their ASCII replacements, matched by position.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"

CEP_DIGITS = 8
NO_NUMBER = "S/N"

_OTHER_WHITE_SPACE = "\t\n\v\f\r\xa0"
_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))
_NON_PRINTABLE_ASCII_PATTERN = "[^ -~]"
_LOWERCASE_OR_NON_PRINTABLE_ASCII_PATTERN = "[^ -`]"
_OVERLONG_CEP_PATTERN = rf"(?s)\A(?:[^0-9]*+[0-9]){{{CEP_DIGITS + 1}}}.*"


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


@built_once
def null_text() -> Column:
    return lit(None).cast("string")


@built_once
def as_text(name: str | None) -> Column:
    """Cast the named column to string, or return a null string if no name is given."""
    return col(name).cast("string") if name else null_text()


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(to_column(text), lit(""))


@built_once
def without_fillers(text: ColumnOrName, *fillers: str) -> Column:
    """Replace exact matches of ``fillers`` (data-entry placeholders for 'unknown') with null."""
    text = to_column(text)
    return when(~text.isin(*fillers), text)


def join_words(*parts: ColumnOrName) -> Column:
    """Concatenate the non-null parts with single spaces; null if the result is empty."""
    return empty_to_null(concat_ws(" ", *parts))


def extract_digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


@built_once
def standardize_text(text: ColumnOrName) -> Column:
    """Uppercase text, strip accents and collapse whitespace; null if blank.

    Numbers are first cast to decimal strings. Most values are already single-spaced uppercase
    ASCII and take a fast path that only trims them.
    """
    text = to_column(text).cast("string")
    # Same as ``upper``, whose first use stalls an executor for seconds to build case tables.
    uppercased = format_string("%S", text)
    # The combining marks have no counterpart in the replacement, so they are deleted.
    unaccented = translate(
        uppercased,
        ACCENTED + _OTHER_WHITE_SPACE + _COMBINING_MARKS,
        UNACCENTED + " " * len(_OTHER_WHITE_SPACE),
    )
    needs_cleaning = text.contains("  ") | text.rlike(
        _LOWERCASE_OR_NON_PRINTABLE_ASCII_PATTERN
    )
    needs_replacements = text.rlike(f"  |{_NON_PRINTABLE_ASCII_PATTERN}")
    cleaned = when(
        needs_replacements, regexp_replace(unaccented, "  +", " ")
    ).otherwise(uppercased)
    return empty_to_null(trim(when(needs_cleaning, cleaned).otherwise(text)))


@built_once
def standardize_cep(cep: ColumnOrName) -> Column:
    """Extract a CEP's digits and zero-pad to eight; null for no digits, too many or all zeros."""
    digits = regexp_replace(
        to_column(cep).cast("string"), f"{_OVERLONG_CEP_PATTERN}|[^0-9]+", ""
    )
    return nullif(lpad(digits, CEP_DIGITS, "0"), lit("0" * CEP_DIGITS))


@built_once
def standardize_number(number: ColumnOrName) -> Column:
    """Strip leading zeros from a house number and normalize 'SN' and 'S N' to ``NO_NUMBER``."""
    unpadded = regexp_replace(
        standardize_text(number), r"\A(?=[0-9]++\z)0+(?=[0-9])", ""
    )
    return regexp_replace(unpadded, r"\AS ?N\z", NO_NUMBER)


def parse_small_integer(text: ColumnOrName) -> Column:
    """Parse one to nine digits as an int, ignoring surrounding spaces; null for anything else."""
    return regexp_extract(text, r"\A *+([0-9]{1,9}) *\z", 1).try_cast("int")


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Zero-pad a number to at least ``width`` digits. Unlike ``lpad``, this never truncates."""
    text = to_column(number).cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")


def serialize_row(*values: ColumnOrName) -> Column:
    """Serialize string values as an unambiguous JSON array that preserves null positions."""
    return to_json(array(*values))
