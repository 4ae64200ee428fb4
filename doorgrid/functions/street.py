"""Expressions to build and parse street lines and expand their abbreviations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_element_at,
    when,
)

from doorgrid.functions.reuse import built_once
from doorgrid.functions.text import (
    NO_NUMBER,
    ColumnOrName,
    to_column,
    empty_to_null,
    join_words,
    standardize_text,
)

# Street type abbreviations and their full forms.
STREET_TYPES = {
    "R": "RUA",
    "AV": "AVENIDA",
    "TV": "TRAVESSA",
    "AL": "ALAMEDA",
    "PC": "PRACA",
    "EST": "ESTRADA",
    "ROD": "RODOVIA",
}
# Abbreviated personal titles used in street names.
TITLES = {
    "DR": "DOUTOR",
    "PROF": "PROFESSOR",
    "CEL": "CORONEL",
    "PE": "PADRE",
    "STA": "SANTA",
    "GEN": "GENERAL",
}

_NUMBERED_LINE_PATTERN = (
    r"(?s)\A([^ ]++ [^ ]++.*?)"  # the street has two words or more, so 'RUA 7' keeps its 7
    r"(?: Nº?)?"
    r" (?:S/N|0*+([0-9]*+))"  # the first house number token after the street
    r"(?: (.*))?\z"  # the address complement
)


def first_word(line: ColumnOrName) -> Column:
    return substring_index(line, " ", 1)


def family_line(kind: Column, title: Column, street: Column, number: Column) -> Column:
    """Concatenate street type, title, street and number; null if the street is null.

    A street that starts with its type already includes the title, so neither is prepended.
    """
    line = concat_ws(" ", street, number)
    return when(first_word(street) == kind, line).when(
        street.isNotNull(), concat_ws(" ", kind, title, line)
    )


def person_line(kind: Column, street: Column, number: Column) -> Column:
    """Concatenate street type, street and number, skipping nulls and a duplicated type."""
    return join_words(
        nullif(kind, first_word(coalesce(street, number))), street, number
    )


def census_line(kind: Column, title: Column, name: Column, number: Column) -> Column:
    """Concatenate the non-empty parts as is, formatting house number 0 as ``NO_NUMBER``."""
    number_text = when(number == 0, NO_NUMBER).otherwise(number.cast("string"))
    return join_words(*map(empty_to_null, (kind, title, name)), number_text)


@built_once
def clean_line(line: ColumnOrName) -> Column:
    """Replace commas with spaces and standardize the street line."""
    return standardize_text(replace(to_column(line), lit(","), lit(" ")))


def split_line(cleaned_line: ColumnOrName) -> Column:
    """Delimit a cleaned line as 'street,number,complement' for the three extractors below."""
    return regexp_replace(cleaned_line, _NUMBERED_LINE_PATTERN, "$1,$2,$3")


def street_of(parts: ColumnOrName) -> Column:
    """Extract the text before the house number, or the whole line if it has no number."""
    return substring_index(parts, ",", 1)


@built_once
def number_of(parts: ColumnOrName) -> Column:
    """Extract the house number without leading zeros; null if it is absent, zero or 'S/N'."""
    return _get_part(parts, 2)


def complement_of(parts: ColumnOrName) -> Column:
    """Extract the text after the house number; null if there is none."""
    return _get_part(parts, 3)


def _get_part(parts: ColumnOrName, number: int) -> Column:
    prefix = substring_index(concat(parts, lit(",,")), ",", number)
    return empty_to_null(substring_index(prefix, ",", -1))


@built_once
def expand_abbreviations(line: ColumnOrName) -> Column:
    """Expand an abbreviated street type in the first word, and a title in the first or second."""
    words = split(line, " ", 3)
    expanded = concat_ws(
        " ",
        expand_abbreviation(get(words, 0), STREET_TYPES | TITLES),
        expand_abbreviation(get(words, 1), TITLES),
        get(words, 2),
    )
    return when(to_column(line).isNotNull(), expanded)


def expand_abbreviation(word: Column, abbreviations: Mapping[str, str]) -> Column:
    """Expand an abbreviation with an optional trailing period; leave other words unchanged."""
    full_forms = create_map(
        *[lit(text) for pair in abbreviations.items() for text in pair]
    )
    return coalesce(try_element_at(full_forms, regexp_replace(word, r"\.\z", "")), word)
