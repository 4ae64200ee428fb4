"""Tests for field-level standardization. The malformed and padded values are synthetic."""

import pytest
from pyspark.sql.functions import col, transform

from doorgrid.functions import delimited, text
from tests.support import evaluate

TEXT_CASES = {
    "  São\tJoão \xa0 d'Água\r\n": "SAO JOAO D'AGUA",
    "Sa\N{COMBINING TILDE}o": "SAO",
    "Straße nº 5": "STRASSE Nº 5",
    "a  b": "A B",
    " x ": "X",
    "ørsted": "ØRSTED",
    "\N{COMBINING ACUTE ACCENT} \xa0": None,
    "": None,
    None: None,
    "é " * 20_000: ("E " * 20_000).strip(),
}
CEP_CASES = {
    "1.234-567": "01234567",
    "12345678 ": "12345678",
    "cep 7": "00000007",
    "123456789": None,
    "0-1234\n5678": None,
    "000": None,
    "\N{ARABIC-INDIC DIGIT ONE}": None,
    "": None,
    None: None,
}
NUMBER_CASES = {
    "00120": "120",
    "000": "0",
    "0" + "9" * 30: "9" * 30,
    "012a": "012A",
    "sn": "S/N",
    " s  n ": "S/N",
    "SNA": "SNA",
    "km 05": "KM 05",
    " ": None,
    None: None,
}


@pytest.mark.parametrize(
    ("standardize", "cases"),
    [
        (text.standardize_text, TEXT_CASES),
        (text.standardize_cep, CEP_CASES),
        (text.standardize_number, NUMBER_CASES),
    ],
)
def test_standardization_is_idempotent(spark, standardize, cases):
    standardized = standardize("value")
    for expression in (standardized, standardize(standardized)):
        assert evaluate(spark, expression, "value string", cases) == list(
            cases.values()
        )


def test_integer_ceps_are_cast_to_decimal_strings(spark):
    ceps = evaluate(
        spark, text.standardize_cep("value"), "value bigint", [1234567, 0, 10**8]
    )
    assert ceps == ["01234567", None, None]


def test_zero_pad_does_not_truncate(spark):
    padded = text.zero_pad(text.parse_small_integer("value"), 8)
    cases = {" 0 ": "00000000", "123456789": "123456789"}
    cases |= dict.fromkeys(["1234567890", "1-2", "7\n"])
    assert evaluate(spark, padded, "value string", cases) == list(cases.values())


def test_serialize_row_distinguishes_nulls_and_field_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","', ""),
        ("a", '","'),
    ]
    serialized = evaluate(
        spark, text.serialize_row("a", "b"), "a string, b string", rows
    )
    assert len(set(serialized)) == len(rows)


def test_strict_field_splitting(spark):
    cases = {
        "a; b ;;": ["a", " b ", None, None],
        '"a;b";"say ""hi""";""': ["a;b", 'say "hi"', None],
        '""""': ['"'],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        'a;b"c': None,
        'a;"b': None,
        '"a"b;c': None,
        '"': None,
    }
    fields = transform(delimited.split_raw_fields(col("line")), delimited.unquote)
    assert evaluate(spark, fields, "line string", cases) == list(cases.values())
