"""Tests for building and parsing street lines and expanding their abbreviations."""

from pyspark.sql.functions import col, struct

from doorgrid.functions import street
from tests.support import evaluate


def assert_cases(spark, build_expr, schema: str, cases: dict) -> None:
    columns = [col(field.split()[0]) for field in schema.split(",")]
    assert evaluate(spark, build_expr(*columns), schema, cases) == list(cases.values())


def test_family_line(spark):
    cases = {
        ("RUA", "DONA", "ANA", "5"): "RUA DONA ANA 5",
        ("RUA", "DONA", "ANA", None): "RUA DONA ANA",
        ("RUA", None, "ANA", "5"): "RUA ANA 5",
        (None, "DONA", "ANA", "5"): "DONA ANA 5",
        (None, None, "ANA", None): "ANA",
        ("RUA", "DONA", "RUA ANA", "5"): "RUA ANA 5",
        ("Rua", None, "RUA ANA", None): "Rua RUA ANA",
        ("RUA", None, "RUANDA", None): "RUA RUANDA",
        ("RUA", "DONA", None, "5"): None,
        (None, None, None, None): None,
    }
    assert_cases(
        spark,
        street.family_line,
        "kind string, title string, name string, number string",
        cases,
    )


def test_person_line(spark):
    cases = {
        ("RUA", "ANA", "5"): "RUA ANA 5",
        ("RUA", "RUA ANA", "5"): "RUA ANA 5",
        ("RUA", "ANA", None): "RUA ANA",
        ("RUA", None, "5"): "RUA 5",
        ("KM", None, "KM 5"): "KM 5",
        ("RUA", None, None): "RUA",
        (None, "ANA", "5"): "ANA 5",
        (None, "ANA", None): "ANA",
        (None, None, "5"): "5",
        (None, None, None): None,
    }
    assert_cases(
        spark, street.person_line, "kind string, name string, number string", cases
    )


def test_census_line(spark):
    cases = {
        ("Rua", "", " São  José", 12): "Rua  São  José 12",
        ("RUA", "DONA", "ANA", 0): "RUA DONA ANA S/N",
        (None, None, "ANA", None): "ANA",
        ("", "", None, None): None,
    }
    assert_cases(
        spark,
        street.census_line,
        "kind string, title string, name string, number int",
        cases,
    )


def test_splits_line_into_street_number_and_complement(spark):
    cases = {
        "RUA 2 DE MAIO, Nº 015 SALA 4": ("RUA 2 DE MAIO", "15", "SALA 4"),
        "rua 7": ("RUA 7", None, None),
        "RUA 7,7": ("RUA 7", "7", None),
        "RUA N 10": ("RUA N", "10", None),
        "RUA A N N 10": ("RUA A N", "10", None),
        "RUA A 12B 3": ("RUA A 12B", "3", None),
        "RUA A s/n KM 18": ("RUA A", None, "KM 18"),
        "RUA A 000 $1": ("RUA A", None, "$1"),
        "RUA " * 20_000 + "9": (("RUA " * 20_000).strip(), "9", None),
        " , ": (None, None, None),
        None: (None, None, None),
    }

    def parse_line(line):
        parts = street.split_line(street.clean_line(line))
        extractors = (street.street_of, street.number_of, street.complement_of)
        return struct(*(extract(parts) for extract in extractors))

    assert_cases(spark, parse_line, "line string", cases)


def test_abbreviation_expansion_is_idempotent(spark):
    cases = {
        "R. DR BEBINHA, 10": "RUA DOUTOR BEBINHA, 10",
        "STA. PE. PROF X": "SANTA PADRE PROF X",
        "RUA R 10": "RUA R 10",
        "R.. DR, A": "R.. DR, A",
        "AV": "AVENIDA",
        None: None,
    }
    expand = street.expand_abbreviations
    assert_cases(spark, expand, "line string", cases)
    assert_cases(spark, lambda line: expand(expand(line)), "line string", cases)
