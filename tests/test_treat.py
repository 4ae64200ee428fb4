"""Edge-case tests for place lookups and register-specific cleaning rules."""

import pytest

from doorgrid.operators.standardize import AddressFields, standardize_address
from doorgrid.plans.ingest import prepare_establishment_trial
from doorgrid.registers import CENSUS_ADDRESS, ESTABLISHMENT, FAMILY, PERSON, SCHOOL
from doorgrid.sources.columns import MissingColumnsError
from tests.support import assert_same_rows, make_df
from tests.village import ALTA, BAIXA, OTHER_ALTA

IN_ALTA = ("SERRA ALTA", "NORTAO")


def test_resolves_places_by_code_abbreviation_and_name(spark, work):
    cases = [
        (" no", "serra  alta", 11, ALTA),
        ("SULINA", "Serra Alta", 22, OTHER_ALTA),
        ("22", "110002", 22, BAIXA),
        ("022", str(BAIXA), None, BAIXA),
        ("SU", "VARZEA", 22, None),
        (None, "VARZEA", None, None),
        ("", None, None, None),
    ]
    df = make_df(spark, "uf string, city string", [case[:2] for case in cases])
    result_df = work.places.with_place(df, "uf", "city")
    assert_same_rows(result_df.select("uf", "city", "state.code", "muni.code"), cases)


def test_unmapped_fields_are_null_and_other_columns_are_preserved(spark, work):
    df = make_df(spark, "id int, road string", [(1, "rua á")])
    result_df = standardize_address(df, AddressFields(logradouro="road"), work.places)
    assert_same_rows(result_df, [(1, "rua á", "RUA A", None, None, None, None, None)])
    with pytest.raises(MissingColumnsError, match="zip"):
        standardize_address(df, AddressFields(cep="zip"), work.places)


def test_cleans_family_addresses(work):
    row_2011 = (1, 2011, "RUA DAS FLORES 10", "CENTRO", "01000001", *IN_ALTA)
    row_2012 = (1, 2012, "RUA DAS FLORES 10", None, None, "VARZEA", "NORTAO")
    expected = [row_2011, row_2011, row_2012, (2, 2012, *[None] * 5)]
    assert_same_rows(work.treated(FAMILY), expected)


def test_establishments_use_year_specific_columns(work):
    expected = [
        ("007", 2002, "R. DAS FLORES, 10", None, "01000001", *IN_ALTA),
        ("007", 2008, 'RUA DAS FLORES, 10 "B"', None, None, *IN_ALTA),
        ("007", 2011, "RUA DAS FLORES 10", "VILA NOVA", None, *IN_ALTA),
        (None, 2019, None, None, None, *IN_ALTA),
    ]
    assert_same_rows(work.treated(ESTABLISHMENT), expected)


def test_removes_placeholders_and_batches_persons_in_file_order(work):
    expected = [
        ("00000000001", "01", "RUA DAS FLORES 10", "CENTRO", None, *IN_ALTA),
        ("00000000002", "02", None, None, "01000001", *IN_ALTA),
        ("00000000001", "03", "RUA DAS FLORES 10", "CENTRO", None, "VARZEA", "NORTAO"),
        ("3", "04", *[None] * 5),
    ]
    assert_same_rows(work.treated(PERSON), expected)


def test_cleans_school_addresses(work):
    expected = [
        ("01", 2007, "AVENIDA DOUTOR JOAO S/N", None, None, *IN_ALTA),
        ("02", 2007, "RUA DAS FLORES 30", "CENTRO", "01000001", *IN_ALTA),
    ]
    assert_same_rows(work.treated(SCHOOL), expected)


def test_census_addresses_preserve_raw_text(work):
    expected = [
        (5, 2022, "11_NO", "AVENIDA DOUTOR JOÃO S/N", None, None, *IN_ALTA),
        (8, 2022, "11_NO", " ", "", None, "VARZEA", "NORTAO"),
        (9, 2022, "unknown", "RUA SEM DONO 1", "CENTRO", "09000000", None, None),
    ]
    assert_same_rows(
        work.treated(CENSUS_ADDRESS).filter("code_address in (5, 8, 9)"), expected
    )


def test_trial_matches_only_six_digit_codes(spark, village_dir):
    expected = [(None, None, "00000000", None, "Nortão")]
    assert_same_rows(prepare_establishment_trial(spark, village_dir), expected)
