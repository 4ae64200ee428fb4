"""Test low-shuffle address, street and fuzzy matching against simpler reference implementations."""

import random
from itertools import product

import pytest

from doorgrid.operators import edits, refine, street_pages
from doorgrid.operators.gazetteer import build_gazetteer
from doorgrid.operators.geocode import Geocoder
from doorgrid.storage.scratch import materialize
from tests.support import assert_same_rows, make_df, count_shuffled_rows

FIELDS = "code_muni long, rua string, numero string, bairro string, cep string"
BAIRROS = ("ALTO", "BAIXO", None)


@pytest.fixture(params=["one_page", "many_pages"])
def page_limits(request, monkeypatch):
    if request.param == "many_pages":
        monkeypatch.setattr(street_pages, "LONG_STREET_ADDRESSES", 5)
        monkeypatch.setattr(street_pages, "NUMBERS_PER_PAGE", 4)


@pytest.fixture(scope="module")
def doors():
    """Return addresses on one synthetic street with duplicate numbers, a gap and three segments."""
    rng = random.Random(1)
    numbers = [*range(9, 40), *range(70, 90)]
    return [
        (
            1,
            "RUA A",
            str(rng.choice(numbers)),
            rng.choice(BAIRROS),
            None,
            n,
            rng.random(),
            1.0,
        )
        for n in range(60)
    ]


@pytest.fixture(scope="module")
def gazetteer(spark, doors):
    schema = f"{FIELDS}, code_address long, lon double, lat double"
    return materialize(build_gazetteer(make_df(spark, schema, doors)))


@pytest.fixture(scope="module")
def asked(spark):
    numbers = [*map(str, range(1, 100)), "9" * 20, None]
    rows = product(
        [1, 2, None], ["RUA A", "RUA B", None], numbers, [*BAIRROS, "FORA"], [None]
    )
    return materialize(make_df(spark, FIELDS, rows))


def test_paged_lookup_matches_geocoder_door_and_street_tiers(
    work, gazetteer, asked, page_limits
):
    matched = street_pages.StreetPages.of(gazetteer).match(asked)
    expected = (
        Geocoder(gazetteer, work.places).match(asked).filter("tier < 4").drop("nivel")
    )
    assert matched.count() == asked.count()
    assert_same_rows(
        matched.filter("match is not null").select(*asked.columns, "match.*"), expected
    )


def test_interpolation_finds_adjacent_numbers_across_pages(
    doors, gazetteer, asked, page_limits
):
    known = {(int(door[2]), door[3]) for door in doors}
    expected = []
    missing_numbers = set(range(1, 100)) - {number for number, _ in known}
    for number, bairro in product(missing_numbers, [*BAIRROS, "FORA"]):
        target_segment = bairro if bairro in BAIRROS[:2] else doors[0][3]
        same_side = [
            n
            for n, segment in known
            if segment == target_segment and n % 2 == number % 2
        ]
        low = max((n for n in same_side if n < number), default=None)
        high = min((n for n in same_side if n > number), default=None)
        expected.append((number, bairro, low, high))
    result_df = refine.interpolate_numbers(asked, gazetteer)
    assert_same_rows(
        result_df.select("numero", "bairro", "low_number", "high_number"), expected
    )


@pytest.fixture
def spellings(spark):
    """Return misspelled and correct synthetic street names, with half in a single town."""
    name_expr = "translate(md5(string(id)), '0123456789', 'GHIJKLMNOP') as name"
    reference_df = spark.range(200).selectExpr("if(id < 100, 0, id) as town", name_expr)
    return reference_df.selectExpr("town", "concat(name, 'X') as name"), reference_df


def test_edit_distance_join_avoids_shuffling_exploded_names(spellings):
    pairs_df = edits.edit_distance_join(*spellings, ["town"], "name", 2)
    assert count_shuffled_rows(pairs_df) <= 600 and pairs_df.count() == 200


def test_repartitioning_a_skewed_town_preserves_all_pairs(spellings, monkeypatch):
    monkeypatch.setattr(edits, "MAX_CUTS_IN_PLACE", 1_000)
    pairs_df = edits.edit_distance_join(*spellings, ["town"], "name", 2)
    expected = spellings[1].selectExpr("concat(name, 'X')", "name", "1")
    assert_same_rows(pairs_df.select("left.name", "right.name", "edits"), expected)
