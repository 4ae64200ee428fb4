"""Tests for tiered matching, geocode caching and match refinement."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from doorgrid.analysis import accuracy
from doorgrid.analysis.postal import cep_homes
from doorgrid.operators import editions, joins, refine
from doorgrid.operators.candidates import (
    MIN_STREET_SIMILARITY,
    street_similarity,
    score_candidates,
)
from doorgrid.operators.gazetteer import ANY_STREET, TIERS, select_tier_rows
from doorgrid.operators.geocode import Geocoder, match_fields
from doorgrid.plans import geocoding, geocoding_sql, quality, registers
from doorgrid.plans.models import SPELLING_RULES_PATH
from doorgrid.plans.stages import build_tolerant_matcher
from doorgrid.registers import ADDRESS, ESTABLISHMENT, SCHOOL, AddressColumns
from doorgrid.workspace import Workspace
from tests import village
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    get_dataset_path,
    make_df,
    collect_sorted_rows,
    run_sql,
)

ADDRESS_SCHEMA = ", ".join(f"{field} string" for field in ADDRESS)
IN_ALTA = ("Serra Alta", "NO")

MATCHES = {
    ("rua das flores, nº 010 fundos", "vila nova", None, *IN_ALTA): ("numero", 4),
    ("RUA DAS FLORES 10", "ELSEWHERE", "02000000", *IN_ALTA): ("numero", 1),
    ("RUA DAS FLORES 30", "VILA NOVA", None, *IN_ALTA): ("numero", 3),
    ("RUA DAS FLORES 99", "VILA NOVA", None, *IN_ALTA): ("logradouro", 4),
    ("AVENIDA DOUTOR JOAO", None, None, *IN_ALTA): ("logradouro", 5),
    ("RUA DAS FLORES 10", None, "1000-002", "Serra Alta", None): ("cep", 4),
    ("RUA NENHUMA 1", "Vila Nova", "99999999", *IN_ALTA): ("bairro", 4),
    ("RUA PERDIDA 7", "SITIO", None, "110002", None): ("municipio", 6),
    ("RUA SEM DONO 1", "CENTRO", "09000000", "9999999", "99"): (None, None),
    (None, None, None, None, None): (None, None),
}

# Synthetic streets in a single municipality, each with house numbers 1 and 97.
STREETS = (
    *("RUA 1", "RUA 97", "AVENIDA PROJETADA", "AVENIDA PROJETADA 1", "RUA 25 DE MARCO"),
    *(
        "RUA CECIGA",
        "RUA E",
        "RUA BOLA",
        "RUA COLA",
        "RUA MARIA XU BENEDITA",
        "RUA MARIA BENEDITO",
    ),
    *("TRAVESSA MARIA", "PRACA BENEDITA"),
)


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory) -> Workspace:
    addresses = [
        (*street.split(" ", 1), number) for street in STREETS for number in (1, 97)
    ]
    census = [
        (
            n,
            2022,
            11,
            village.ALTA,
            "CENTRO",
            kind,
            "",
            name,
            number,
            None,
            1,
            -50.5,
            -10 - n / 99,
        )
        for n, (kind, name, number) in enumerate(addresses)
    ]
    return Workspace(
        spark, village.write(tmp_path_factory.mktemp("town"), census_addresses=census)
    )


@pytest.mark.parametrize(
    "max_broadcast", [joins.MAX_BROADCAST_BYTES, 0], ids=["small", "large"]
)
def test_tiered_matching_returns_one_row_per_input_row(
    spark, work, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    df = make_df(spark, ADDRESS_SCHEMA, [*MATCHES, *MATCHES])
    geocoded = Geocoder(work.gazetteer, work.places).geocode(df)
    expected = [address + match for address, match in MATCHES.items()] * 2
    assert_same_rows(geocoded.select(*ADDRESS, "nivel", "matched_address"), expected)


def test_geocode_few_with_pruned_gazetteer_matches_full_geocode(spark, work):
    df = make_df(spark, ADDRESS_SCHEMA, [*MATCHES, *MATCHES])
    large_geocoder = Geocoder(
        work.gazetteer, work.places, tier_bytes=[2**40] * len(TIERS)
    )
    geocoded = large_geocoder.geocode_few(df)
    assert set(geocoded.inputFiles()).isdisjoint(work.gazetteer.inputFiles())
    assert_same_rows(geocoded, work.geocoder.geocode(df))


def test_geocode_accepts_partial_address_columns(spark, work):
    df = make_df(spark, "zip bigint", [(2000000,)])
    geocoded = work.geocoder.geocode(df, AddressColumns(None, None, "zip", None, None))
    assert_same_rows(geocoded, [(2000000, "cep", -51.5, -10.5, 6)])


def test_gazetteer_is_reused(spark, village_dir, tmp_path):
    first, second = (
        Workspace(spark, village_dir, str(tmp_path)).gazetteer for _ in range(2)
    )
    assert sorted(first.inputFiles()) == sorted(second.inputFiles())


def test_cache_hits_take_precedence_and_misses_are_inserted_once(
    spark, village_dir, tmp_path
):
    for from_cache in (False, True):
        work = Workspace(spark, village_dir, str(tmp_path))
        schools = work.treated(SCHOOL)
        geocoded = work.cache.geocode(schools.union(schools), SCHOOL.cache)
        expected = [("01", "logradouro", from_cache), ("02", None, True)] * 2
        assert_same_rows(
            geocoded.select("co_entidade", "nivel", "from_cache"), expected
        )
        assert work.cache.entries().count() == 2


def test_cache_upsert_is_idempotent(spark, village_dir, tmp_path):
    first = geocoding.geocode_cache_upsert(spark, village_dir, str(tmp_path))
    second = geocoding.geocode_cache_upsert(spark, village_dir, str(tmp_path))
    retried = first.where("action = 'retried'")
    assert_same_rows(retried.select("nivel", "lon"), [("numero", -50.502)])
    assert_same_rows(first.drop("action"), second.drop("action"))


def test_streets_are_corrected_only_where_needed(spark, work):
    cases = {
        "RUA DAS FLORES 10": ("RUA DAS FLORES", "none"),
        "AV. DR JOAO": ("AVENIDA DOUTOR JOAO", "abbreviation"),
        "R. DAS FLROES 10": ("RUA DAS FLORES", "spelling"),
        "TV DESCONHECIDA 1": ("TV DESCONHECIDA", "none"),
        None: (None, "none"),
    }
    df = make_df(
        spark, ADDRESS_SCHEMA, [(line, None, None, *IN_ALTA) for line in cases] * 2
    )
    fields = match_fields(df, work.places, keep=["logr_completo"])
    corrected = refine.with_corrected_streets(fields, work.gazetteer)
    expected = [(line, *result) for line, result in cases.items()] * 2
    assert_same_rows(corrected.select("logr_completo", "rua", "correction"), expected)


def test_short_street_names_are_corrected_only_when_unambiguous(spark, town):
    cases = {"R CECCIGA": "RUA CECIGA", "RUA A": "RUA A", "RUA MOLA": "RUA MOLA"}
    df = make_df(
        spark, ADDRESS_SCHEMA, [(line, None, None, *IN_ALTA) for line in cases]
    )
    fields = match_fields(df, town.places, keep=["logr_completo"])
    corrected = refine.with_corrected_streets(fields, town.gazetteer)
    assert_same_rows(corrected.select("logr_completo", "rua"), cases.items())


def test_tolerant_matching_adds_house_number_matches_with_few_false_positives(spark):
    scores = quality.geocode_review_accuracy(spark, get_dataset_path("sf0.01")).where(
        "nivel = 'numero'"
    )
    exact, tolerant = sorted(scores.collect())
    extra_matches = tolerant.n_cases - exact.n_cases
    assert extra_matches > 0.5 * exact.n_cases
    assert tolerant.n_right_door - exact.n_right_door > 0.9 * extra_matches


def test_learned_matching_requires_and_applies_saved_rules(spark, tmp_path):
    employers = [
        ("1", 2020, "11", "110001", None, "LOGR DAS FLORES 10", "VL NOVA", None)
    ]
    data_dir = village.write(tmp_path / "in", establishments=employers)
    plan_args = (spark, data_dir, str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError, match="learn_spelling_rules"):
        registers.geolocate_establishment(*plan_args, matching="learned")
    rules = [
        ("rua", "LOGR", "RUA", "stray_code"),
        ("bairro", "VL", "VILA", "abbreviation"),
    ]
    rules_df = make_df(
        spark, "field string, word string, meaning string, kind string", rules
    )
    register_rules = rules_df.withColumn("register", lit("establishment"))
    Workspace(*plan_args).versioned(SPELLING_RULES_PATH).replace(register_rules)
    for matching, expected in (
        ("tolerant", ("municipio", 1)),
        ("learned", ("numero", 4)),
    ):
        geocoded = registers.geolocate_establishment(*plan_args, matching=matching)
        assert collect_sorted_rows(geocoded.select("nivel", "matched_address")) == [
            expected
        ]


def test_learned_matching_adds_accurate_house_number_matches_without_regressions(
    spark, tmp_path
):
    plan_args = (spark, get_dataset_path("sf0.01"), str(tmp_path))
    gains = registers.learned_matching_gains(*plan_args).toPandas()
    assert (gains.nivel[gains.exact_nivel == "numero"] == "numero").all()
    for _, group in gains.groupby("register"):
        before, after = (
            group.n_rows[group[col] == "numero"].sum() for col in group.columns[1:3]
        )
        assert after > before

    work = Workspace(*plan_args)
    reviews = work.inputs.table("match_reviews")
    addresses = work.usable_addresses()
    cases = accuracy.get_confirmed_cases(reviews, addresses, work.places)
    matchers = {"learned": build_tolerant_matcher(work, ESTABLISHMENT, "learned")}
    metrics = (
        accuracy.evaluate_matchers(cases, addresses, matchers)
        .where("nivel = 'numero'")
        .first()
    )
    assert metrics.n_right_door > 0.95 * metrics.n_cases


def test_new_census_edition_reprocesses_only_affected_rows(
    spark, work, tmp_path, monkeypatch
):
    plan_args = (spark, work.inputs.folder.root, str(tmp_path))
    census = work.inputs.table("census_addresses")
    reprocessed = []
    original_affected = editions.affected

    def spy_affected(*args):
        reprocessed.extend(
            collect_sorted_rows(
                original_affected(*args).select("row.bairro", "row.municipio")
            )
        )
        return original_affected(*args)

    monkeypatch.setattr(editions, "affected", spy_affected)
    first = geocoding.follow_census_edition(
        *plan_args, census.where("code_address != 4")
    )
    assert first.where("changed or shift_m != 0").isEmpty()
    second = geocoding.follow_census_edition(*plan_args)
    expected = run_sql(plan_args[1], geocoding_sql.ADDRESS_BOOK).select(
        [*ADDRESS, "nivel", "lon"]
    )
    assert_same_rows(second.select(*ADDRESS, "nivel", "lon"), expected)
    (moved,) = second.where("changed").collect()
    assert (
        reprocessed == [(moved.bairro, moved.municipio)]
        and 15_000 < moved.shift_m < 16_000
    )

    mtimes = get_parquet_mtimes(tmp_path)
    assert_same_rows(geocoding.follow_census_edition(*plan_args), second)
    assert get_parquet_mtimes(tmp_path) == mtimes


def test_geolocate_rejects_missing_or_conflicting_columns(spark, work):
    df = make_df(spark, "zip string, LON double", [("2000000", 1.0)])
    with pytest.raises(ValueError, match="lacks the columns.*logr_completo"):
        work.geolocate(df)
    with pytest.raises(ValueError, match="already has the columns.*lon"):
        work.geolocate(df, AddressColumns(None, None, "zip", None, None))


def test_interpolation_uses_same_street_side_and_segment(spark, work):
    cases = [
        (15, None),
        (20, None),
        (50, "CENTRO"),
        (20, "VILA NOVA"),
        (10, None),
        (10**9, None),
    ]
    rows = [
        (f"RUA DAS FLORES {number}", bairro, None, *IN_ALTA) for number, bairro in cases
    ]
    fields = match_fields(make_df(spark, ADDRESS_SCHEMA, rows), work.places)
    interpolated = refine.interpolate_numbers(fields, work.gazetteer).drop(
        "code_muni", "rua", "lat"
    )
    expected = [
        (None, 15, None, None, "street", -50.5),
        (None, 20, 10, 30, "between", -50.501),
        ("CENTRO", 50, 30, None, "nearest", -50.502),
        ("VILA NOVA", 20, 10, None, "nearest", -50.6),
    ]
    assert_same_rows(interpolated, expected)


def test_candidates_handle_misplaced_and_missing_address_parts(spark, work):
    cases = {
        ("R. das Flores, 30", None, None, *IN_ALTA): ("matched", 3),
        ("30 das flores", "CENTRO", None, *IN_ALTA): ("matched", 3),
        ("RUA DAS FLROES 30", None, None, *IN_ALTA): ("matched", 3),
        ("VILA NOVA", "RUA DAS FLORES 10", None, *IN_ALTA): ("matched", 4),
        ("RUA DAS FLORES 10 CEP 02000-000", None, None, None, None): ("matched", 6),
        ("TRAVESSA NENHUMA 1", None, "01000002", *IN_ALTA): ("unmatched", 4),
        (None, None, None, None, None): ("unmatched", None),
    }
    cep_lookup = cep_homes(work.usable_addresses())
    ranked = score_candidates(
        make_df(spark, ADDRESS_SCHEMA, cases), work.geocoder, cep_lookup
    )
    best = ranked.where("place = 1").select(*ADDRESS, "status", "code_address")
    assert_same_rows(best, [address + expected for address, expected in cases.items()])


def test_distinguishes_numbers_in_street_names_from_house_numbers(spark, town):
    cases = {
        "AVENIDA PROJETADA 1, 97": ("matched", "AVENIDA PROJETADA 1", 7),
        "AVENIDA PROJETADA 97": ("matched", "AVENIDA PROJETADA", 5),
        "RUA 1 N 97 APTO 1": ("matched", "RUA 1", 1),
        "RUA 97, 001-2": ("matched", "RUA 97", 2),
        "97 RUA 25 DE MARCO": ("matched", "RUA 25 DE MARCO", 9),
        "RUA INEXISTENTE 1": ("unmatched", None, 0),
        "TRAVESSA 1, 97": ("unmatched", None, 0),
    }
    df = make_df(
        spark, ADDRESS_SCHEMA, [(line, "CENTRO", None, *IN_ALTA) for line in cases]
    )
    best = score_candidates(df, town.geocoder, town.cep_homes).where("place = 1")
    actual = best.select("logr_completo", "status", "matched_rua", "code_address")
    assert_same_rows(actual, [(line, *expected) for line, expected in cases.items()])


def test_candidates_include_all_similar_streets_when_municipality_is_null(
    spark, town, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_TILE_SIDE", 2)
    words = ("RUA", "MARIA", "XU", "BENEDITA", "BOLA")
    lines = [
        " ".join(tokens) for n in (1, 2, 3, 4) for tokens in permutations(words, n)
    ]
    df = make_df(
        spark, ADDRESS_SCHEMA, [(line, None, None, None, "NO") for line in lines]
    )
    ranked = score_candidates(df, town.geocoder, town.cep_homes, top=len(STREETS))
    actual = collect_sorted_rows(ranked.select("logr_completo", "matched_rua").dropna())
    all_pairs = df.crossJoin(select_tier_rows(town.gazetteer, ANY_STREET))
    expected = all_pairs.where(
        street_similarity(F.col("logr_completo"), F.col("rua")) >= MIN_STREET_SIMILARITY
    )
    assert_same_rows(actual, expected.select("logr_completo", "rua"))
    assert ("MARIA BENEDITA", "RUA MARIA XU BENEDITA") in actual


def test_census_addresses_match_and_nonexistent_streets_do_not(spark):
    work = Workspace(spark, get_dataset_path("sf0.01"))
    census = work.usable_addresses().dropna(subset=["rua", "numero"])
    # Pair each census address with a synthetic negative example on a nonexistent street.
    addresses = census.withColumn("truth", explode(array("rua", lit(None)))).selectExpr(
        "concat(coalesce(truth, 'RUA INEXISTENTE'), ', ', numero) as logr_completo",
        *("bairro", "cep", "code_muni as municipio", "'' as estado", "truth"),
    )
    best = score_candidates(addresses.distinct(), work.geocoder, work.cep_homes).where(
        "place = 1"
    )
    for row in best.collect():
        if row.truth:
            assert (row.status, row.matched_rua, row.nivel) == (
                "matched",
                row.truth,
                "numero",
            )
        else:
            assert row.status == "unmatched"


def test_every_employer_row_has_a_best_candidate(spark, village_dir):
    best = geocoding.geocode_scored_candidates(spark, village_dir).where("place = 1")
    assert_same_rows(
        best.groupBy("status").sum("n_rows"), [("matched", 3), ("unmatched", 1)]
    )


def test_candidates_recover_corrupted_census_addresses(spark):
    work = Workspace(spark, get_dataset_path("sf0.01"))
    census = work.usable_addresses().where("length(rua) >= 14 and numero is not null")
    # Three synthetic corruptions: a missing letter, a missing street type, a leading house number.
    corrupted_line = expr("""elt(int(pmod(hash(rua, numero), 3)) + 1,
            concat(overlay(rua placing '' from length(rua) - 2 for 1), ' ', numero),
            concat(substring(rua, instr(rua, ' ') + 1), ', ', numero),
            concat(numero, ' ', rua))""")
    addresses = census.select(
        corrupted_line.alias("logr_completo"),
        "bairro",
        lit("").alias("cep"),
        F.col("code_muni").alias("municipio"),
        lit("").alias("estado"),
        F.col("rua").alias("truth"),
    ).distinct()
    ranked = score_candidates(addresses, work.geocoder, cep_homes(census))
    best = collect_sorted_rows(
        ranked.where("place = 1").select("truth", "matched_rua", "nivel")
    )
    assert len(best) == addresses.count()
    recovered = sum(
        expected == actual and nivel == "numero" for expected, actual, nivel in best
    )
    assert recovered > 0.95 * len(best)
