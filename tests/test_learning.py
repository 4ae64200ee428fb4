"""Tests that models are accurate on held-out rows and that those rows do not leak into training."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, lit

from doorgrid.learning import match_scorer, spelling, street_parser
from doorgrid.operators.gazetteer import STREET
from doorgrid.plans import models, quality_sql
from doorgrid.workspace import Workspace
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    make_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def sample() -> str:
    return get_dataset_path("sf0.01")


def copy_sample_with_overrides(
    sample_dir: str, output_dir: Path, table: str, replacements: str
) -> str:
    """Copy the sample's reference tables and `table`, applying column replacements to `table`."""
    for name in ("states", "municipalities", "census_addresses", table):
        columns = f"* REPLACE ({replacements})" if name == table else "*"
        pq.write_table(
            run_sql(sample_dir, f"SELECT {columns} FROM {name}"),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_match_scorer(spark, sample, tmp_path):
    work = Workspace(spark, sample, f"{tmp_path}/out")
    pairs = work.inputs.table("match_reviews")
    census = work.inputs.table("census_addresses")
    scored = models.learn_match_scorer(spark, sample, f"{tmp_path}/out")
    held_out = scored.where("subset = 'test'").join(pairs, "review_id").toPandas()
    positives, negatives = (
        held_out.score[held_out.same_place == x].to_numpy() for x in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.88
    assert (held_out.predicted == held_out.same_place).mean() >= 0.85

    model = match_scorer.load_model(spark, work.path(models.MATCH_SCORER_PATH))
    rescored = match_scorer.with_scores(
        match_scorer.with_features(pairs, census), model
    )
    assert_same_rows(
        rescored.select("review_id", "score"), scored.select("review_id", "score")
    )
    blank = make_df(spark, pairs.schema.toDDL(), [(1, None, "", "?", 0, -1, None)])
    blank_scored = match_scorer.with_scores(
        match_scorer.with_features(blank, census), model
    )
    assert 0 <= blank_scored.first().score < 0.5

    label_override = "same_place <> (review_id % 5 = 0) AS same_place"
    retrained = models.learn_match_scorer(
        spark,
        copy_sample_with_overrides(sample, tmp_path, "match_reviews", label_override),
    )
    assert_same_rows(retrained, scored)


def test_match_score_defaults_to_half_without_training_labels(spark, village_dir):
    scored = models.learn_match_scorer(spark, village_dir)
    assert_same_rows(scored, [(1, "unreviewed", 0.5, True), (5, "test", 0.5, True)])


def test_municipality(spark, sample, tmp_path):
    predicted = models.learn_municipality(spark, sample)
    pdf = predicted.toPandas()
    held_out = pdf[pdf.subset == "test"]
    assert pdf.predicted_muni.notna().all()
    assert (held_out.known_muni == held_out.predicted_muni).mean() >= 0.9

    label_override = "if(file_offset % 5 = 0, '6824405', codmun_dom) AS codmun_dom"
    retrained = models.learn_municipality(
        spark, copy_sample_with_overrides(sample, tmp_path, "persons", label_override)
    )
    assert_same_rows(
        *(df.select("file_offset", "predicted_muni") for df in (retrained, predicted))
    )


def test_predicted_municipality_is_null_without_training_rows(spark, village_dir):
    predicted = models.learn_municipality(spark, village_dir).select(
        "subset", "predicted_muni"
    )
    assert_same_rows(predicted, [("test", None)] * 3 + [("unknown", None)])


def test_error_radius(spark, sample, tmp_path):
    predicted = models.learn_error_radius(spark, sample)
    pdf = predicted.toPandas()
    errors = run_sql(sample, quality_sql.POSITION_ERRORS).to_pandas()
    baseline_radius = errors.error_m[errors.code_address % 5 != 0].quantile(0.9)

    def pinball_loss(radius) -> float:
        residual = np.log1p(pdf.error_m) - np.log1p(radius)
        return np.maximum(0.9 * residual, -0.1 * residual).mean()

    assert 0.85 <= (pdf.error_m <= pdf.radius_m).mean() <= 0.95
    assert pinball_loss(pdf.radius_m) <= 0.9 * pinball_loss(baseline_radius)

    moved_id = (
        errors.matched_address[errors.matched_address % 5 == 0]
        .astype("int64")
        .mode()[0]
    )
    lon_override = f"if(code_address = {moved_id}, lon + 3, lon) AS lon"
    retrained = models.learn_error_radius(
        spark,
        copy_sample_with_overrides(sample, tmp_path, "census_addresses", lon_override),
    )
    before, after = (
        df.where(f"code_address = {moved_id}").first() for df in (predicted, retrained)
    )
    assert before.radius_m == after.radius_m


def test_street_parser(spark, sample):
    labelled = street_parser.build_labelled_lines(
        Workspace(spark, sample).inputs.table("census_addresses")
    )
    parsed = collect_sorted_rows(models.learn_street_parser(spark, sample))
    assert all(line == " ".join(filter(None, parts)) for _, line, *parts in parsed)
    assert (
        len(set(parsed) & set(collect_sorted_rows(labelled)))
        >= 0.97 * len(parsed)
        > 1000
    )


def test_street_parser_learns_vocabulary_only_from_training_data(spark):
    examples = [("HIGH ROAD", "SIR", "TOM", "4"), ("LANE", None, "PLOT 7", None)] * 5
    examples += [("LANE", None, name, "1") for name in ("OAK", "ELM", "ASH", "9")]
    schema = ", ".join(f"{part} string" for part in street_parser.PARTS)
    expected = [
        ("HIGH ROAD SIR BOB 12", "HIGH ROAD", "SIR", "BOB", "12"),
        ("LANE PLOT 7", "LANE", None, "PLOT 7", None),
        ("LANE 8", "LANE", None, "8", None),
        ("LANE SIR", "LANE", None, "SIR", None),
        ("5", None, None, "5", None),
    ]
    lines = make_df(spark, "street_line string", [row[:1] for row in expected])
    model = street_parser.train(make_df(spark, schema, examples))
    assert_same_rows(street_parser.parse(lines, model), expected)


def test_spelling_rules_recover_manual_fixes_and_improve_match_rate(spark, sample):
    rules = models.learn_spelling_rules(spark, sample)
    assert set(
        collect_sorted_rows(
            rules.select("register", "field", "word", "meaning", "kind")
        )
    ) >= {
        ("family", "rua", "10A", "RUA", "stray_code"),
        ("family", "rua", "PIO", None, "filler"),
        ("person", "rua", "OUTROS", None, "filler"),
        ("person", "bairro", "X", None, "filler"),
        ("person", "bairro", "JD", "JARDIM", "abbreviation"),
        ("establishment", "rua", "AV.", "AVENIDA", "abbreviation"),
    }
    held_out = Workspace(spark, get_dataset_path("sf0.001"))
    raw_names = models.load_raw_names(held_out)
    census = held_out.usable_addresses()
    before, after = (
        names.join(census, list(STREET), "left_semi").agg(count("*")).first()[0]
        for names in (raw_names, spelling.apply_rules(raw_names, "rua", rules))
    )
    assert after > 1.03 * before


def test_rule_is_learned_despite_rare_census_abbreviation_in_every_municipality(spark):
    schema = "field string, code_muni long, name string, n_rows long"
    muni_codes = range(20)
    census = [("AVENIDA NOVA", 500), ("AV. VELHA", 1)]
    census_names = make_df(
        spark, schema, [("rua", code, *name) for code in muni_codes for name in census]
    )
    raw_names = make_df(
        spark, schema, [("rua", code, "AV. NOVA", 10) for code in muni_codes]
    )
    rules = spelling.learn_rules(
        raw_names.withColumn("register", lit("person")), census_names
    )
    assert_same_rows(
        rules.select("word", "meaning", "kind"), [("AV.", "AVENIDA", "abbreviation")]
    )
