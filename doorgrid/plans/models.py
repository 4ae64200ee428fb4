"""Jobs that train models and generate predictions for unseen rows.

Rows whose id is divisible by five are held out of training, so that accuracy can be measured.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from doorgrid.analysis.accuracy import compute_position_errors
from doorgrid.functions.street import clean_line, split_line, street_of
from doorgrid.functions.text import standardize_text
from doorgrid.learning import (
    error_radius,
    match_scorer,
    municipality,
    spelling,
    street_parser,
)
from doorgrid.operators import treat
from doorgrid.operators.gazetteer import with_census_fields
from doorgrid.operators.joins import lookup_join, union_all
from doorgrid.registers import CENSUS_ADDRESS, ESTABLISHMENT, FAMILY, PERSON
from doorgrid.storage.scratch import materialize
from doorgrid.workspace import Workspace

HOLDOUT_MODULUS = 5
MATCH_SCORER_PATH = "models/match_scorer"
SPELLING_RULES_PATH = "models/spelling_rules"


def is_held_out(id_column: str) -> Column:
    return col(id_column) % HOLDOUT_MODULUS == 0


def learn_match_scorer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a match scorer on manually reviewed address pairs, save it and score all pairs."""
    workspace = Workspace(spark, data_dir, out_dir)
    pairs = match_scorer.with_features(
        workspace.inputs.table("match_reviews"),
        workspace.inputs.register(CENSUS_ADDRESS),
    )
    subset = (
        when(col("same_place").isNull(), "unreviewed")
        .when(is_held_out("review_id"), "test")
        .otherwise("train")
    )
    pairs = materialize(
        pairs.select("review_id", subset.alias("subset"), "same_place", "features")
    )
    model = match_scorer.train(pairs.filter(col("subset") == "train"))
    match_scorer.save_model(spark, model, workspace.path(MATCH_SCORER_PATH))
    return match_scorer.with_scores(pairs, model).drop("same_place", "features")


def learn_municipality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the municipality of held-out persons, and of those without a known code."""
    workspace = Workspace(spark, data_dir, out_dir)
    persons = workspace.inputs.register(PERSON)
    features = materialize(
        municipality.select_feature_fields(persons, workspace.places, "file_offset")
    )
    is_labelled = col("known_muni").isNotNull()
    is_training = is_labelled & ~is_held_out("file_offset")
    trained = municipality.train(features.filter(is_training))
    model = workspace.versioned("models/municipality").replace(trained)
    subset = when(is_labelled, "test").otherwise("unknown").alias("subset")
    predictions = municipality.with_prediction(
        features.filter(~is_training), "file_offset", model
    )
    return predictions.select("file_offset", subset, "known_muni", "predicted_muni")


def learn_error_radius(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the 90th percentile of the geocoding error for held-out census addresses."""
    workspace = Workspace(spark, data_dir, out_dir)
    errors = materialize(compute_position_errors(workspace.usable_addresses()))
    is_test = is_held_out("code_address")
    features = materialize(error_radius.with_scatter(errors, ~is_test))
    # Exclude matches to held-out addresses, which would leak test coordinates into training.
    train_df = features.filter(~is_test & ~is_held_out("matched_address"))
    model = workspace.versioned("models/error_radius").replace(
        error_radius.train(train_df)
    )
    predictions = error_radius.with_radius(features.filter(is_test), model)
    return predictions.select("code_address", "nivel", "error_m", "radius_m")


def learn_street_parser(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a parser and split held-out census street lines into type, title, name and number."""
    workspace = Workspace(spark, data_dir, out_dir)
    lines = materialize(
        street_parser.build_labelled_lines(workspace.inputs.register(CENSUS_ADDRESS))
    )
    is_test = is_held_out("code_address")
    trained = street_parser.train(lines.filter(~is_test))
    model = workspace.versioned("models/street_parser").replace(trained)
    test_df = lines.filter(is_test).select("code_address", "street_line")
    return lookup_join(test_df, street_parser.parse(test_df, model), ["street_line"])


def learn_spelling_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn and store per-register rules for abbreviations, stray codes, typos and placeholders."""
    workspace = Workspace(spark, data_dir, out_dir)
    raw_counts = spelling.count_names(load_raw_names(workspace), "register")
    census_counts = spelling.count_names(
        with_census_fields(workspace.inputs.register(CENSUS_ADDRESS))
    )
    return workspace.versioned(SPELLING_RULES_PATH).replace(
        spelling.learn_rules(raw_counts, census_counts)
    )


def load_raw_names(workspace: Workspace) -> DataFrame:
    """Load ``register``, ``code_muni``, ``rua`` and ``bairro`` before per-register cleaning."""
    family_parts = (
        "no_tip_logradouro_fam",
        "no_tit_logradouro_fam",
        "no_logradouro_fam",
    )
    establishment_parts = split_line(clean_line("logradouro"))
    address_mappings = {
        FAMILY: (treat.FAMILY_FIELDS, concat_ws(" ", *family_parts)),
        ESTABLISHMENT: (treat.ESTABLISHMENT_FIELDS, street_of(establishment_parts)),
        PERSON: (treat.PERSON_FIELDS, concat_ws(" ", "tipologradouro", "logradouro")),
    }
    raw_tables = {
        register: workspace.inputs.register(register) for register in address_mappings
    }
    raw_tables[ESTABLISHMENT] = treat.unify_establishment_schema(
        raw_tables[ESTABLISHMENT]
    )
    raw_addresses = union_all(
        raw_tables[register].select(
            lit(register.name).alias("register"),
            street.alias("rua"),
            *(value.alias(field) for field, value in fields.values().items()),
        )
        for register, (fields, street) in address_mappings.items()
    )
    return workspace.places.with_place(raw_addresses, "estado", "municipio").select(
        "register",
        col("muni.code").alias("code_muni"),
        *(standardize_text(name).alias(name) for name in ("rua", "bairro")),
    )
