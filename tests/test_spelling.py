"""Test the application of learned spelling rules."""

from doorgrid.learning import spelling
from doorgrid.storage.scratch import materialize
from tests.support import assert_same_rows, make_df, count_shuffled_rows


def test_applies_spelling_rules_without_shuffle(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    # The rules and misspelled names are synthetic test data.
    rules = [
        ("person", "rua", "R.", "RUA", "abbreviation"),
        ("person", "rua", "X", None, "filler"),
        ("person", "bairro", "NOVA", "VELHA", "stray_code"),
    ]
    cases = [
        ("person", "R. X NOVA R.", "RUA NOVA RUA"),
        ("person", "R. X NOVA R.", "RUA NOVA RUA"),
        ("person", "RUA NOVA", "RUA NOVA"),
        ("person", "X", None),
        ("person", None, None),
        ("family", "R. X", "R. X"),
    ]
    schema = "register string, field string, word string, meaning string, kind string"
    df = materialize(make_df(spark, "register string, rua string, meant string", cases))
    corrected = spelling.apply_rules(
        df, "rua", materialize(make_df(spark, schema, rules))
    )
    assert count_shuffled_rows(corrected) == 0
    assert_same_rows(
        corrected, [(register, expected, expected) for register, _, expected in cases]
    )
