"""Correct misspelled streets and interpolate house numbers missing from the gazetteer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from doorgrid.functions.street import expand_abbreviations, first_word
from doorgrid.functions.text import null_text
from doorgrid.operators.edits import edit_distance_join
from doorgrid.operators.gazetteer import (
    ANY_STREET,
    DOOR,
    STREET,
    STREET_IN_BAIRRO,
    select_tier_rows,
)
from doorgrid.operators.joins import lookup_join
from doorgrid.operators.ordering import top_per_group
from doorgrid.operators.street_pages import StreetPages
from doorgrid.storage.scratch import materialize

MAX_NUMBER_DIGITS = 9
MAX_EDITS = 2
MIN_CHARS_PER_EDIT = 3


def find_unknown_streets(streets: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return rows whose non-null municipality and street have no match in the gazetteer."""
    non_null_streets = streets.dropna(subset=STREET)
    return non_null_streets.join(
        select_tier_rows(gazetteer, ANY_STREET), list(STREET), "left_anti"
    )


def find_closest_streets(
    addresses: DataFrame, gazetteer: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy-match each unknown street within its municipality, with nulls if nothing matches.

    Digits must match, so 'RUA 12' never becomes 'RUA 13'. Ties in edit distance are broken by
    smallest census id.
    """
    street_counts = addresses.groupBy(*STREET).agg(count("*").alias("n_rows"))
    unknown = materialize(find_unknown_streets(street_counts, gazetteer))
    known = select_tier_rows(gazetteer, ANY_STREET, "code_address", "lon", "lat")
    pairs = edit_distance_join(
        unknown.select(*STREET), known, ["code_muni"], "rua", max_edits
    )
    candidates = pairs.select(
        "left.*",
        col("right.rua").alias("matched_rua"),
        "edits",
        "right.code_address",
        "right.lon",
        "right.lat",
    )
    best_matches = top_per_group(candidates, STREET, ["edits", "code_address"], 1).drop(
        "place"
    )
    return unknown.join(best_matches, list(STREET), "left")


def is_long_enough_for_edits(street: Column, edits: Column) -> Column:
    """Check that a street name, excluding its type, has enough characters per edit to match."""
    name_length = length(street) - length(first_word(street)) - 1
    return name_length >= MIN_CHARS_PER_EDIT * edits


def with_corrected_streets(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Replace each unknown ``rua`` with its matching gazetteer street, if there is one.

    ``correction`` is 'abbreviation' if expanding abbreviations gives a match, 'spelling' if the
    closest fuzzy match is used, and 'none' otherwise. Every street is looked up, but is left
    unchanged if the closest match is tied or too short for its edit distance, so 'RUA A' never
    becomes 'RUA E'. ``addresses`` is read twice.
    """
    unknown = find_unknown_streets(addresses.select(*STREET).distinct(), gazetteer)
    expanded = materialize(
        unknown.withColumns({"typed": col("rua"), "rua": expand_abbreviations("rua")})
    )
    known = select_tier_rows(gazetteer, ANY_STREET)
    abbreviation_matches = expanded.join(known, list(STREET), "left_semi")
    unmatched = materialize(
        find_unknown_streets(expanded.select(*STREET).distinct(), gazetteer)
    )
    matches_by_distance = (
        edit_distance_join(unmatched, known, ["code_muni"], "rua", MAX_EDITS)
        .groupBy("left.code_muni", "left.rua", "edits")
        .agg(count("*").alias("n_streets"), F.min("right.rua").alias("matched_rua"))
    )
    best_matches = top_per_group(matches_by_distance, STREET, ["edits"], 1)
    is_confident_match = (col("n_streets") == 1) & is_long_enough_for_edits(
        col("matched_rua"), col("edits")
    )
    spelling_matches = expanded.join(
        best_matches.filter(is_confident_match), list(STREET)
    )
    corrections = (
        abbreviation_matches.select("code_muni", "typed", "rua", lit("abbreviation"))
        .union(
            spelling_matches.select(
                "code_muni", "typed", "matched_rua", lit("spelling")
            )
        )
        .toDF(*STREET, "_meant", "correction")
    )
    corrected = lookup_join(addresses, corrections, STREET).withColumn(
        "rua", coalesce("_meant", "rua")
    )
    return corrected.drop("_meant").fillna({"correction": "none"})


def interpolate_numbers(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Estimate coordinates for each distinct house number missing from a known street.

    The anchors are known numbers of the same parity in the street segment matched by the geocoder.
    ``method`` is 'between' when interpolating between two anchors, 'nearest' when there is only
    one, and 'street' when falling back to the street's coordinates.
    """
    doors = (
        addresses.select(*DOOR, "bairro")
        .distinct()
        .filter(length("numero") <= MAX_NUMBER_DIGITS)
    )
    matched = StreetPages.of(gazetteer).match_with_anchors(
        doors.withColumn("cep", null_text())
    )
    return with_interpolation(
        matched.filter(col("match.tier") >= STREET_IN_BAIRRO)
    ).select(
        *STREET,
        "bairro",
        col("numero").try_cast("long").alias("numero"),
        col("low.number").alias("low_number"),
        col("high.number").alias("high_number"),
        "method",
        "lon",
        "lat",
    )


def with_interpolation(matched: DataFrame) -> DataFrame:
    """Add ``method``, ``lon`` and ``lat`` to the output of ``StreetPages.match_with_anchors``."""
    low, high = col("low"), col("high")
    number = when(length("numero") <= MAX_NUMBER_DIGITS, col("numero").try_cast("long"))
    fraction = (number - low["number"]) / (high["number"] - low["number"])

    def interpolate(axis: str) -> Column:
        interpolated = low[axis] + fraction * (high[axis] - low[axis])
        return coalesce(interpolated, low[axis], high[axis], f"match.{axis}").alias(
            axis
        )

    method = (
        when(fraction.isNotNull(), "between")
        .when(coalesce(low, high).isNotNull(), "nearest")
        .otherwise("street")
    )
    return matched.select(
        "*", method.alias("method"), interpolate("lon"), interpolate("lat")
    )
