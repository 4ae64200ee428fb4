"""Fuzzy matching of free-form addresses with missing, misplaced or misspelled components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    stack,
    startswith,
    struct,
    transform,
    trim,
    when,
)

from doorgrid.functions.reuse import evaluate_once
from doorgrid.functions.street import (
    STREET_TYPES,
    TITLES,
    clean_line,
    expand_abbreviations,
)
from doorgrid.functions.text import (
    extract_digits,
    empty_to_null,
    null_text,
    standardize_cep,
)
from doorgrid.operators.edits import edit_distance_join
from doorgrid.operators.gazetteer import (
    ANY_DOOR,
    ANY_STREET,
    BAIRRO,
    CEP,
    DOOR_IN_BAIRRO,
    MUNICIPIO,
    STREET_IN_BAIRRO,
    select_tier_rows,
)
from doorgrid.operators.geocode import Geocoder
from doorgrid.operators.joins import broadcast_if_small, lookup_join, tiled_join
from doorgrid.operators.ordering import top_per_group
from doorgrid.operators.refine import MAX_EDITS, is_long_enough_for_edits
from doorgrid.storage.scratch import materialize

# Scores range from 0 to 100 and combine points for street similarity, match tier precision,
# and being in the municipality given in the address.
STREET_POINTS = 65
TIER_POINTS = {
    DOOR_IN_BAIRRO: 30,
    ANY_DOOR: 24,
    STREET_IN_BAIRRO: 18,
    ANY_STREET: 12,
    CEP: 45,
    BAIRRO: 35,
    MUNICIPIO: 20,
}
NAMED_MUNICIPALITY_POINTS = 5
MIN_MATCH_SCORE = 70
# Streets below this similarity cannot reach MIN_MATCH_SCORE, so they are pruned.
MIN_STREET_SIMILARITY = (
    MIN_MATCH_SCORE - TIER_POINTS[DOOR_IN_BAIRRO] - NAMED_MUNICIPALITY_POINTS
) / STREET_POINTS

# Similarity multipliers for a token-only match, a prefix-only match, a house number in an
# unusual position, and a street entered in the neighbourhood field.
BY_WORDS = 0.95
BY_BEGINNING = 0.8
ODD_NUMBER_PLACE = 0.9
SWAPPED_FIELDS = 0.85

# Stop words that don't help distinguish street names.
GENERIC_WORDS = (
    *STREET_TYPES.values(),
    *TITLES.values(),
    "DA",
    "DAS",
    "DE",
    "DO",
    "DOS",
)

_CEP_PATTERN = r"(?:CEP:? ?)?\b([0-9]{2}\.?[0-9]{3}-?[0-9]{3})\b"
_NUMBER_TOKEN_PATTERN = r"\A(?:[0-9]++(?:-[0-9]++|-?[A-Z])?|S/?N)\z"


def score_candidates(
    addresses: DataFrame,
    geocoder: Geocoder,
    cep_municipalities: DataFrame,
    top: int = 3,
) -> DataFrame:
    """Return the ``top`` candidates for each distinct address, with their rank in ``place``.

    Both the street line and the neighbourhood field are matched against streets in the given
    municipality and the postal code's municipality (``cep_municipalities``), or in the whole
    state if neither is known. Every street that could reach ``MIN_MATCH_SCORE`` is considered
    and ranked alongside postal code, neighbourhood and municipality matches.

    ``status`` is 'matched' if the best score meets the threshold, 'tied' if two candidates share
    that score, and 'unmatched' otherwise. An address with no candidates gets one row with score 0.
    """
    interpretations = materialize(
        _build_interpretations(addresses, geocoder, cep_municipalities)
    )
    streets = materialize(_index_streets_by_area(geocoder, interpretations))
    weight = when(col("swapped"), SWAPPED_FIELDS).otherwise(1)
    street_candidates = (
        interpretations.drop("code_muni")
        .join(_find_candidate_streets(interpretations, streets), ["area", "line"])
        .withColumn("likeness", weight * col("likeness"))
    )
    no_street = {"rua": null_text(), "numero": null_text(), "likeness": lit(0)}
    candidates = street_candidates.unionByName(
        interpretations.filter(~col("swapped")).withColumns(no_street)
    )
    tier_points = lit([TIER_POINTS[tier] for tier in sorted(TIER_POINTS)])
    score = (
        STREET_POINTS * col("likeness")
        + get(tier_points, "tier")
        + NAMED_MUNICIPALITY_POINTS * col("in_named_town").cast("int")
    )
    scored = geocoder.match(candidates).select(
        "address",
        coalesce(F.round(score, 1), lit(0.0)).alias("score"),
        "nivel",
        col("rua").alias("matched_rua"),
        col("matched_address").alias("code_address"),
        "lon",
        "lat",
    )
    return _rank_candidates(scored, top)


def _build_interpretations(
    addresses: DataFrame, geocoder: Geocoder, cep_municipalities: DataFrame
) -> DataFrame:
    """Build up to four interpretations per address: two municipalities times two street fields.

    The search ``area`` is the municipality code, falling back to the negated state code.
    """
    line, bairro = col("_line"), col("_bairro")
    cep_in_line = standardize_cep(regexp_extract(line, _CEP_PATTERN, 1))
    parsed = (
        geocoder.places.with_place(addresses, "estado", "municipio")
        .withColumns(
            {"_line": clean_line("logr_completo"), "_bairro": clean_line("bairro")}
        )
        .select(
            struct(*addresses.columns).alias("address"),
            col("muni.code").alias("named_town"),
            col("state.code").alias("code_state"),
            coalesce(standardize_cep("cep"), cep_in_line).alias("cep"),
            trim(regexp_replace(line, f" ?{_CEP_PATTERN}", "")).alias("_line"),
            bairro,
        )
    )
    muni_codes = array(
        coalesce("named_town", "code_muni"), coalesce("code_muni", "named_town")
    )
    field_permutations = stack(
        lit(2), lit(False), line, bairro, lit(True), bairro, line
    )
    return (
        lookup_join(parsed, cep_municipalities.select("cep", "code_muni"), ["cep"])
        .withColumn("code_muni", explode(array_distinct(muni_codes)))
        .select(
            "address",
            "code_muni",
            coalesce("code_muni", -col("code_state")).alias("area"),
            "cep",
            (col("code_muni") == col("named_town"))
            .eqNullSafe(True)
            .alias("in_named_town"),
            field_permutations.alias("swapped", "line", "bairro"),
        )
        .withColumn("line", expand_abbreviations("line"))
    )


def _index_streets_by_area(geocoder: Geocoder, interpretations: DataFrame) -> DataFrame:
    """Index streets by municipality, and also by state where a state-wide search is needed."""
    streets = select_tier_rows(
        geocoder.gazetteer, ANY_STREET, extract_digits("rua").alias("digits")
    )
    states = geocoder.places.municipalities.selectExpr(
        "code_muni", "-code_state as area"
    )
    # At most one row per state, so this is safe to broadcast.
    search_states = interpretations.filter(col("area") < 0).select("area").distinct()
    by_state = streets.join(broadcast_if_small(states), "code_muni")
    by_municipality = streets.withColumn("area", col("code_muni"))
    return by_municipality.unionByName(
        by_state.join(broadcast(search_states), "area", "left_semi")
    )


def _find_candidate_streets(
    interpretations: DataFrame, streets: DataFrame
) -> DataFrame:
    """Find candidate streets per area and ``line``, with similarity (``likeness``) and ``numero``.

    A street is only compared with parses whose ``typed`` street name has the same digits, so a
    numeric token is either part of the street name or the house number, never both.
    """
    number_count = size(
        F.filter(split("rua", " "), lambda token: token.rlike(_NUMBER_TOKEN_PATTERN))
    )
    max_number_tokens = streets.agg(F.max(number_count)).first()[0] or 0
    lines = interpretations.select("area", "line").dropna().distinct()
    parses = materialize(
        _generate_parses(lines, max_number_tokens).join(
            streets.select("area", "digits").distinct(), ["area", "digits"], "left_semi"
        )
    )
    input_streets = parses.select("area", "digits", "typed").distinct()
    pair_cols = ("area", "typed", "code_muni", "rua")
    edit_matches = edit_distance_join(
        input_streets.select("area", col("typed").alias("rua")),
        streets,
        ["area"],
        "rua",
        MAX_EDITS,
    ).select("left.area", "left.rua", "right.code_muni", "right.rua")
    tokens = input_streets.withColumn(
        "word", explode(array_distinct(split("typed", " ")))
    )
    similar_pairs = (
        tiled_join(tokens, _index_by_rare_tokens(streets), ["area", "digits", "word"])
        .select(*pair_cols)
        .union(edit_matches)
        .withColumn(
            "likeness", evaluate_once(street_similarity(col("typed"), col("rua")))
        )
        .filter(col("likeness") >= MIN_STREET_SIMILARITY)
        .distinct()
    )
    weighted = parses.join(similar_pairs, ["area", "typed"]).withColumn(
        "likeness", col("likeness") * col("weight")
    )
    group_keys = ["area", "line", "code_muni", "rua"]
    best_parses = top_per_group(weighted, group_keys, [desc("likeness"), "at"], 1)
    return best_parses.select(*group_keys, "numero", "likeness")


def _generate_parses(lines: DataFrame, max_number_tokens: int) -> DataFrame:
    """Generate every split of a line into street name (``typed``) and ``numero``, with a ``weight``.

    ``at`` is the token index of the house number, if any. The street name ``ends`` at that index,
    at a later number, or at the end of the line. No street name has more than
    ``max_number_tokens`` numeric tokens, which limits the positions to try.
    """
    tokens = col("words")
    number_pos = col("at")
    end_pos = col("ends")
    number_positions = transform(
        tokens, lambda token, pos: when(token.rlike(_NUMBER_TOKEN_PATTERN), pos)
    )
    positions = F.slice(
        array_append(array_compact(number_positions), size(tokens)),
        1,
        max_number_tokens + 2,
    )
    prefix = regexp_replace(
        array_join(F.slice(tokens, 1, number_pos), " "), r"( [^ ]++) Nº?\z", "$1"
    )
    suffix = F.slice(tokens, number_pos + 2, greatest(end_pos - number_pos - 1, lit(0)))
    next_is_number = (
        get(tokens, number_pos + 1).rlike(_NUMBER_TOKEN_PATTERN).eqNullSafe(True)
    )
    return (
        lines.withColumn("words", split("line", " "))
        .withColumn("places", evaluate_once(positions))
        .withColumn("at", explode("places"))
        .withColumn("ends", explode("places"))
        .filter((end_pos == number_pos) | (end_pos > number_pos + 1) & ~next_is_number)
        .select(
            *("area", "line", "at"),
            concat_ws(" ", empty_to_null(prefix), suffix).alias("typed"),
            empty_to_null(
                regexp_extract(get(tokens, number_pos), "^0*+([0-9]*)", 1)
            ).alias("numero"),
            when((end_pos > number_pos) | next_is_number, ODD_NUMBER_PLACE)
            .otherwise(1)
            .alias("weight"),
        )
        .withColumn("digits", extract_digits("typed"))
    )


def _index_by_rare_tokens(streets: DataFrame) -> DataFrame:
    """Build an inverted index of streets on their rarest name tokens (prefix filtering).

    The omitted frequent tokens cover too few of the name's characters to reach the similarity
    threshold on their own, even if the input has no other tokens.
    """
    min_overlap = MIN_STREET_SIMILARITY / BY_WORDS
    tokens = streets.withColumn("word", explode(_name_tokens(col("rua"))))
    tokens_with_counts = lookup_join(
        tokens, tokens.groupBy("area", "word").count(), ["area", "word"]
    )
    street_window = Window.partitionBy("area", "code_muni", "rua")
    char_count = F.sum(length("word"))
    share = char_count.over(
        street_window.orderBy(desc("count"), "word")
    ) / char_count.over(street_window)
    index = tokens_with_counts.withColumn("share", share).filter(
        col("share") >= min_overlap / (2 - min_overlap)
    )
    return materialize(index.drop("count", "share"))


def street_similarity(query: Column, street: Column) -> Column:
    """Return the highest of the edit distance, token overlap and prefix similarities (0 to 1)."""

    def count_chars(tokens: Column) -> Column:
        return length(array_join(tokens, ""))

    name_tokens = _name_tokens(street)
    query_tokens = split(query, " ")
    shared_chars = count_chars(array_intersect(name_tokens, query_tokens))
    extra_chars = count_chars(array_except(query_tokens, split(street, " ")))
    distance = levenshtein(query, street, MAX_EDITS)
    return greatest(
        when(query == street, 1.0),
        when(
            (distance > 0) & is_long_enough_for_edits(street, distance),
            1 - distance / length(street),
        ),
        BY_WORDS
        * 2
        * shared_chars
        / (count_chars(name_tokens) + shared_chars + extra_chars),
        when(startswith(query, concat(street, lit(" "))), BY_BEGINNING),
    )


def _name_tokens(street: Column) -> Column:
    """Return a street's distinct tokens, excluding stop words unless none would remain."""
    tokens = split(street, " ")
    name_tokens = array_except(tokens, lit(list(GENERIC_WORDS)))
    return when(size(name_tokens) > 0, name_tokens).otherwise(array_distinct(tokens))


def _rank_candidates(scored: DataFrame, top: int) -> DataFrame:
    sort_order = [desc("score"), asc_nulls_last("code_address"), "nivel"]
    deduplicated = top_per_group(scored, ["address", "code_address"], sort_order, 1)
    ranked = top_per_group(deduplicated, ["address"], sort_order, max(top, 2))
    address_window = Window.partitionBy("address")
    best_score = F.max("score").over(address_window)
    second_score = F.max(when(col("place") == 2, col("score"))).over(address_window)
    status = when(best_score < MIN_MATCH_SCORE, "unmatched").when(
        best_score == second_score, "tied"
    )
    include_in_output = (col("place") == 1) | (col("place") <= top) & col(
        "code_address"
    ).isNotNull()
    return (
        ranked.withColumn("status", status.otherwise("matched"))
        .filter(include_in_output)
        .select("address.*", "place", "status", *scored.columns[1:])
    )
