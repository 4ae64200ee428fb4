"""Learn a register's abbreviations, stray codes and filler words from the census address list.

An input name that is missing from the census, but differs by one word from exactly one census
name in the same municipality, suggests a replacement for that word. Replacements supported by
several municipalities become rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    get,
    length,
    levenshtein,
    map_from_entries,
    map_keys,
    max_by,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from doorgrid.functions.text import empty_to_null
from doorgrid.operators.joins import broadcast_if_small, lookup_join, union_all
from doorgrid.storage.scratch import materialize

# Minimum support (municipalities) and confidence (share of the word's evidence) for a replacement.
MIN_MUNIS = 3
MIN_CONFIDENCE = 0.75
# A word with no replacement is a filler at these shares of a register's rows and municipalities.
MIN_FILLER_ROW_SHARE = 0.002
MIN_FILLER_MUNI_SHARE = 0.2
# The census has typos too, so a word counts as non-standard if its relative frequency in the
# register is at least this many times that in the census.
MIN_RATIO_TO_CENSUS = 10

_NAME_KEYS = ["field", "code_muni", "name"]
_RULE_KEYS = ["register", "field", "word"]


def count_names(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``rua`` and ``bairro`` values by ``group_cols``, field, municipality and name."""
    names = df.unpivot([*group_cols, "code_muni"], ["rua", "bairro"], "field", "name")
    name_counts = names.groupBy(*group_cols, *_NAME_KEYS).agg(
        count("*").alias("n_rows")
    )
    return materialize(name_counts).dropna(subset=_NAME_KEYS)


def learn_rules(input_names: DataFrame, census_names: DataFrame) -> DataFrame:
    """Learn rules mapping a ``word`` to its replacement (``meaning``) per register and field.

    Both inputs come from ``count_names``; ``input_names`` also has ``register``. A rule's ``kind``
    is 'abbreviation', 'misspelling', 'stray_code' or 'filler'; a filler's replacement is null.
    ``confidence`` is the share of the evidence that supports the replacement.
    """
    frequency_aggs = F.sum("n_rows").alias("n_rows"), count_distinct("code_muni").alias(
        "n_munis"
    )
    census_words = _explode_words(census_names)
    input_words = _explode_words(
        materialize(input_names.join(census_names, _NAME_KEYS, "left_anti"))
    )
    census_counts = census_words.groupBy("field", "word").agg(
        F.sum("n_rows").alias("census_rows")
    )
    register_totals = input_names.groupBy("register", "field").agg(
        struct(*frequency_aggs).alias("total")
    )
    census_totals = census_names.groupBy("field").agg(
        F.sum("n_rows").alias("census_size")
    )
    word_stats = lookup_join(
        input_words.groupBy(*_RULE_KEYS).agg(*frequency_aggs),
        census_counts,
        ["field", "word"],
    )
    # Safe to broadcast: both totals have at most one row per register and field.
    word_stats = lookup_join(
        word_stats, broadcast(register_totals), ["register", "field"]
    )
    word_stats = lookup_join(word_stats, broadcast(census_totals), ["field"])
    census_share = zeroifnull(col("census_rows") / col("census_size"))
    is_nonstandard = (
        col("n_rows") / col("total.n_rows") >= MIN_RATIO_TO_CENSUS * census_share
    )
    candidates = word_stats.filter(is_nonstandard & (col("n_munis") >= MIN_MUNIS))

    word = col("word")
    replacement = col("meaning")
    is_common = col("n_rows") >= MIN_FILLER_ROW_SHARE * col("total.n_rows")
    is_widespread = col("n_munis") >= MIN_FILLER_MUNI_SHARE * col("total.n_munis")
    rule_kind = (
        when(_is_abbreviation(word, replacement), "abbreviation")
        .when(
            (levenshtein(word, replacement) <= 2) & ~word.rlike("[0-9]"), "misspelling"
        )
        .when(replacement.isNotNull(), "stray_code")
        .when(is_common & is_widespread, "filler")
    )
    return (
        candidates.join(
            _find_consistent_replacements(input_words, census_words, census_names),
            _RULE_KEYS,
            "left",
        )
        .select(
            *_RULE_KEYS,
            "meaning",
            rule_kind.alias("kind"),
            "n_rows",
            "n_munis",
            "confidence"
        )
        .filter(col("kind").isNotNull())
    )


def apply_rules(df: DataFrame, field: str, rules: DataFrame) -> DataFrame:
    """Correct the standardized column ``field`` using the rules for each row's ``register``.

    The input is scanned twice and keeps its partitioning unless the corrections are too large
    to broadcast.
    """
    join_keys = ["register", field]
    words = df.select(*join_keys, explode(split(field, " ")).alias("word"))
    field_rules = rules.filter((col("field") == field) & col("kind").isNotNull())
    field_rules = broadcast_if_small(field_rules.select("register", "word", "meaning"))
    replacement_map = map_from_entries(collect_set(struct("word", "meaning"))).alias(
        "changes"
    )

    def replace_word(word: Column) -> Column:
        has_rule = array_contains(map_keys("changes"), word)
        return when(has_rule, col("changes")[word]).otherwise(word)

    corrections = materialize(
        lookup_join(words, field_rules, ["register", "word"], "inner")
        .groupBy(*join_keys)
        .agg(replacement_map)
        .select(
            *join_keys,
            array_join(transform(split(field, " "), replace_word), " ").alias("_new")
        )
    )
    joined = lookup_join(df, broadcast_if_small(corrections), join_keys)
    return joined.withColumn(field, empty_to_null(coalesce("_new", field))).drop("_new")


def _explode_words(names: DataFrame) -> DataFrame:
    """Return one row per ``word`` with its position, next word and a hash of the other words."""
    words, position = col("words"), col("at")
    context = concat_ws(
        " ", F.slice(words, 1, position), F.slice(words, position + 2, size(words))
    )
    return (
        names.withColumn("words", split("name", " "))
        .select("*", posexplode(words).alias("at", "word"))
        .withColumn("next_word", get(words, position + 1))
        .withColumn("rest", when(size(words) > 1, xxhash64(context)))
        .drop("name", "words")
    )


def _find_consistent_replacements(
    input_words: DataFrame, census_words: DataFrame, census_names: DataFrame
) -> DataFrame:
    """Find words with one dominant replacement, counting support by municipality.

    If a name matches the census without the word, as in 'R. RUA NOVA', the word may duplicate the
    next one. The word after a filler varies, so fillers get no replacement this way.
    """
    context_keys = ["field", "code_muni", "rest"]
    unique_candidates = (
        census_words.filter(col("rest").isNotNull())
        .groupBy(*context_keys, "at")
        .agg(F.min("word").alias("fill"), count("*").alias("n"))
        .filter(col("n") == 1)
    )
    full_names = census_names.select(
        "field", "code_muni", xxhash64("name").alias("rest"), "name"
    )
    candidate_entry = when(col("fill").isNotNull(), struct("at", "fill"))
    context_lookup = (
        union_all([unique_candidates, full_names])
        .groupBy(*context_keys)
        .agg(
            map_from_entries(collect_list(candidate_entry)).alias("fills"),
            bool_or(col("name").isNotNull()).alias("is_whole"),
        )
    )
    replacement = expr(
        "coalesce(try_element_at(fills, at), if(is_whole, next_word, null))"
    )
    return (
        lookup_join(
            input_words.filter(col("rest").isNotNull()),
            context_lookup,
            context_keys,
            "inner",
        )
        .filter(replacement.isNotNull())
        .groupBy(*_RULE_KEYS, replacement.alias("meaning"))
        .agg(count_distinct("code_muni").alias("n"))
        .groupBy(*_RULE_KEYS)
        .agg(
            max_by("meaning", "n").alias("meaning"),
            F.max("n").alias("support"),
            (F.max("n") / F.sum("n")).alias("confidence"),
        )
        .filter((col("support") >= MIN_MUNIS) & (col("confidence") >= MIN_CONFIDENCE))
    )


def _is_abbreviation(word: Column, full_form: Column) -> Column:
    """Check if ``word`` is ``full_form`` minus two or more letters, ignoring a trailing period."""
    letters = regexp_replace(word, r"\.\z", "")
    n_omitted = length(full_form) - length(letters)
    return (n_omitted >= 2) & (levenshtein(letters, full_form) == n_omitted)
