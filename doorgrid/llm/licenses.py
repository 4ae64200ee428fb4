"""Licence detection by hashing canonicalized text, using only DataFrame functions.

Canonicalization lowercases the text, removes punctuation, formatting, copyright lines and copyright
holder names, and normalizes spelling variants. Each whole document, passage, paragraph and line is
hashed in that form and joined to a *catalog*: a lookup table with the ``license`` and ``digest`` of
known licences and notices. Matching is exact, so a single changed word prevents a match.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from doorgrid.functions.reuse import evaluate_once
from doorgrid.functions.text import ColumnOrName
from doorgrid.llm.license_texts import KNOWN_DIGESTS, KNOWN_TEXTS
from doorgrid.operators.joins import broadcast_if_small, lookup_join
from doorgrid.storage.scratch import materialize

# Spelling variants, replaced as substrings: 'ence' covers licence and offence, 'll' covers fulfill
# and cancelled. Hyphens and spaces within words need no entries because they are always removed.
SPELLING_REPLACEMENTS = (
    ("&", "and"),
    ("artefact", "artifact"),
    ("centre", "center"),
    ("ence", "ense"),
    ("gement", "gment"),
    ("https", "http"),
    ("ll", "l"),
    ("ogue", "og"),
    ("our", "or"),
    ("owner", "holder"),
    ("practise", "practice"),
    ("programme", "program"),
    ("whilst", "while"),
    ("z", "s"),
)

# Phrases before and after the copyright holder's name in licences with a liability disclaimer.
HOLDER_DELIMITERS = (
    ("neither the name", "may be used to endorse"),
    ("software is provided by", "as is and"),
    ("as is and", "disclaims all warranties"),
    ("in no event shall", "be liable"),
)
MAX_HOLDER_CHARS = 120

# Opening and closing phrases of multi-paragraph licences. Text is split into passages at lines that
# start or end with these, which separates such a licence from the surrounding code or prose.
START_PHRASES = (
    "permission is hereby granted free of charge",
    "permission to use copy modify",
    "redistribution and use in source",
    "apache license version 2 0 january 2004",
    "gnu general public license version",
    "gnu lesser general public license version",
    "gnu library general public license version",
)
END_PHRASES = (
    "other dealings in the software",
    "performance of this software",
    "possibility of such damage",
    "end of terms and conditions",
)

SCOPES = ("document", "passage", "paragraph", "line")

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_MARKER_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})"
)
_COPYRIGHT_LINE_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}{_COPYRIGHT_MARKER_PATTERN}[^\n]*+(?:\n{_LINE_PREFIX_PATTERN}all rights reserved[^\n]*+)?"
_BULLET_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}\(?(?:\d{{1,2}}|[a-z])[.)][ \t]"


def canonicalize_lines(text: ColumnOrName) -> Column:
    """Canonicalize text while preserving line breaks, treating null as an empty string."""
    lowered = lower(concat(lit("\n"), coalesce(text, lit(""))))
    normalized = _replace_all(lowered, [("\r\n", "\n"), ("\r", "\n")])
    stripped = regexp_replace(
        normalized, f"{_COPYRIGHT_LINE_PATTERN}|{_BULLET_PATTERN}", "\n"
    )
    return regexp_replace(
        _replace_all(stripped, [*SPELLING_REPLACEMENTS, (" ", "")]),
        r"[^\p{L}\p{N}\n]+",
        "",
    )


def build_catalog(texts: DataFrame) -> DataFrame:
    """Build a catalog from ``license`` and ``text`` columns, dropping rows missing either."""
    return (
        texts.select(
            "license", _remove_line_breaks(canonicalize_lines("text")).alias("unit")
        )
        .filter(isnotnull("license") & (col("unit") != ""))
        .select("license", _digest(col("unit")))
    )


def read_catalog(spark: SparkSession, license_dir: str) -> DataFrame:
    """Build a catalog from a directory with one file per licence, e.g. ``MIT`` or ``MIT.txt``."""
    name = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    files = spark.read.text(license_dir, wholetext=True)
    return build_catalog(files.select(name, col("value").alias("text")))


def build_default_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog of common licences, file headers and one-line notices."""
    short_text_catalog = build_catalog(
        _pairs_to_df(spark, KNOWN_TEXTS).toDF("license", "text")
    )
    return short_text_catalog.union(_pairs_to_df(spark, KNOWN_DIGESTS))


def find_license_matches(
    docs: DataFrame, catalog: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per match with ``doc_id``, ``license``, ``scope`` and ``digest``.

    The ``catalog`` may be of any size. The scope is one of ``SCOPES``, and a match is reported as a
    passage only if no other scope applies. Texts that are null or contain no letters or digits
    never match. If several licences have the same text, all of them match.
    """
    distinct_catalog = materialize(
        catalog.select("license", "digest").dropna().distinct()
    )
    segments = (
        docs.select(
            col(id_col).alias("doc_id"),
            evaluate_once(canonicalize_lines(text_col)).alias("lines"),
        )
        .select("doc_id", inline(_split_by_scope(btrim("lines", lit("\n")))))
        .select("doc_id", "scope", explode("units").alias("unit"))
        .withColumn("unit", _remove_line_breaks(col("unit")))
        .select("doc_id", "scope", _digest(col("unit")))
    )
    matched = lookup_join(
        segments, broadcast_if_small(distinct_catalog), ["digest"], "inner"
    )
    return matched.select("doc_id", "license", "scope", "digest")


def scan_licenses(
    docs: DataFrame, catalog: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, the primary ``license``, its ``scope`` and ``digest`` for each row.

    The primary licence is the match with the widest scope, breaking ties by name, or null if there
    is no match. A ``licenses`` column lists all matched names, sorted. Rows with the same id,
    including null, share their matches. Other columns are dropped. Only ids and matches are
    shuffled.
    """
    scope_rank = array_position(lit(list(SCOPES)), col("scope"))
    matches_by_doc = (
        find_license_matches(docs, catalog, id_col, text_col)
        .groupBy("doc_id")
        .agg(
            F.min(struct(scope_rank, "license", "scope", "digest")).alias("main"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    return lookup_join(
        docs.select(col(id_col).alias("doc_id")), matches_by_doc, ["doc_id"]
    ).select(
        "doc_id",
        *("main.license", "main.scope", "main.digest"),
        coalesce("licenses", array()).alias("licenses"),
    )


def _split_by_scope(lines: Column) -> Column:
    """Split text into segments for each scope, without repeating a segment across scopes."""
    paragraphs = split(lines, "\n\n+")
    multiline_paragraphs = F.filter(
        paragraphs, lambda paragraph: paragraph.contains("\n")
    )
    passages = array_except(_extract_passages(lines), array_append(paragraphs, lines))
    scopes = {
        "document": array(lines),
        "passage": when(lines.contains("warranties"), passages),
        "paragraph": when(lines.contains("\n\n"), paragraphs),
        "line": flatten(
            transform(multiline_paragraphs, lambda text: split(text, "\n"))
        ),
    }
    scope_fields = [
        (lit(name).alias("scope"), segments.alias("units"))
        for name, segments in scopes.items()
    ]
    return array(*(struct(*fields) for fields in scope_fields))


def _extract_passages(lines: Column) -> Column:
    """Extract multi-line passages delimited by licence start and end phrases, ignoring wrapping."""
    start_pattern, end_pattern = (
        "|".join(r"\n?".join(_canonicalize_phrase(phrase)) for phrase in phrases)
        for phrases in (START_PHRASES, END_PHRASES)
    )
    delimited = regexp_replace(
        lines, f"(?m)^(?={start_pattern})|(?:{end_pattern})$", "$0|"
    )
    return F.filter(
        split(delimited, r"(?<!\n)\n*+\|[\n|]*"), lambda passage: passage.contains("\n")
    )


def _digest(segment: Column) -> Column:
    """Return the SHA-256 of canonical single-line text, excluding copyright holder names."""
    holder_pattern = "|".join(
        f"(?<={_canonicalize_phrase(before)}).{{1,{MAX_HOLDER_CHARS}}}?(?={_canonicalize_phrase(after)})"
        for before, after in HOLDER_DELIMITERS
    )
    without_holders = when(
        segment.contains("beliable"), regexp_replace(segment, holder_pattern, "")
    )
    return sha2(without_holders.otherwise(segment), 256).alias("digest")


def _canonicalize_phrase(phrase: str) -> str:
    return reduce(
        lambda acc, pair: acc.replace(*pair), SPELLING_REPLACEMENTS, phrase
    ).replace(" ", "")


def _pairs_to_df(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    structs = array(*(struct(*map(lit, pair)) for pair in pairs))
    return spark.range(1, numPartitions=1).select(inline(structs))


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def _remove_line_breaks(lines: Column) -> Column:
    return replace(lines, lit("\n"))
