"""Geocode addresses with tiered gazetteer joins, falling back from house number to municipality."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, when

from doorgrid.functions.reuse import evaluate_once
from doorgrid.functions.street import clean_line, number_of, split_line, street_of
from doorgrid.functions.text import (
    to_column,
    null_text,
    standardize_cep,
    standardize_text,
)
from doorgrid.operators.gazetteer import (
    AREA_TIERS,
    LOOKUP_TIERS,
    MATCH_FIELDS,
    TIERS,
    nivel_of,
    select_tier_rows,
)
from doorgrid.operators.joins import fits_broadcast, lookup_join, union_all
from doorgrid.operators.places import Places
from doorgrid.operators.street_pages import StreetPages
from doorgrid.registers import ADDRESS, AddressColumns
from doorgrid.storage.files import Folder
from doorgrid.storage.partitioned import estimate_size_bytes
from doorgrid.storage.scratch import materialize
from doorgrid.storage.versioned import VersionedTable

LOCATION = ("nivel", "lon", "lat")

# Approximate cost, in shuffles, of deduplicating addresses and joining the results back.
_SHUFFLES_TO_DEDUPLICATE = 2
# A sort-merge join sorts faster when the highest-cardinality key comes first.
_FIELDS_BY_CARDINALITY_DESC = ("numero", "rua", "cep", "bairro", "code_muni")
_MATCH_CANDIDATE_SQL = (
    "coalesce(try_element_at(offer.by_bairro, bairro), offer.anywhere)"
)


class Matcher(Protocol):
    """Interface for adding the result columns listed in ``answer`` to a DataFrame of match fields."""

    places: Places
    answer: tuple[str, ...]

    def match(
        self, fields_df: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame: ...


def apply_matcher(
    df: DataFrame,
    matcher: Matcher,
    address: AddressColumns = ADDRESS,
    is_standard: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus the matcher's result columns.

    Input columns may share names with the match fields.
    """
    keep = df.columns if keep is None else keep
    aliases = {f"_row{i}": name for i, name in enumerate(keep)}
    passthrough_cols = [col(name).alias(alias) for alias, name in aliases.items()]
    fields_df = match_fields(df, matcher.places, address, passthrough_cols, is_standard)
    matched_df = matcher.match(fields_df, list(aliases))
    return matched_df.select(*aliases, *matcher.answer).toDF(*keep, *matcher.answer)


def match_fields(
    df: DataFrame,
    places: Places,
    address: AddressColumns = ADDRESS,
    keep: Sequence[Column | str] = (),
    is_standard: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns plus ``code_muni``, ``rua``, ``numero``, ``bairro`` and ``cep``.

    Case, accents and whitespace are normalized. Set ``is_standard`` to skip redundant work when
    all fields except the street line are already standardized.
    """
    line, bairro, cep, muni, state = (source or null_text() for source in address)
    if not is_standard:
        bairro = standardize_text(bairro)
        cep = standardize_cep(cep)
    return (
        places.with_place(df, state, muni, is_standard)
        .withColumn("_parts", evaluate_once(split_line(clean_line(line))))
        .select(
            *keep,
            col("muni.code").alias("code_muni"),
            street_of("_parts").alias("rua"),
            number_of("_parts").alias("numero"),
            to_column(bairro).alias("bairro"),
            to_column(cep).alias("cep"),
        )
    )


def with_first_match(
    df: DataFrame, tiers: Mapping[int, DataFrame], candidate: Column
) -> DataFrame:
    """Join each tier in order and add the first non-null ``candidate`` as ``match``.

    Each tier table has one row per join key and an ``offer`` column. Only the current match is
    carried from one join to the next.
    """
    match = candidate
    coalesced_match = coalesce("match", candidate)
    for tier, tier_df in tiers.items():
        join_keys = sorted(TIERS[tier].keys, key=_FIELDS_BY_CARDINALITY_DESC.index)
        joined_df = df.join(tier_df, join_keys, "left")
        df = joined_df.withColumn("match", match).drop("offer")
        match = coalesced_match
    return df.withColumn("match", evaluate_once(col("match")))


def split_by_match(df: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Materialize ``keep`` and ``match``, and return the matched and unmatched rows.

    Only unmatched rows retain all their match fields.
    """
    is_unmatched = col("match").isNull()
    extra_fields = [name for name in MATCH_FIELDS if name not in keep]
    unmatched_cols = (
        when(is_unmatched, col(name)).alias(name) for name in extra_fields
    )
    stored_df = materialize(df.select(*keep, "match", *unmatched_cols), compact=True)
    return stored_df.filter(~is_unmatched).drop(*extra_fields), stored_df.filter(
        is_unmatched
    )


def with_match_unpacked(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, the match's ``nivel`` and the flattened ``match`` struct."""
    return df.select(*keep, nivel_of("match.tier").alias("nivel"), "match.*")


class Geocoder:
    """Matches addresses against a stored gazetteer partitioned by ``tier``.

    Every tier has one row per key, so joins never fan out. A tier is broadcast if its stored size
    is small enough. Sizes come from ``tier_bytes`` and default to that of the whole gazetteer.
    ``stored_pages``, if given, loads the gazetteer's persisted ``StreetPages``.
    """

    answer = (*LOCATION, "matched_address")

    def __init__(
        self,
        gazetteer: DataFrame,
        places: Places,
        tier_bytes: Sequence[int] = (),
        stored_pages: Callable[[], StreetPages] | None = None,
    ):
        self.gazetteer = gazetteer
        self.places = places
        self._stored_pages = stored_pages
        sizes = tier_bytes or [estimate_size_bytes(gazetteer)] * len(TIERS)
        self._shuffled = {
            tier for tier in LOOKUP_TIERS if not fits_broadcast(sizes[tier])
        }

    @classmethod
    def from_table(
        cls,
        table: VersionedTable,
        places: Places,
        stored_pages: Callable[[], StreetPages] | None = None,
    ) -> "Geocoder":
        """Create a geocoder from the current version of a gazetteer table, using per-tier sizes."""
        gazetteer = table.read()
        folder = Folder(gazetteer.sparkSession, *table.live_paths())
        tier_bytes = [folder.size_bytes(f"tier={tier}") for tier in range(len(TIERS))]
        return cls(gazetteer, places, tier_bytes, stored_pages)

    @property
    def shuffles(self) -> bool:
        """Whether any tier is too large to broadcast and needs a shuffle join."""
        return bool(self._shuffled)

    @property
    def shuffles_areas(self) -> bool:
        """Whether a postal code, neighbourhood or municipality tier is too large to broadcast."""
        return not self._shuffled.isdisjoint(AREA_TIERS)

    def street_pages(self) -> StreetPages:
        """Return addresses grouped by street, loading them if stored and building them otherwise."""
        return (
            self._stored_pages()
            if self._stored_pages
            else StreetPages.of(self.gazetteer)
        )

    def geocode(
        self,
        df: DataFrame,
        address: AddressColumns = ADDRESS,
        is_standard: bool = False,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``nivel``, ``lon``, ``lat`` and the census id ``matched_address``, null if unmatched.

        With a large gazetteer the input is shuffled once, to join either the stored street pages or
        the results for its distinct addresses. The ``keep`` columns (all by default) are retained.
        """
        keep = df.columns if keep is None else keep
        skip_deduplication = (
            len(self._shuffled) <= _SHUFFLES_TO_DEDUPLICATE or self._uses_pages
        )
        if skip_deduplication or df.isStreaming:
            return apply_matcher(df, self, address, is_standard, keep)
        key_cols = address.values(prefix="_")
        keyed_df = df.withColumns(key_cols)
        distinct_df = keyed_df.select(*key_cols).distinct()
        geocoded_df = self.geocode_each(
            distinct_df, AddressColumns(*key_cols), is_standard
        )
        return lookup_join(keyed_df, geocoded_df, list(key_cols)).select(
            *keep, *self.answer
        )

    def geocode_few(
        self,
        df: DataFrame,
        address: AddressColumns = ADDRESS,
        is_standard: bool = False,
    ) -> DataFrame:
        """Like ``geocode``, optimized for typically small inputs such as a batch of updates.

        If the input fits in a broadcast, a large gazetteer is filtered to the candidate entries
        in one scan, and the rest of it is never shuffled.
        """
        if self.shuffles:
            df = materialize(df)
            if fits_broadcast(estimate_size_bytes(df)):
                fields_df = materialize(
                    match_fields(df, self.places, address, (), is_standard)
                )
                return self._narrowed_to(fields_df).geocode(df, address, is_standard)
        return self.geocode(df, address, is_standard)

    def geocode_each(
        self,
        df: DataFrame,
        address: AddressColumns = ADDRESS,
        is_standard: bool = False,
    ) -> DataFrame:
        """Like ``geocode``, for input that is already deduplicated by address."""
        return apply_matcher(df, self, address, is_standard)

    def match(
        self, fields_df: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add each row's first matching ``tier``, with its ``nivel`` and coordinates.

        The ``keep`` columns (all by default) are retained.
        """
        keep = fields_df.columns if keep is None else keep
        if fields_df.isStreaming or not self._uses_pages:
            return with_match_unpacked(
                with_first_match(fields_df, self._tiers, expr(_MATCH_CANDIDATE_SQL)),
                keep,
            )
        street_results_df = self.street_pages().match(fields_df)
        if not self.shuffles_areas:
            return with_match_unpacked(self.match_areas(street_results_df), keep)
        matched_df, unmatched_df = split_by_match(street_results_df, keep)
        return with_match_unpacked(
            union_all([matched_df, self.match_areas(unmatched_df)]), keep
        )

    def match_areas(self, fields_df: DataFrame) -> DataFrame:
        """Fill a null ``match`` by falling back to postal code, neighbourhood or municipality."""
        area_tiers = {tier: self._tiers[tier] for tier in AREA_TIERS}
        return with_first_match(
            fields_df, area_tiers, coalesce("match", expr(_MATCH_CANDIDATE_SQL))
        )

    def match_few(self, fields_df: DataFrame) -> DataFrame:
        """Like ``match``, but avoid shuffling a large gazetteer if the input fits in a broadcast."""
        fields_df = materialize(fields_df)
        can_prefilter = self.shuffles and fits_broadcast(estimate_size_bytes(fields_df))
        return (self._narrowed_to(fields_df) if can_prefilter else self).match(
            fields_df
        )

    def _narrowed_to(self, fields_df: DataFrame) -> "Geocoder":
        keys_df = broadcast(fields_df)
        candidates_df = union_all(
            self.gazetteer.filter(f"tier = {tier}").join(
                keys_df, list(TIERS[tier].keys), "left_semi"
            )
            for tier in LOOKUP_TIERS
        )
        return Geocoder(materialize(candidates_df, partition_by=["tier"]), self.places)

    @property
    def _uses_pages(self) -> bool:
        return self._stored_pages is not None and self.shuffles

    @cached_property
    def _tiers(self) -> dict[int, DataFrame]:
        entry_sql = "struct(tier, code_address as matched_address, lon, lat)"
        candidate_col = expr(f"struct({entry_sql} as anywhere, by_bairro) as offer")
        tier_dfs = {
            tier: select_tier_rows(self.gazetteer, tier, candidate_col)
            for tier in LOOKUP_TIERS
        }
        return {
            tier: tier_df if tier in self._shuffled else broadcast(tier_df)
            for tier, tier_df in tier_dfs.items()
        }
