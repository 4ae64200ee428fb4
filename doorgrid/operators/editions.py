"""Incremental updates of geocoded addresses across editions of the census address list."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from doorgrid.functions.geo import distance_m
from doorgrid.operators.gazetteer import (
    MATCH_FIELDS,
    TIERS,
    build_gazetteer,
    select_tier_rows,
)
from doorgrid.operators.geocode import LOCATION, Geocoder, match_fields
from doorgrid.operators.joins import broadcast_if_small
from doorgrid.operators.places import Places
from doorgrid.registers import ADDRESS
from doorgrid.storage.files import row_checksum_agg
from doorgrid.storage.scratch import materialize, scratch_scope
from doorgrid.storage.upserts import UpsertTable
from doorgrid.storage.versioned import VersionedTable


class LocatedAddresses:
    """A persisted table of geocoded addresses, along with the gazetteer for each edition.

    Both are versioned by edition, and each gazetteer is tagged with a checksum of its census rows.
    If a run fails between the two writes, the next run resumes from the address table's edition.
    """

    def __init__(
        self, addresses: VersionedTable, gazetteers: VersionedTable, places: Places
    ):
        self._versions = addresses
        self._table = UpsertTable(addresses, ADDRESS)
        self._gazetteers = gazetteers
        self._places = places

    def update(
        self, census: DataFrame, load_initial_addresses: Callable[[], DataFrame]
    ) -> None:
        """Geocode against the usable addresses in ``census`` and upsert only changed matches.

        A new table is seeded from ``load_initial_addresses``, which must return deduplicated,
        standardized addresses. Any additional columns are preserved.
        """
        with scratch_scope():
            census = materialize(census)
            checksum = census.agg(row_checksum_agg(*census.columns)).first()[0]
            if self._gazetteers.built_from != checksum:
                gazetteer = build_gazetteer(census)
                self._gazetteers.replace(
                    gazetteer, partition_by=["tier"], built_from=checksum
                )
            if self._versions.next_version < self._gazetteers.next_version:
                geocoder = Geocoder.from_table(self._gazetteers, self._places)
                if self._table.exists:
                    self._store(self._rematched(geocoder))
                else:
                    self._store(self._first_matched(load_initial_addresses(), geocoder))

    def read(self) -> DataFrame:
        """Return each address with its location and how it changed in the table's latest edition."""
        stored = self._table.read()
        current = struct(*LOCATION)
        is_latest_edition = col("edition") == self._versions.next_version - 1
        previous = when(is_latest_edition, col("before")).otherwise(current)
        return stored.select(
            *stored.drop("fields", "tier", "edition", "before", *LOCATION).columns,
            previous["nivel"].alias("old_nivel"),
            *LOCATION,
            (previous != current).alias("changed"),
            distance_m(previous["lon"], previous["lat"], "lon", "lat").alias("shift_m"),
        )

    def _first_matched(self, addresses: DataFrame, geocoder: Geocoder) -> DataFrame:
        row = struct(*addresses.columns).alias("row")
        fields = match_fields(addresses, self._places, keep=[row], is_standard=True)
        return geocoder.match(fields).withColumn("before", struct(*LOCATION))

    def _rematched(self, geocoder: Geocoder) -> DataFrame:
        old_gazetteer = self._gazetteers.read(before=self._versions.next_version)
        stored = self._table.read()
        row = struct(
            *stored.drop("fields", "tier", "edition", "before", *LOCATION).columns
        )
        fields = stored.select(
            row.alias("row"),
            "fields.*",
            col("tier").alias("old_tier"),
            struct(*LOCATION).alias("before"),
        )
        changes = find_changed_entries(old_gazetteer, geocoder.gazetteer)
        matched = geocoder.match_few(affected(fields, "old_tier", changes))
        same_tier = col("tier").eqNullSafe(col("old_tier"))
        return matched.filter(~same_tier | (struct(*LOCATION) != col("before")))

    def _store(self, matched: DataFrame) -> None:
        edition = self._gazetteers.next_version - 1
        fields = struct(*MATCH_FIELDS).alias("fields")
        updates = matched.select("row.*", fields, "tier", *LOCATION, "before")
        self._table.upsert(updates.withColumn("edition", lit(edition)), edition)


def find_changed_entries(
    old_gazetteer: DataFrame, new_gazetteer: DataFrame
) -> DataFrame:
    """Return the tier and key of entries that were added, removed or given new coordinates."""
    columns = ("tier", *MATCH_FIELDS, "lon", "lat")
    counts = (
        old_gazetteer.select(*columns)
        .union(new_gazetteer.select(*columns))
        .groupBy(*columns)
        .count()
    )
    return materialize(
        counts.filter("count = 1").select("tier", *MATCH_FIELDS).distinct()
    )


def affected(fields: DataFrame, matched_tier: str, changes: DataFrame) -> DataFrame:
    """Return rows with a changed key in their matched tier or any higher-priority tier.

    This takes a single scan with no shuffle if ``changes`` is small enough to broadcast.
    """
    flagged = fields.withColumn("_affected", lit(False))
    for tier_idx, tier in enumerate(TIERS):
        changed_keys = broadcast_if_small(
            select_tier_rows(changes, tier_idx, lit(True).alias("_changed"))
        )
        was_tier_tried = coalesce(col(matched_tier) >= tier_idx, lit(True))
        is_affected = col("_affected") | was_tier_tried & col("_changed").isNotNull()
        flagged = flagged.join(changed_keys, list(tier.keys), "left").withColumn(
            "_affected", is_affected
        )
        flagged = flagged.drop("_changed")
    return flagged.filter("_affected").select(*fields.columns)
