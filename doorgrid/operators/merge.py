"""Incrementally maintain the geocoded person table from a feed of address updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from doorgrid.functions.hexgrid import cell_columns
from doorgrid.operators.geocode import LOCATION, Geocoder
from doorgrid.operators.ordering import top_per_group
from doorgrid.operators.places import Places
from doorgrid.operators.treat import treat_persons
from doorgrid.registers import ADDRESS
from doorgrid.storage.upserts import UpsertTable

# A person's updates are applied in this order, regardless of arrival order.
UPDATE_ORDER = ("changed_at", "update_id")

_UPDATE_COLUMNS = ("cpf", "update_id", "changed_at", "is_removal")


def treat_updates(updates_df: DataFrame, places: Places) -> DataFrame:
    """Return each update's key, metadata and cleaned address. The address is null for removals."""
    address_cols = {field: when(~col("is_removal"), col(field)) for field in ADDRESS}
    return treat_persons(updates_df, places, _UPDATE_COLUMNS).withColumns(address_cols)


def select_newer_updates(
    updates_df: DataFrame, table: UpsertTable, version: int | None
) -> DataFrame:
    """Return each person's latest update, unless their row before ``version`` is at least as new."""
    latest_df = top_per_group(updates_df, ["cpf"], [*map(desc, UPDATE_ORDER)], 1)
    if not table.existed_before(version):
        return latest_df
    applied_df = table.read(version, updates_df.select("cpf")).filter(
        col("update_id").isNotNull()
    )
    applied_order_df = applied_df.select("cpf", struct(*UPDATE_ORDER).alias("_applied"))
    is_newer = col("_applied").isNull() | (struct(*UPDATE_ORDER) > col("_applied"))
    return latest_df.join(applied_order_df, "cpf", "left").filter(is_newer)


class PersonLocations:
    """Table with one row per person, holding coordinates, grid cells and the last applied update.

    Removed persons are kept as tombstones, so a late-arriving older update can't restore them.
    """

    def __init__(self, table: UpsertTable, geocoder: Geocoder):
        self._table = table
        self._geocoder = geocoder

    def start_from(self, persons_df: DataFrame) -> None:
        """Load the register as version 0, deduplicating to each person's last row in the file."""
        update_defaults = {
            "update_id": lit(None).cast("long"),
            "changed_at": lit(None).cast("timestamp"),
            "is_removal": lit(False),
        }
        latest_df = top_per_group(persons_df, ["cpf"], [desc("file_offset")], 1)
        cleaned_df = treat_updates(
            latest_df.withColumns(update_defaults), self._geocoder.places
        )
        self._store(self._geocoder.geocode(cleaned_df, is_standard=True), version=0)

    def merge(self, updates_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert each person's latest update if it is newer than their row, and return the new rows.

        Only the upserted rows are geocoded and written.
        """
        cleaned_df = treat_updates(
            select_newer_updates(updates_df, self._table, version),
            self._geocoder.places,
        )
        return self._store(
            self._geocoder.geocode_few(cleaned_df, is_standard=True), version
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read non-deleted persons, optionally just ``before`` a version or only ``among`` given keys."""
        active_df = self._table.read(before, among).filter(~col("is_removal"))
        return active_df.drop("changed_at", "is_removal")

    def _store(self, geocoded_df: DataFrame, version: int | None) -> DataFrame:
        locations_df = geocoded_df.select(*_UPDATE_COLUMNS, *LOCATION)
        return self._table.upsert(locations_df.withColumns(cell_columns()), version)
