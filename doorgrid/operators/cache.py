"""Named geocode caches that avoid geocoding the same address twice.

Addresses are matched exactly as submitted, using null-safe equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, current_timestamp, desc, lit

from doorgrid.functions.geo import is_valid_point
from doorgrid.operators.geocode import LOCATION, Geocoder
from doorgrid.operators.joins import lookup_join
from doorgrid.operators.ordering import top_per_group
from doorgrid.registers import ADDRESS, AddressColumns
from doorgrid.storage.versioned import VersionedTable

CACHE_KEY = ("cache_name", *ADDRESS)
_STORED_COLUMNS = (*CACHE_KEY, *LOCATION, "action", "cached_at")


def get_latest_entries(history: DataFrame) -> DataFrame:
    """Return the latest entry per cache name and address from an append-only log."""
    newest_first = [desc("cached_at"), desc("entry_id")]
    return top_per_group(history, CACHE_KEY, newest_first, 1).drop("place")


def build_entries_from_history(
    history: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the contents of a ``GeocodeCache`` table from an append-only log.

    Entries that an ``existing`` table inserted or retried are preserved for keys not in the log.
    """
    migrated = (
        get_latest_entries(history)
        .withColumn("action", lit("kept"))
        .select(*_STORED_COLUMNS)
    )
    if existing is None:
        return migrated
    upserted = existing.filter(col("action") != "kept")
    return migrated.unionByName(
        lookup_join(upserted, history.select(*CACHE_KEY), CACHE_KEY, "left_anti")
    )


def build_cache_requests(
    cache_name: str | Column, df: DataFrame, address_cols: AddressColumns = ADDRESS
) -> DataFrame:
    """Return the cache key of each row."""
    return df.select(lit(cache_name).alias("cache_name"), *address_cols.renamed())


def find_cache_misses(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct requests that have no cache entry, with their row counts."""
    request_counts = requests.groupBy(*CACHE_KEY).agg(count("*").alias("n_rows"))
    return lookup_join(
        request_counts, entries.select(*CACHE_KEY), CACHE_KEY, "left_anti"
    )


class GeocodeCache:
    """A persistent table with one result per cache name and address, including failed lookups.

    Each entry's ``action`` records its origin: 'kept' (carried over), 'retried' or 'inserted'.
    """

    def __init__(self, table: VersionedTable, geocoder: Geocoder):
        self._table = table
        self._geocoder = geocoder

    def entries(self) -> DataFrame:
        return self._table.read()

    def geocode(
        self,
        df: DataFrame,
        cache_name: str | Column,
        address_cols: AddressColumns = ADDRESS,
    ) -> DataFrame:
        """Add ``nivel``, ``lon``, ``lat`` and ``from_cache`` columns to ``df``.

        ``cache_name`` is the cache to use, or a column that names one per row. Cache misses are
        deduplicated, geocoded and stored first.
        """
        cached = self.entries()
        if isinstance(cache_name, str):
            cached = cached.filter(col("cache_name") == cache_name)
        misses = find_cache_misses(
            build_cache_requests(cache_name, df, address_cols), cached
        )
        inserted = self._table.append(
            self._answer(misses.withColumn("action", lit("inserted")))
        )
        results = cached.withColumn("from_cache", lit(True)).unionByName(
            inserted.withColumn("from_cache", lit(False))
        )
        join_keys = {"_cache_name": lit(cache_name), **address_cols.values(prefix="_")}
        result_cols = (*LOCATION, "from_cache")
        lookup = results.select(*CACHE_KEY, *result_cols).toDF(*join_keys, *result_cols)
        return lookup_join(df.withColumns(join_keys), lookup, list(join_keys)).drop(
            *join_keys
        )

    def upsert(self, requests: DataFrame) -> DataFrame:
        """Retry entries without a valid point, insert missing requests, and store the result.

        Readers see the previous version of the cache until the new one is complete.
        """
        entries = self.entries()
        valid = entries.filter(is_valid_point()).withColumn("action", lit("kept"))
        failed = entries.filter(~is_valid_point()).select(*CACHE_KEY)
        misses = find_cache_misses(requests, entries).select(*CACHE_KEY)
        pending = failed.withColumn("action", lit("retried")).unionByName(
            misses.withColumn("action", lit("inserted"))
        )
        merged = valid.unionByName(self._answer(pending))
        return self._table.replace(merged, built_from=self._table.built_from)

    def _answer(self, pending: DataFrame) -> DataFrame:
        geocoded = self._geocoder.geocode_few(pending)
        return geocoded.withColumn("cached_at", current_timestamp()).select(
            *_STORED_COLUMNS
        )
