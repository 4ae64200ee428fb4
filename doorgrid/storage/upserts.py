"""A table with one row per key, where upsert cost depends only on the size of the change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from doorgrid.operators.joins import lookup_join, prepare_for_join
from doorgrid.operators.ordering import top_per_group
from doorgrid.storage.versioned import VersionedTable, Commit

MAX_PENDING_WRITES = 16


class UpsertTable:
    """A merge-on-read table: changed rows are appended and supersede older rows with the same key.

    After ``max_pending`` writes, the next write compacts them all into a new base.
    """

    def __init__(
        self,
        table: VersionedTable,
        key: Sequence[str],
        max_pending: int = MAX_PENDING_WRITES,
    ):
        self._table = table
        self._key = key
        self._max_pending = max_pending

    @property
    def exists(self) -> bool:
        return self._table.exists

    def existed_before(self, version: int | None) -> bool:
        return bool(self._table.live_writes(version))

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally as of just before version ``before``.

        ``among`` filters the result with a semi join on its columns, which must be immutable for
        a given key. If it is small, stored rows are filtered during the scan and only the
        matching rows are shuffled.
        """
        return self._latest(before, among).drop("_version")

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored."""
        version = self._table.next_version if version is None else version
        changes = df.withColumn("_version", lit(version).cast("long"))
        if len(self._table.live_writes(version)) <= self._max_pending:
            stored = self._table.append(changes, version)
        else:
            stored = self._table.replace(
                self._overlay(self._latest(version), changes), version
            )
        return stored.filter(col("_version") == version).drop("_version")

    def _latest(self, before: int | None, among: DataFrame | None = None) -> DataFrame:
        """Merge base and changes, read separately so Spark can tell when the changes are small."""
        commits = self._table.live_writes(before)
        keys_df = None if among is None else prepare_for_join(among.distinct())

        def read_commits(selected_commits: Sequence[Commit]) -> DataFrame:
            df = self._table.read_writes(selected_commits)
            return (
                df
                if keys_df is None
                else lookup_join(df, keys_df, keys_df.columns, "left_semi")
            )

        base = read_commits(commits[:1])
        if len(commits) == 1:
            return base
        changes = read_commits(commits[1:])
        latest = top_per_group(changes, self._key, [desc("_version")], 1)
        return self._overlay(base, latest.drop("place"))

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = lookup_join(
            base, changes.select(*self._key), self._key, "left_anti"
        )
        return unchanged.unionByName(changes)
