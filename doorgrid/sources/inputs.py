"""Unified access to input registers stored as Parquet tables or raw source files."""

import posixpath
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from doorgrid.registers import Register, Scope
from doorgrid.sources.catalog import Source, build_source_catalog
from doorgrid.sources.columns import read_parquet_columns
from doorgrid.sources.delivery import READERS
from doorgrid.sources.schemas import column_names
from doorgrid.sources.workbooks import read_workbooks
from doorgrid.storage.files import Folder, FileSetVersion
from doorgrid.storage.partitioned import estimate_size_bytes
from doorgrid.storage.scratch import materialize

_MIN_BYTES_PER_TASK = 128 * 1024
_MAX_BYTES_PER_TASK = 128 * 1024 * 1024


class InputTables:
    """Reader for a folder of tables named ``<table>.parquet``.

    A register without such a table falls back to its raw source files in the same folder, at the
    paths defined in ``sources.catalog``. Both layouts produce the same columns.
    """

    def __init__(self, spark: SparkSession, data_dir: str, scope: Scope = Scope()):
        self.spark = spark
        self.scope = scope
        self.folder = Folder(spark, data_dir)
        self._tables: dict[tuple, DataFrame] = {}
        self._listings: dict[Register, dict[Source, FileSetVersion]] = {}
        self._versions: dict[str, FileSetVersion | None] = {}

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read the given columns (default: the table's declared schema). Raise if any is missing."""
        cache_key = (name, *columns)
        if cache_key not in self._tables:
            required = columns or column_names(name)
            self._tables[cache_key] = read_parquet_columns(
                self.spark, self._table_path(name), required
            )
        return self._tables[cache_key]

    def register(
        self,
        register: Register,
        sources: Collection[Source] | None = None,
        spread: bool = True,
    ) -> DataFrame:
        """Read a register's raw rows from the given sources, or from all of them by default.

        Pass ``spread=False`` to skip repartitioning in jobs that do little work per row.
        """
        if self.has_table(register.table):
            df = self.table(register.table)
            return self.spread(df, register) if spread else df
        return self.delivered(register, sources).select(*column_names(register.table))

    def delivered(
        self, register: Register, sources: Collection[Source] | None = None
    ) -> DataFrame:
        """Read a register's source files, keeping any extra columns added by its reader."""
        cache_key = tuple(sources or self.sources(register))
        if not cache_key:
            raise self.not_found(register)
        if cache_key not in self._tables:
            self._tables[cache_key] = READERS[register](
                self.spark, self.folder.root, cache_key
            )
        return self._tables[cache_key]

    def facility_rows(self) -> DataFrame:
        """Read facility rows from their table, falling back to the workbooks in ``facility``."""
        if self.has_table("facility_rows"):
            return self.table("facility_rows")
        return materialize(read_workbooks(self.spark, self.folder.path("facility")))

    def whole_rows(self, register: Register) -> DataFrame:
        """Like ``register``, but without column pruning when the input is a Parquet table."""
        pruned_df = self.register(register, spread=False)
        if not self.has_table(register.table):
            return pruned_df
        full_df = self.spark.read.parquet(self._table_path(register.table))
        return self.spread(full_df, register)

    def sources(self, register: Register) -> dict[Source, FileSetVersion]:
        """Return a register's existing sources and their versions, cached on first access."""
        if register not in self._listings:
            self._listings[register] = self._list(register)
        return self._listings[register]

    def unexpected(self, register: Register) -> list[str]:
        """List the paths in a register's delivery folders that match no expected source."""
        if self.has_table(register.table):
            return []
        expected = {source.path for source in self._expected(register)}
        folders = {register.name, *map(posixpath.dirname, expected)}
        actual = {
            f"{folder}/{name}"
            for folder in folders
            for name in self.folder.names(folder)
        }
        return sorted(actual - expected - folders)

    def table_versions(self, *names: str) -> dict[str, FileSetVersion | None]:
        """Return each table's version (None if missing), cached on first access."""
        for name in set(names) - self._versions.keys():
            self._versions[name] = self.folder.version(f"{name}.parquet")
        return {name: self._versions[name] for name in names}

    def has_table(self, name: str) -> bool:
        return self.folder.exists(f"{name}.parquet")

    def not_found(self, register: Register) -> FileNotFoundError:
        return FileNotFoundError(
            f"{self.folder.root} has neither {register.table}.parquet "
            f"nor delivered files under {register.name}/"
        )

    def spread(self, df: DataFrame, register: Register, *keys: str) -> DataFrame:
        """Repartition a table that has too few row groups to use the available cores.

        Row groups are not splittable, so a single task would clean all the text in each one.
        Large tables already have enough row groups and are not shuffled.
        """
        size_bytes = estimate_size_bytes(self.table(register.table))
        n_cores = self.spark.sparkContext.defaultParallelism
        n_tasks = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
        if n_tasks < 2 or size_bytes > n_cores * _MAX_BYTES_PER_TASK:
            return df
        files = self.folder.files(f"{register.table}.parquet")
        if (
            len(files) >= n_tasks
            or sum(self.folder.row_groups(f.path) for f in files) >= n_tasks
        ):
            return df
        return df.repartition(n_tasks, *(keys or ["_metadata.row_index"]))

    def _expected(self, register: Register) -> list[Source]:
        if self.has_table(register.table):
            return [Source(f"{register.table}.parquet", register.name)]
        return [source for source in self._catalog if source.register == register.name]

    def _list(self, register: Register) -> dict[Source, FileSetVersion]:
        versions = {
            source: self.folder.version(source.path)
            for source in self._expected(register)
        }
        return {source: version for source, version in versions.items() if version}

    def _table_path(self, name: str) -> str:
        return self.folder.path(f"{name}.parquet")

    @cached_property
    def _catalog(self) -> list[Source]:
        """Expected sources by register, year and state, collected to the driver (about 80 rows)."""
        catalog_df = build_source_catalog(self.table("states"), self.scope).select(
            *Source._fields
        )
        return [Source(*row) for row in catalog_df.collect()]
