"""Versioned Parquet tables with atomic commits, so an interrupted job cannot corrupt them."""

import json
import time
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorgrid.storage.files import Folder
from doorgrid.storage.partitioned import read_partitions, write_new_table

COMMIT_MARKER = "_complete.json"
APPENDS_PER_FOLD = 16


class Commit(NamedTuple):
    """Metadata of a committed write, as recorded in its commit marker.

    A compaction commit covers all appends from version ``since`` through its own version.
    """

    version: int
    folder: str
    replaces: bool
    schema: dict
    built_from: str | None
    since: int | None = None


class VersionedTable:
    """A table where each write goes to a new versioned directory, committed by a marker file.

    The table consists of the last overwrite and all later appends. Streaming jobs derive the
    version from the batch ID; only the first committed write of a version takes effect, so batch
    replays are idempotent. Consecutive appends are compacted in tiers, which keeps the number of
    live directories small as the table ages. Superseded directories are retained but not read.
    Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._names = self._folder.names()
        self._marker = cache(self._read_marker)

    @property
    def exists(self) -> bool:
        return self.next_version > 0

    @property
    def next_version(self) -> int:
        return next((commit.version + 1 for commit in self._newest_first()), 0)

    @property
    def built_from(self) -> str | None:
        """The label of the input that the current base commit was built from."""
        return self.live_writes()[0].built_from if self.exists else None

    def live_writes(self, before: int | None = None) -> list[Commit]:
        """Return the table's live commits, optionally as of just before version ``before``."""
        commits = []
        while commit := next(self._newest_first(before), None):
            commits.insert(0, commit)
            if commit.replaces:
                break
            before = commit.version if commit.since is None else commit.since
        return commits

    def live_paths(self, before: int | None = None) -> list[str]:
        """Return the Parquet directories of the live commits, for external readers."""
        return [self._folder.path(commit.folder) for commit in self.live_writes(before)]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of just before version ``before``."""
        return self.read_writes(self.live_writes(before))

    def read_writes(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        if not commits:
            raise FileNotFoundError(f"no complete table at {self._folder.root}")
        schema = StructType.fromJson(commits[-1].schema)
        paths = [self._folder.path(commit.folder) for commit in commits]
        if len(paths) == 1:
            return read_partitions(self._spark, paths[0], schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        built_from: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return its rows as stored."""
        return self._write(df, version, True, partition_by, built_from)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` to an unpartitioned table and return the appended rows as stored."""
        self._fold(self.live_writes(version)[1:])
        return self._write(df, version, replaces=False)

    def _fold(self, appends: Sequence[Commit]) -> None:
        """Compact the last 16 versions after every 16th, the last 256 after every 256th, etc."""
        if not appends:
            return
        latest, span = appends[-1].version, 1
        while latest % (span * APPENDS_PER_FOLD) == 0:
            span *= APPENDS_PER_FOLD
        commits = [commit for commit in appends if commit.version > latest - span]
        if len(commits) > 1:
            self._publish(
                self.read_writes(commits),
                latest,
                False,
                since=commits[0].since or commits[0].version,
            )

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        replaces: bool,
        partition_by: Sequence[str] = (),
        built_from: str | None = None,
    ) -> DataFrame:
        version = self.next_version if version is None else version
        commit = next(self._newest_first(version + 1), None)
        if commit is None or commit.version != version:
            commit = self._publish(df, version, replaces, partition_by, built_from)
        return read_partitions(self._spark, self._folder.path(commit.folder), df.schema)

    def _publish(
        self,
        df: DataFrame,
        version: int,
        replaces: bool,
        partition_by: Sequence[str] = (),
        built_from: str | None = None,
        since: int | None = None,
    ) -> Commit:
        name = f"{_prefix(version)}{time.time_ns()}"
        write_new_table(df, self._folder.path(name), partition_by)
        commit = Commit(
            version, name, replaces, df.schema.jsonValue(), built_from, since
        )
        self._folder.write_text(f"{name}/{COMMIT_MARKER}", json.dumps(commit._asdict()))
        self._names = sorted([*self._names, name])
        return commit

    def _newest_first(self, before: int | None = None) -> Iterator[Commit]:
        for name in reversed(self._names):
            if (before is None or name < _prefix(before)) and (
                commit := self._marker(name)
            ):
                yield commit

    def _read_marker(self, name: str) -> Commit | None:
        if not self._folder.exists(f"{name}/{COMMIT_MARKER}"):
            return None
        return Commit(**json.loads(self._folder.read_text(f"{name}/{COMMIT_MARKER}")))


def _prefix(version: int) -> str:
    return f"v{version:08d}-"
