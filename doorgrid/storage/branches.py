"""A partitioned table with a run log for incrementally rebuilding missing or stale partitions."""

import json
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, inline
from pyspark.sql.types import StructType

from doorgrid.concurrency import raise_if_errors
from doorgrid.storage.files import Folder, fingerprint
from doorgrid.storage.partitioned import (
    read_partitions,
    write_empty_partition,
    write_partitions,
)

LOG_FOLDER = "_log"
STARTED = "started"
FINISHED = "finished"
FAILED = "failed"

_LOG_SCHEMA = """
    step int, run int, entries array<struct<
        branch: string, status: string, path: string, built_from: string, size_bytes: bigint,
        seconds: double, error: string>>"""

BranchLoader = Callable[[Sequence[str]], DataFrame]


class LogEntry(NamedTuple):
    """A run log record for one branch. Branches in the same batch share the same ``seconds``."""

    branch: str
    status: str
    path: str
    built_from: str
    size_bytes: int | None
    seconds: float
    error: str | None


class SchemaMismatchError(ValueError):
    """Raised when a write would leave a table's branches with different columns."""


class BranchTable:
    """A partitioned Parquet table whose branches are visible only once logged as finished.

    A branch is one partition, identified by its partition values joined with '/'. The log also
    records each branch's inputs, such as the sizes and modification times of its source files.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str]):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by
        self._steps = [
            json.loads(self._folder.read_text(name)) for name in self._log_files()
        ]
        self._stored: DataFrame | None = None

    @property
    def path(self) -> str:
        return self._folder.root

    @property
    def exists(self) -> bool:
        """True once any write has finished, even an empty one."""
        return bool(self._schema())

    @property
    def next_run(self) -> int:
        """The run number that the next ``build`` will use if it writes anything."""
        return self._steps[-1]["run"] + 1 if self._steps else 1

    def label(self) -> Column:
        """Return a column expression for each row's branch label."""
        return concat_ws("/", *self._partition_by)

    def finished(self) -> dict[str, LogEntry]:
        """Return the branches whose last write succeeded with the table's current columns.

        An attempt that failed before it started writing leaves the branch unchanged.
        """
        columns, latest_entries = self._schema().names, {}
        for step in self._steps:
            is_current = (
                step["schema"] and StructType.fromJson(step["schema"]).names == columns
            )
            for entry in step["entries"]:
                if entry["status"] != FAILED:
                    latest_entries[entry["branch"]] = (
                        LogEntry(**entry) if is_current else None
                    )
        return {branch: entry for branch, entry in latest_entries.items() if entry}

    def recorded_inputs(self) -> dict[str, object]:
        """Return the inputs of each branch's latest build attempt, successful or not."""
        return {
            entry["branch"]: step["inputs"][entry["built_from"]]
            for step in self._steps
            for entry in step["entries"]
        }

    def read(self, branches: Collection[str] | None = None) -> DataFrame:
        """Read all finished branches, optionally restricted to ``branches``."""
        if self._stored is None:
            if not self.exists:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            self._stored = read_partitions(self._spark, self.path, self._schema())
        non_empty = [
            branch for branch, entry in self.finished().items() if entry.size_bytes
        ]
        return self._only(
            self._stored, [b for b in non_empty if branches is None or b in branches]
        )

    def log(self) -> DataFrame:
        """Return all log entries with their ``run`` and ``step`` (the log sequence number)."""
        paths = [self._folder.path(name) for name in self._log_files()]
        return self._spark.read.json(paths, _LOG_SCHEMA).select(
            "step", "run", inline("entries")
        )

    def stale(self, inputs: Mapping[str, object]) -> list[str]:
        """Return the branches in ``inputs`` that are unfinished or whose inputs have changed."""
        fingerprints = {
            branch: entry.built_from for branch, entry in self.finished().items()
        }
        return sorted(
            b for b, deps in inputs.items() if fingerprints.get(b) != fingerprint(deps)
        )

    def build(
        self,
        inputs: Mapping[str, object],
        loader: BranchLoader,
        per_step: int | None = None,
        force: bool = False,
    ) -> list[str]:
        """Rebuild the stale branches in ``inputs`` (all if ``force``) and return their labels.

        ``loader`` must return the rows of the requested branches; extra rows are filtered out.
        Branches are written in one Spark job, or in batches of ``per_step`` to limit the work lost
        on interruption. If a batch fails, branches with different inputs are retried separately,
        and errors are raised after all remaining batches have run. The columns can change only if
        every finished branch is rewritten.
        """
        run = self.next_run
        stale = sorted(inputs) if force else self.stale(inputs)
        batch_size = per_step or len(stale) or 1
        pending = [
            stale[start : start + batch_size]
            for start in range(0, len(stale), batch_size)
        ]
        if not pending and not self._steps:
            pending = [[]]  # Record the schema even if the table is empty
        errors = []
        retained = sorted(self.finished().keys() - stale)
        while pending:
            branches = pending.pop(0)
            try:
                self._write(
                    run,
                    {branch: inputs[branch] for branch in branches},
                    loader,
                    retained,
                )
            except SchemaMismatchError:
                raise
            except Exception as error:
                branches_by_input = defaultdict(list)
                for branch in branches:
                    branches_by_input[fingerprint(inputs[branch])].append(branch)
                if len(branches_by_input) > 1:
                    pending = [*branches_by_input.values(), *pending]
                else:
                    error.add_note(f"while writing branches {branches} of {self.path}")
                    errors.append(error)
        raise_if_errors(errors)
        return stale

    def _write(
        self,
        run: int,
        inputs: Mapping[str, object],
        loader: BranchLoader,
        retained: Sequence[str],
    ) -> None:
        start_time, self._stored = time.monotonic(), None

        def build_entries(
            status: str, sizes: Mapping[str, int], error: str | None = None
        ) -> list:
            elapsed = time.monotonic() - start_time
            return [
                LogEntry(
                    b,
                    status,
                    self._path(b),
                    fingerprint(deps),
                    sizes.get(b),
                    elapsed,
                    error,
                )
                for b, deps in inputs.items()
            ]

        try:
            df = self._only(loader(list(inputs)), inputs)
            if retained and df.columns != self._schema().names:
                raise SchemaMismatchError(
                    f"{self.path} can get the columns {df.columns} only if the branches "
                    f"{retained} are rewritten too"
                )
            self._record(run, inputs, build_entries(STARTED, {}))
            sizes = self._replace(inputs, df)
        except Exception as error:
            self._record(run, inputs, build_entries(FAILED, {}, repr(error)))
            raise
        self._record(run, inputs, build_entries(FINISHED, sizes), df.schema)

    def _replace(self, branches: Collection[str], df: DataFrame) -> dict[str, int]:
        """Overwrite the given branches and return the bytes written for each."""
        overwritten = branches if self._folder.names() else ()
        old_files = {
            branch: self._folder.any_name(self._partition(branch))
            for branch in overwritten
        }
        write_partitions(df, self.path, self._partition_by)
        sizes = {
            branch: self._folder.size_bytes(self._partition(branch))
            for branch in branches
        }
        for branch, old_file in old_files.items():
            if old_file and self._folder.exists(
                f"{self._partition(branch)}/{old_file}"
            ):
                write_empty_partition(df, self._path(branch), self._partition_by)
                sizes[branch] = 0
        return sizes

    def _record(
        self,
        run: int,
        inputs: Mapping[str, object],
        entries: Sequence[LogEntry],
        schema: StructType | None = None,
    ) -> None:
        step = {
            "step": len(self._steps) + 1,
            "run": run,
            "schema": schema.jsonValue() if schema else None,
            "inputs": {entry.built_from: inputs[entry.branch] for entry in entries},
            "entries": [entry._asdict() for entry in entries],
        }
        self._folder.write_text(
            f"{LOG_FOLDER}/{step['step']:08d}.json", json.dumps(step)
        )
        self._steps.append(step)

    def _schema(self) -> StructType:
        """Return the schema of the last finished write. Only finished steps record a schema."""
        schemas = [step["schema"] for step in self._steps if step["schema"]]
        return StructType.fromJson(schemas[-1]) if schemas else StructType()

    def _only(self, df: DataFrame, branches: Collection[str]) -> DataFrame:
        """Filter to ``branches``. A single-column predicate is pushed down to the Parquet scan."""
        first_col, *other_cols = self._partition_by
        return df.filter(
            (self.label() if other_cols else col(first_col)).isin(list(branches))
        )

    def _partition(self, branch: str) -> str:
        return "/".join(map("{}={}".format, self._partition_by, branch.split("/")))

    def _path(self, branch: str) -> str:
        return self._folder.path(self._partition(branch))

    def _log_files(self) -> list[str]:
        return [f"{LOG_FOLDER}/{name}" for name in self._folder.names(LOG_FOLDER)]
