"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from doorgrid.storage.files import TemporaryFolder
from doorgrid.storage.partitioned import read_partitions, write_new_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("scratch tables")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    return _create_temp_folder(spark).root


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
    compact: bool = False,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, optionally in a different ``session``.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer
    accurate size statistics. ``compact`` uses stronger compression, for large tables.
    """
    folder = _create_temp_folder(df.sparkSession)
    write_new_table(df, folder.path("rows"), partition_by, compact)
    materialized = read_partitions(
        session or df.sparkSession, folder.path("rows"), df.schema
    )
    _scratch_folders[materialized] = folder
    _scoped_tables.get([]).append(materialized)
    return materialized


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize ``df``, returning None if it is empty so that iterative jobs can terminate."""
    materialized = materialize(df)
    return None if materialized.isEmpty() else materialized


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and release its intermediate scratch tables."""
    with scratch_scope():
        materialize(compute())
        materialized = _scoped_tables.get().pop()
    _scoped_tables.get([]).append(materialized)
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results no longer needed; ignore other DataFrames."""
    for df in dfs:
        if folder := _scratch_folders.pop(df, None):
            folder.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the tables that this thread materialized within the scope."""
    token = _scoped_tables.set(tables := [])
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release(*tables)


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_scratch_root(spark), "doorgrid")
