"""Test that stored tables stay consistent across interrupted writes, replays and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from doorgrid.storage import files, versioned
from doorgrid.storage.branches import BranchTable, SchemaMismatchError
from doorgrid.storage.scratch import (
    materialize,
    release,
    scratch_scope,
    get_scratch_root,
)
from doorgrid.storage.upserts import UpsertTable
from doorgrid.storage.versioned import VersionedTable
from tests import village
from tests.support import assert_same_rows, get_parquet_mtimes, make_df


def test_scratch_tables_are_written_to_shared_directory(spark):
    root = get_scratch_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(source_df.union(unscoped_df))
        release(source_df)
    assert not any(
        Path(path.removeprefix("file:")).exists() for path in scoped_df.inputFiles()
    )
    assert source_df.union(unscoped_df).count() == 6


@pytest.mark.parametrize(
    "max_listed", [0, 100], ids=["summed_by_spark", "listed_directly"]
)
def test_folder_version_tracks_non_hidden_file_changes(
    spark, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(files, "MAX_FILES_LISTED_DIRECTLY", max_listed)
    folder = files.Folder(spark, str(tmp_path))
    versions = []
    for name, data in [
        ("a", b"1"),
        ("deep/b", b"22"),
        ("a", b"333"),
        ("_SUCCESS", b"x"),
    ]:
        village.write_file(tmp_path / "source" / name, data)
        versions.append(folder.version("source"))
    assert [version[:2] for version in versions[:3]] == [(1, 1), (2, 3), (2, 5)]
    assert (
        len({version.digest for version in versions}) == 3
        and versions[2] == versions[3]
    )
    assert folder.version("absent") is None


def test_cluster_requires_configured_scratch_root():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(2))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        VersionedTable(spark, str(tmp_path)).replace(failing_df)
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(5, 6))
    assert_same_rows(table.read(), [(0,), (1,), (5,)])


def test_appending_same_version_is_idempotent(spark, tmp_path):
    for start in (0, 7):
        table = VersionedTable(spark, str(tmp_path))
        assert_same_rows(table.append(spark.range(start, start + 1), version=1), [(0,)])
    assert_same_rows(table.read(), [(0,)])


def test_appends_are_compacted_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "APPENDS_PER_FOLD", 3)
    for version in (*range(11), 10):
        table = VersionedTable(spark, str(tmp_path))
        assert_same_rows(
            table.append(spark.range(version, version + 1), version), [(version,)]
        )
    assert [write.version for write in table.live_writes()] == [0, 9, 10]
    for before in (5, 9, 10, 11):
        assert_same_rows(table.read(before), zip(range(before)))


def test_upsert_snapshots_are_consistent_across_compaction(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    table = UpsertTable(versioned_table, ["key"], max_pending=1)
    snapshots = [{}]
    for version, keys in enumerate([["a", "b", None], ["a"], [None, "c"], ["a"]]):
        rows = [(key, version) for key in keys]
        assert_same_rows(
            table.upsert(make_df(spark, "key string, value int", rows)), rows
        )
        snapshots.append(snapshots[-1] | dict(rows))
    assert len(versioned_table.live_writes()) == 2
    for version in range(1, 5):
        assert_same_rows(table.read(before=version), snapshots[version].items())


class BranchTableBuilder:
    """Build a BranchTable from per-partition row counts. A count of 'broken' raises ValueError."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, str(path)

    def table(self) -> BranchTable:
        return BranchTable(self.spark, self.path, ["lote"])

    def build(self, inputs: dict, per_step: int | None = None) -> list[str]:
        def generate_rows(partition_keys):
            rows = [(n, key) for key in partition_keys for n in range(int(inputs[key]))]
            return make_df(self.spark, "n int, lote string", rows)

        return self.table().build(inputs, generate_rows, per_step)


def test_only_changed_partitions_are_rewritten(spark, tmp_path):
    builder = BranchTableBuilder(spark, tmp_path / "lote=99")
    assert builder.build({"01": 1, "02": 2, "03": 1}, per_step=2) == ["01", "02", "03"]
    mtimes = get_parquet_mtimes(f"{builder.path}/lote=01")
    assert builder.build({"01": 1, "02": 1, "03": 0}) == ["02", "03"]
    assert builder.build({"01": 1, "02": 1, "03": 0}) == []
    assert get_parquet_mtimes(f"{builder.path}/lote=01") == mtimes
    assert_same_rows(builder.table().read(), [(0, "01"), (0, "02")])
    assert_same_rows(spark.read.parquet(builder.path), [(0, 1), (0, 2)])


def test_schema_change_requires_rebuilding_all_partitions(spark, tmp_path):
    builder = BranchTableBuilder(spark, tmp_path)
    new_df = make_df(spark, "m int, lote string", [(5, "01")])
    builder.build({"01": 1, "02": 1})
    with pytest.raises(SchemaMismatchError, match="02"):
        builder.table().build({"01": "new"}, lambda _: new_df)
    assert_same_rows(builder.table().read(), [(0, "01"), (0, "02")])
    builder.table().build({"01": "new", "02": "new"}, lambda _: new_df, per_step=1)
    assert_same_rows(spark.read.parquet(builder.path), [(5, 1)])


def test_failed_partition_is_logged_and_other_partitions_complete(spark, tmp_path):
    builder = BranchTableBuilder(spark, tmp_path)
    with pytest.raises(ValueError, match="broken"):
        builder.build({"01": "broken", "02": 2})
    assert_same_rows(builder.table().read(), [(0, "02"), (1, "02")])
    log = builder.table().log().orderBy("step").collect()
    latest = {entry.branch: entry for entry in log}
    assert latest["01"].status == "failed" and "broken" in latest["01"].error
    size = sum(path.stat().st_size for path in tmp_path.glob("lote=02/part-*"))
    assert (latest["02"].path, latest["02"].size_bytes) == (f"{tmp_path}/lote=02", size)
    assert builder.build({"01": 1, "02": 2}) == ["01"]
