"""Streaming tests for incremental, out-of-order and duplicate input, restarts and batch replay."""

from pathlib import Path

import pytest

from doorgrid.plans import history, history_sql, registers_sql
from doorgrid.storage.versioned import VersionedTable
from doorgrid.streaming import landing, updates, updates_sql
from doorgrid.streaming.families import stream_geolocate_families
from tests import village
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_parquet_mtimes,
    run_sql,
)
from tests.village import ALTA, BAIXA, update

# The person IDs and their updates are synthetic.
ANA = "00000000001"
BIA = "00000000002"
NEW = "00000000009"

UPDATE_BATCHES = [
    [
        update(1, ANA, 0, ALTA),
        update(2, ANA, 400, BAIXA),
        update(3, BIA, 300),
        update(3, BIA, 300),
    ],
    [
        update(
            4, ANA, 100, BAIXA, delay=400
        ),  # late arrival: replaces update 2 as the move event
        update(5, BIA, 200, ALTA, number="30", delay=168),  # older than the delete
        update(7, NEW, 500, BAIXA, "NOVA"),
        update(1, ANA, 0, ALTA),
    ],
    [
        update(6, NEW, 500, ALTA, "NOVA"),  # same event time as update 7
        update(8, BIA, 600, ALTA, number="30"),  # newer than the delete
        update(9, ANA, 700, 999),
    ],
]

REFERENCE_SQL = {
    updates.stream_geolocate_updates: updates_sql.GEOLOCATED_UPDATES,
    updates.stream_current_address: updates_sql.CURRENT_ADDRESSES,
    updates.stream_daily_match_rate: updates_sql.DAILY_MATCH_RATES,
    updates.stream_new_addresses: updates_sql.NEW_ADDRESSES,
    updates.stream_municipality_moves: updates_sql.MUNICIPALITY_MOVES,
    updates.stream_cell_population: updates_sql.CELL_POPULATION,
}


def write_landing_file(
    data_dir: str, table: str, file_index: int, rows: list[tuple]
) -> None:
    path = Path(data_dir) / f"{table}.parquet" / f"{file_index}.parquet"
    village.write_file(path, village.as_arrow(table, rows))


def stop_before_saving_progress(stream, progress_dir, handle) -> None:
    def process_batch_then_fail(batch_df, version):
        handle(batch_df, version)
        raise InterruptedError("stopped by the test")

    landing.drain_in_batches(stream, progress_dir, process_batch_then_fail)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_output_matches_reference_before_and_after_each_batch(
    spark, tmp_path, monkeypatch, job
):
    data_dir = village.write(tmp_path / "in", person_updates=None)
    out_dir = str(tmp_path / "out")
    (tmp_path / "in" / f"{updates.FEED}.parquet").mkdir()
    empty_feed_dir = village.write(tmp_path / "empty", person_updates=[])
    assert_same_table(
        job(spark, data_dir, out_dir), run_sql(empty_feed_dir, REFERENCE_SQL[job])
    )
    for batch_index, rows in enumerate(UPDATE_BATCHES):
        write_landing_file(data_dir, updates.FEED, batch_index, rows)
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped by"
            ):
                patch.setattr(updates, "drain_in_batches", stop_before_saving_progress)
                job(spark, data_dir, out_dir)
        assert_same_table(
            job(spark, data_dir, out_dir), run_sql(data_dir, REFERENCE_SQL[job])
        )


def test_late_updates_go_to_a_side_table(spark, tmp_path):
    data_dir = village.write(tmp_path / "in", person_updates=UPDATE_BATCHES[1] * 2)
    updates.stream_daily_match_rate(spark, data_dir, f"{tmp_path}/out")
    late_table = VersionedTable(spark, f"{tmp_path}/out/daily_match_rate/late_updates")
    assert_same_rows(late_table.read().select("update_id"), [(4,)])


def test_family_files_are_processed_exactly_once(spark, tmp_path):
    data_dir = village.write(tmp_path / "in", families=None)
    out_dir = str(tmp_path / "out")
    rows = village.TABLES["families"]
    (tmp_path / "in" / "families.parquet").mkdir()
    assert stream_geolocate_families(spark, data_dir, out_dir).isEmpty()
    for batch_index, batch_rows in enumerate([rows[1:], rows[:1]]):
        write_landing_file(data_dir, "families", batch_index, batch_rows)
        stream_geolocate_families(spark, data_dir, out_dir)
    mtimes_before = get_parquet_mtimes(out_dir)
    result_df = stream_geolocate_families(spark, data_dir, out_dir)
    assert get_parquet_mtimes(out_dir) == mtimes_before
    assert_same_table(result_df, run_sql(data_dir, registers_sql.GEOLOCATED_FAMILIES))


def test_repeated_merge_writes_no_rows(spark, tmp_path):
    data_dir = village.write(
        tmp_path / "in", person_updates=sum(UPDATE_BATCHES[:2], [])
    )
    for _ in range(2):
        merged_df = history.merge_person_updates(spark, data_dir, f"{tmp_path}/out")
        assert_same_table(merged_df, run_sql(data_dir, history_sql.MERGED_PERSONS))
    paths = VersionedTable(spark, f"{tmp_path}/out/person/current").live_paths()
    assert [spark.read.parquet(path).count() for path in paths] == [3, 3, 0]
