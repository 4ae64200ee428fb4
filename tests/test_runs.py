"""End-to-end pipeline tests: reruns, incremental refreshes, failures and resumption."""

import json

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, raise_error, when

from doorgrid import cli
from doorgrid.operators.geocode import Geocoder
from doorgrid.plans import registers, registers_sql, spatial, stages
from doorgrid.plans.stages import (
    RunOptions,
    refresh_from_listing,
    resume,
    run_all_registers,
)
from doorgrid.registers import ESTABLISHMENT, FAMILY, PERSON, Scope
from doorgrid.sources import delivery
from doorgrid.sources.catalog import build_source_catalog
from doorgrid.sources.columns import MissingColumnsError, read_parquet_columns
from doorgrid.workspace import Workspace
from tests import village
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    run_sql,
    validate_and_drop_h3,
)

EMPLOYER_HEADER = "id_estab,uf,codemun,cep,logradouro,bairro"
SOUTHERN_FILE = "census_address/2022/22_SU.parquet"


def find_changed_folders(before: dict, after: dict) -> set[str]:
    """Return the folders in which a file was added, changed or removed."""
    return {path.rpartition("/")[0] for path, _ in before.items() ^ after.items()}


def make_southern_census(*points: tuple) -> pa.Table:
    """Build a synthetic census table from (state, longitude) pairs."""
    address = (village.OTHER_ALTA, "CENTRO", "RUA", "", "DO SUL", 1, None, 1)
    rows = [
        (50 + n, 2022, state, *address, lon, -20.5)
        for n, (state, lon) in enumerate(points)
    ]
    return village.as_arrow("census_addresses", rows)


def test_rerun_rewrites_only_partitions_with_changed_input(spark, tmp_path, caplog):
    data_dir = village.write_source_files(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    manifest = collect_sorted_rows(run_all_registers(spark, data_dir, out_dir))
    assert ("family", "geolocated", "2012", 2, 1) in manifest
    assert ("census_address", "treated", "2022/unknown", 1, None) in manifest
    mtimes = get_parquet_mtimes(out_dir)

    assert_same_rows(run_all_registers(spark, data_dir, out_dir), manifest)
    assert get_parquet_mtimes(out_dir) == mtimes

    (tmp_path / "in/establishment/estab2019.csv").write_text(
        f"{EMPLOYER_HEADER}\n1,,,,,\n2,,,,,"
    )
    (tmp_path / "in/establishment/estab2008.csv").rename(tmp_path / "in/estab2008.csv")
    manifest = collect_sorted_rows(run_all_registers(spark, data_dir, out_dir))
    assert ("establishment", "geolocated", "2019", 2, 0) in manifest
    assert ("establishment", "geolocated", "2008", 1, 1) in manifest
    assert "['2008'], whose source has vanished" in caplog.text
    expected = {"establishment/treated/ano=2019", "establishment/geolocated/ano=2019"}
    assert find_changed_folders(mtimes, get_parquet_mtimes(out_dir)) == expected


def test_downstream_jobs_reuse_stored_stages_unless_stale(spark, tmp_path):
    data_dir = village.write(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    run_all_registers(spark, data_dir, out_dir, ["family", "person"])
    stored = Workspace(spark, data_dir, out_dir)
    computed = Workspace(spark, data_dir)
    for register in (FAMILY, PERSON):
        for stage, read in (
            ("treated", Workspace.addresses),
            ("geolocated", Workspace.points),
        ):
            assert all(stage in path for path in read(stored, register).inputFiles())
            assert_same_rows(read(stored, register), read(computed, register))

    village.write(tmp_path / "in", families=village.TABLES["families"][:1])
    assert Workspace(spark, data_dir, out_dir).points(FAMILY).count() == 1


def test_forced_rerun_overwrites_only_selected_year(spark, village_dir, tmp_path):
    run_args = (str(tmp_path), ["family"], ["treated"])
    manifest = collect_sorted_rows(run_all_registers(spark, village_dir, *run_args))
    mtimes = get_parquet_mtimes(tmp_path)
    forced = run_all_registers(
        spark, village_dir, *run_args, RunOptions(["2012"], force=True)
    )
    assert_same_rows(forced, manifest)
    assert find_changed_folders(mtimes, get_parquet_mtimes(tmp_path)) == {
        "family/treated/ano=2012"
    }


def test_empty_register_returns_empty_manifest(spark, tmp_path):
    data_dir = village.write(tmp_path, census_addresses=[])
    assert run_all_registers(spark, data_dir, registers=["census_address"]).isEmpty()


def test_invalid_file_fails_only_its_year_partition(spark, tmp_path):
    data_dir = village.write_source_files(tmp_path / "in")
    out_dir = tmp_path / "out"
    (tmp_path / "in/establishment/estab2019.csv").write_text("id_estab\n1")
    with pytest.raises(MissingColumnsError, match="estab2019"):
        run_all_registers(spark, data_dir, str(out_dir), ["establishment", "family"])
    completed = {
        str(path.relative_to(out_dir)) for path in out_dir.glob("*/geolocated/ano=*")
    }
    assert completed == {
        *(f"establishment/geolocated/ano={year}" for year in (2002, 2008, 2011)),
        *(f"family/geolocated/ano={year}" for year in (2011, 2012)),
    }


def test_resume_reprocesses_only_incomplete_batches(spark, village_dir, tmp_path):
    options = RunOptions(["01", "02"], run_column="attempt")
    stage = tmp_path / "person/geolocated"
    run_all_registers(spark, village_dir, str(tmp_path), ["person"], options=options)
    mtimes = get_parquet_mtimes(stage)
    # Simulate an interrupted run by leaving a partial file in an uncommitted batch.
    village.write_file(stage / "lote=03/part-0.parquet", b"PAR1")

    resume(spark, str(tmp_path))
    assert mtimes.items() < get_parquet_mtimes(stage).items()
    stored = spark.read.parquet(str(stage)).select("lote", "attempt")
    assert_same_rows(stored, [(1, 1), (2, 1), (3, 2), (4, 2)])


def test_h3_run_for_selected_years_preserves_default_grid_table(
    spark, village_dir, tmp_path
):
    job_args = (spark, village_dir, str(tmp_path))
    default_rows = collect_sorted_rows(registers.geolocate_family(*job_args))
    mtimes = get_parquet_mtimes(tmp_path)
    assert (
        validate_and_drop_h3(
            registers.geolocate_family_h3(*job_args, branches=["2012"])
        ).count()
        == 2
    )
    assert_same_rows(registers.geolocate_family(*job_args), default_rows)
    assert find_changed_folders(mtimes, get_parquet_mtimes(tmp_path)) == {
        "family/geolocated_h3/ano=2012"
    }


def test_scope_configures_years_and_batches_and_clears_stale_batches(
    spark, tmp_path, caplog
):
    data_dir = village.write_source_files(tmp_path / "in")
    out_dir = tmp_path / "out"
    unexpected_file = "family/cad_familia_122023.parquet"
    families = village.as_arrow("families", village.TABLES["families"][:1])
    village.write_file(tmp_path / "in" / unexpected_file, families)
    run_args = (data_dir, str(out_dir), ["family", "person"], ["treated"])
    assert run_all_registers(spark, *run_args).filter("branch = '2023'").isEmpty()
    run_record = json.loads((out_dir / "_runs/00000001.json").read_text())
    assert (
        run_record["unexpected_files"] == [unexpected_file]
        and unexpected_file in caplog.text
    )

    options = RunOptions(scope=Scope({"family": (2012, 2023)}, batches=2))
    manifest = collect_sorted_rows(
        run_all_registers(spark, *run_args, options).select("branch", "n_rows")
    )
    assert manifest == [("01", 2), ("02", 2), ("2011", 2), ("2012", 2), ("2023", 1)]
    assert spark.read.parquet(f"{out_dir}/person/treated").count() == 4
    assert_same_rows(resume(spark, str(out_dir)).select("branch", "n_rows"), manifest)


def test_only_replaced_state_file_is_reprocessed(spark, tmp_path, monkeypatch):
    data_dir = village.write_source_files(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    run_args = (data_dir, out_dir, ["census_address", "family"])
    read_paths = set()
    village.write_file(
        tmp_path / "in" / SOUTHERN_FILE, make_southern_census((22, -40.5))
    )
    run_all_registers(spark, *run_args)
    mtimes = get_parquet_mtimes(out_dir)

    def record_read(session, path, columns):
        read_paths.add(path)
        return read_parquet_columns(session, path, columns)

    monkeypatch.setattr(delivery, "read_parquet_columns", record_read)
    village.write_file(
        tmp_path / "in" / SOUTHERN_FILE, make_southern_census((22, -40.5), (22, None))
    )
    manifest = collect_sorted_rows(run_all_registers(spark, *run_args))
    assert ("census_address", "geolocated", "2022/22_SU", 2, 2) in manifest
    assert read_paths == {f"{data_dir}/{SOUTHERN_FILE}"}
    expected = {f"census_address/{stage}/ano=2022/uf=22_SU" for stage in stages.STAGES}
    assert find_changed_folders(mtimes, get_parquet_mtimes(out_dir)) == expected


def test_out_of_state_rows_are_added_and_removed_with_their_source_file(
    spark, tmp_path
):
    job_args = (
        spark,
        village.write_source_files(tmp_path / "in"),
        str(tmp_path / "out"),
    )
    for points, northern_count in (([(22, -40.5), (11, None)], 9), ([(22, -40.5)], 8)):
        village.write_file(
            tmp_path / "in" / SOUTHERN_FILE, make_southern_census(*points)
        )
        counts = registers.treat_census_address(*job_args).groupBy("uf").count()
        assert collect_sorted_rows(counts) == [
            ("11_NO", northern_count),
            ("22_SU", 1),
            ("unknown", 1),
        ]


def test_invalid_state_file_is_logged_and_other_states_complete(spark, tmp_path):
    data_dir = village.write_source_files(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    village.write_file(
        tmp_path / "in" / SOUTHERN_FILE, make_southern_census().drop_columns("cep")
    )
    with pytest.raises(MissingColumnsError, match="22_SU"):
        run_all_registers(spark, data_dir, out_dir, ["census_address"])
    log = stages.run_log(Workspace(spark, data_dir, out_dir)).orderBy("step").collect()
    latest = {(entry.stage, entry.branch): entry for entry in log}
    assert "cep" in latest.pop(("treated", "2022/22_SU")).error
    assert [entry.status for entry in latest.values()] == ["finished"] * 4
    with pytest.raises(MissingColumnsError, match="22_SU"):
        registers.geolocate_family(spark, data_dir)


def test_mid_run_failure_preserves_completed_batches_and_gazetteer_is_joined_once(
    spark, tmp_path, monkeypatch, nothing_broadcast
):
    persons = [(n, str(n), *village.TABLES["persons"][n % 4][2:]) for n in range(25)]
    job_args = (
        spark,
        village.write(tmp_path / "in", persons=persons),
        str(tmp_path / "out"),
    )
    with_cells = stages.with_cells
    match = Geocoder.match
    match_calls = []

    def inject_task_failure(points, grid):
        cpf = when(col("lote") == "13", raise_error("lost")).otherwise(col("cpf"))
        return with_cells(points.withColumn("cpf", cpf), grid)

    monkeypatch.setattr(
        Geocoder, "match", lambda *args: match_calls.append(1) or match(*args)
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(stages, "with_cells", inject_task_failure)
        registers.geolocate_person(*job_args)
    mtimes = get_parquet_mtimes(tmp_path / "out/person/geolocated")
    assert len(match_calls) == 1
    assert {path[:7] for path in mtimes} >= {"lote=01", "lote=10", "lote=21", "lote=25"}

    resumed = registers.geolocate_person(*job_args)
    assert_same_table(resumed, run_sql(job_args[1], registers_sql.GEOLOCATED_PERSONS))
    reprocessed = find_changed_folders(
        mtimes, get_parquet_mtimes(tmp_path / "out/person/geolocated")
    )
    assert reprocessed == {f"lote={n}" for n in range(11, 21)}


def test_rerun_after_input_cache_change_matches_fresh_run(spark, tmp_path):
    data_dir = village.write(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    initial_rows = collect_sorted_rows(
        registers.geolocate_school(spark, data_dir, out_dir)
    )
    for entries in (village.TABLES["geocode_cache"][:1], []):
        updated_cache = village.as_arrow("geocode_cache", entries)
        village.write_file(tmp_path / "in/geocode_cache.parquet", updated_cache)
        rerun_df = registers.geolocate_school(spark, data_dir, out_dir)
        assert_same_table(rerun_df, run_sql(data_dir, registers_sql.GEOLOCATED_SCHOOLS))
        assert collect_sorted_rows(rerun_df) != initial_rows


def test_opportunity_grid_reads_stored_points(spark, village_dir, tmp_path):
    run_all_registers(spark, village_dir, str(tmp_path), ["person", "school"])
    grid_df = spatial.opportunity_grid(spark, village_dir, str(tmp_path))
    assert any("person/geolocated" in path for path in grid_df.inputFiles())
    assert_same_rows(grid_df, spatial.opportunity_grid(spark, village_dir))


def test_refresh_rebuilds_changed_years_and_reports_removed_years(
    spark, village_dir, tmp_path
):
    work = Workspace(spark, village_dir, str(tmp_path))
    table = work.stage(ESTABLISHMENT, "treated")
    sources = build_source_catalog(work.inputs.table("states"))

    def refresh(sizes: dict[str, int]):
        files = [
            (f"establishment/estab{name}", n, village.moment(0))
            for name, n in sizes.items()
        ]
        listing = make_df(
            spark, "file_path string, size_bytes long, modified_at timestamp", files
        )
        return refresh_from_listing(
            table, work.treated(ESTABLISHMENT), sources, listing
        )

    assert refresh({"2002/a": 1, "2002/b": 2, "2008.csv": 1}) == (["2002", "2008"], [])
    assert refresh({"2002/a": 2, "2002/b": 1, "2011/a": 1}) == (
        ["2002", "2011"],
        ["2008"],
    )
    assert refresh({"2002/b": 1, "2002/a": 2, "2011/a": 1}) == ([], ["2008"])
    assert_same_rows(table.read().select("ano"), [(2002,), (2008,), (2011,)])


def test_long_report_is_not_truncated(spark, capsys, monkeypatch, tmp_path):
    monkeypatch.setattr(stages, "run_log", lambda work: spark.range(10_050))
    cli.main(["log", "--output", str(tmp_path)])
    assert capsys.readouterr().out.split() == ["id", *map(str, range(10_050))]


def test_cli_commands(spark, village_dir, tmp_path, capsys):
    output_args = ["--output", str(tmp_path / "out")]
    io_args = ["--input", village_dir, *output_args]
    cli.main(
        ["run", *io_args, "--registers", "family", "--branches", "2011", "--grid", "h3"]
    )
    stored = spark.read.parquet(f"{tmp_path}/out/family/geolocated_h3")
    assert [(row.ano, row.h3_res9[:2]) for row in stored.collect()] == [
        (2011, "89")
    ] * 2

    make_df(spark, "zip string", [("2000-000",)]).write.parquet(f"{tmp_path}/own")
    cli.main(["geocode", f"{tmp_path}/own", *io_args, "--cep", "zip", "--cache", "own"])
    cli.main(["job", "batch_plan", *io_args])
    work = Workspace(spark, village_dir, output_args[1])
    assert_same_rows(
        work.versioned("results/geocode").read().select("nivel"), [("cep",)]
    )
    assert work.versioned("results/batch_plan").read().count() == 4

    capsys.readouterr()
    cli.main(["log", *output_args])
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert (
        "family/geolocated_h3/ano=2011" in stdout and "stream_current_address" in stdout
    )
