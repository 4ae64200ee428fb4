"""Build each register's treated and geolocated stages, and orchestrate runs across registers.

Each stage is stored in ``<out_dir>/<register>/<stage>`` as partitioned Parquet with a run log. A
branch (output partition) is written only if it is missing or its input has changed, so a rerun
resumes where it stopped. Each grid and matching mode has a separate geolocated table, so writing
one does not affect the others.
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from doorgrid.concurrency import run_concurrently
from doorgrid.learning import spelling
from doorgrid.lineage import (
    EXACT,
    GEOLOCATED,
    LEARNED,
    MATCHINGS,
    STAGES,
    TREATED,
    geolocated_stage_name,
)
from doorgrid.operators.cells import with_cells
from doorgrid.operators.geocode import apply_matcher
from doorgrid.operators.joins import union_all
from doorgrid.operators.tolerant import TolerantMatcher
from doorgrid.plans.models import SPELLING_RULES_PATH
from doorgrid.registers import CENSUS_ADDRESS, GRIDS, REGISTERS, Register, Scope
from doorgrid.sources.catalog import Source, match_files_to_sources
from doorgrid.sources.delivery import is_checked_csv, read_validated_lines
from doorgrid.storage.branches import BranchTable
from doorgrid.storage.files import Folder, FileSetVersion, file_version_aggs
from doorgrid.storage.partitioned import rebalance_by, rebalance_if_small
from doorgrid.storage.scratch import materialize, scratch_scope
from doorgrid.workspace import Workspace

MALFORMED_LINES = "malformed_lines"

_RUNS_FOLDER = "_runs"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Options for writing a stage.

    ``branches`` restricts the run to specific years, batches or year/state labels. ``per_step`` is
    the number of branches per Spark job, which bounds the work lost on interruption; by default
    persons are geolocated ten batches at a time and everything else in one step. ``run_column``
    names an audit column recording which run wrote each row. ``force`` rewrites branches even if
    their input is unchanged.

    ``grid`` is 'equal-area', 'h3' or 'both', and defaults to the register's grid. ``matching`` is
    'exact', 'tolerant', or 'learned', which also applies the spelling rules stored in the output
    directory. ``scope`` sets the year ranges and the number of batches.
    """

    branches: Sequence[str] | None = None
    per_step: int | None = None
    run_column: str | None = None
    grid: str | None = None
    force: bool = False
    matching: str = EXACT
    scope: Scope = field(default_factory=Scope)

    def __post_init__(self):
        for requested, allowed in (
            (self.grid, (None, *GRIDS)),
            (self.matching, MATCHINGS),
        ):
            if requested not in allowed:
                raise ValueError(f"choose from {list(allowed)}, not {requested!r}")

    def table_of(self, work: Workspace, register: Register, stage: str) -> BranchTable:
        """Return the stage's output table for these options."""
        geolocated_name = geolocated_stage_name(register, self.grid, self.matching)
        return work.stage(register, geolocated_name if stage == GEOLOCATED else stage)

    def chosen(self, by_branch: Mapping[str, object]) -> dict:
        """Filter the mapping to ``branches``, keeping all entries if ``branches`` is None."""
        selected = by_branch if self.branches is None else map(str, self.branches)
        return {branch: by_branch[branch] for branch in selected if branch in by_branch}


class RefreshResult(NamedTuple):
    """The years rebuilt by a refresh, and the stored years whose source files are missing."""

    rebuilt: list[str]
    vanished: list[str]


def store_treated(
    work: Workspace, register: Register, options: RunOptions = RunOptions()
) -> BranchTable:
    """Incrementally update a register's treated table from its source files.

    Malformed lines in person and employer files are quarantined in ``<register>/malformed_lines``.
    """
    table = work.stage(register, TREATED)
    branch_sources = work.lineage.feeding(register, table)

    def get_sources(branches: Collection[str]) -> list[Source]:
        required = {source for branch in branches for source in branch_sources[branch]}
        return [
            source for source in work.inputs.sources(register) if source in required
        ]

    _report_orphaned_branches(table, branch_sources)
    inputs = work.lineage.treated_inputs(register, branch_sources)
    try:
        _build_branches(
            table,
            inputs,
            lambda selected: work.treated(register, get_sources(selected)),
            options,
        )
    finally:
        up_to_date = table.finished().keys() & options.chosen(
            branch_sources
        ).keys() - table.stale(inputs)
        _quarantine_malformed_lines(work, register, get_sources(up_to_date))
    return table


def prepare_matching(
    work: Workspace, registers: Sequence[Register], matching: str
) -> None:
    """Materialize the geocoding lookup tables. Can run concurrently with the treated stage."""
    if matching == EXACT:
        work.prepare_geocoding(*registers)
    else:
        run_concurrently(work.spark, lambda: work.street_pages, lambda: work.cep_homes)


def build_tolerant_matcher(
    work: Workspace, register: Register, matching: str
) -> TolerantMatcher:
    """Build a tolerant matcher, using the register's stored spelling rules in 'learned' mode."""

    def fix_spelling(fields: DataFrame) -> DataFrame:
        rules = work.versioned(SPELLING_RULES_PATH).read()
        tagged = fields.withColumn("register", lit(register.name))
        return spelling.apply_rules(
            spelling.apply_rules(tagged, "rua", rules), "bairro", rules
        )

    return TolerantMatcher(
        work.geocoder, work.cep_homes, fix_spelling if matching == LEARNED else None
    )


def geolocated_rows(
    work: Workspace,
    register: Register,
    branches: Sequence[str],
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Geocode branches of the treated table, replacing addresses with coordinates and cell ids.

    If the write takes several steps and matching requires a shuffle, the points are first
    materialized by branch to avoid reshuffling the gazetteer in every step.
    """
    treated = work.stage(register, TREATED).read(branches)
    keep_cols = [register.id, *register.partition_by]
    if options.matching == EXACT:
        points = work.locate(register, treated, keep_cols)
        if register.cache or work.geocoder.shuffles:
            is_multi_step = len(branches) > (options.per_step or len(branches))
            if is_multi_step:
                points = materialize(points, register.partition_by, compact=True)
            elif not work.geocoder.shuffles:
                points = rebalance_by(points, register.partition_by)
    else:
        matcher = build_tolerant_matcher(work, register, options.matching)
        points = apply_matcher(
            treated, matcher, register.address, register.is_standard, keep_cols
        )
        points = rebalance_if_small(points, register.partition_by)
    return with_cells(points, options.grid or register.grid)


def store_geolocated(
    work: Workspace, register: Register, options: RunOptions = RunOptions()
) -> BranchTable:
    """Incrementally update a register's geolocated table from its completed treated branches."""
    options = replace(options, per_step=options.per_step or register.per_step)
    table = options.table_of(work, register, GEOLOCATED)
    grid = options.grid or register.grid
    rules = work.versioned(SPELLING_RULES_PATH)
    if options.matching == LEARNED and not rules.exists:
        raise FileNotFoundError(
            f"first run the job learn_spelling_rules into {work.path()}"
        )
    rules_version = {"rules": rules.next_version} if options.matching == LEARNED else {}
    inputs = options.chosen(work.geolocated_inputs(register, grid, **rules_version))
    stale_branches = list(inputs) if options.force else table.stale(inputs)
    get_df = cache(partial(geolocated_rows, work, register, stale_branches, options))
    with scratch_scope():
        _build_branches(table, inputs, lambda _: get_df(), options)
    return table


def refresh_from_listing(
    table: BranchTable,
    df: DataFrame,
    sources: DataFrame,
    listing: DataFrame,
    options: RunOptions = RunOptions(),
) -> RefreshResult:
    """Rebuild from ``df`` the years whose source files have changed since the last build.

    Use this when deliveries are described by a ``listing`` (file_path, size_bytes, modified_at)
    rather than discovered by a directory scan. ``sources`` holds the register's catalog entries.
    A year with no files is reported and left unchanged.
    """
    file_cols = ("file_path", "size_bytes", "modified_at")
    matched_files = (
        match_files_to_sources(listing, sources).select("ano", *file_cols).distinct()
    )
    year_versions = (
        matched_files.groupBy("ano").agg(*file_version_aggs(*file_cols)).collect()
    )
    inputs = {str(year): FileSetVersion(*version) for year, *version in year_versions}
    orphaned = _report_orphaned_branches(table, inputs)
    return RefreshResult(
        _build_branches(table, inputs, lambda _: df, options), orphaned
    )


def run_all_registers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registers: Sequence[str] = tuple(REGISTERS),
    stages: Sequence[str] = STAGES,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Build the requested stages for each register and return their manifest.

    Registers run concurrently, and a failure in one doesn't stop the others. Delivered files that
    match no expected source are logged as a warning and listed in the run record.
    """
    for requested, allowed in ((registers, REGISTERS), (stages, STAGES)):
        if not requested or not set(requested) <= set(allowed):
            raise ValueError(f"choose from {list(allowed)}, not {list(requested)}")
    treats_census = CENSUS_ADDRESS.name in registers and TREATED in stages
    work = Workspace(
        spark, data_dir, out_dir, options.scope, spare_broken_census=treats_census
    )
    selected = [REGISTERS[name] for name in dict.fromkeys(registers)]
    unexpected_files = [
        path for register in selected for path in work.inputs.unexpected(register)
    ]
    if unexpected_files:
        logger.warning(
            "%s belong to no expected source, and aren't read", unexpected_files
        )
    _record_run(work, registers, stages, options, unexpected_files)
    prep_tasks = [
        partial(store_treated, work, r, options) for r in selected if TREATED in stages
    ]
    if GEOLOCATED in stages:
        prep_tasks.append(partial(prepare_matching, work, selected, options.matching))
    try:
        run_concurrently(spark, *prep_tasks)
    finally:
        if GEOLOCATED in stages:
            ready = [
                r
                for r in selected
                if TREATED not in stages or work.stage(r, TREATED).exists
            ]
            run_concurrently(
                spark, *(partial(store_geolocated, work, r, options) for r in ready)
            )
    return manifest(work, selected, stages, options)


def resume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Resume the latest run in ``out_dir`` with its recorded settings, completing all branches."""
    folder = Folder(spark, f"{out_dir}/{_RUNS_FOLDER}")
    runs = folder.names()
    if not runs:
        raise FileNotFoundError(f"no run has been started in {out_dir}")
    run = json.loads(folder.read_text(runs[-1]))
    overrides = {
        "branches": None,
        "force": False,
        "scope": Scope(**run["options"]["scope"]),
    }
    run_args = run["registers"], run["stages"], RunOptions(**run["options"] | overrides)
    return run_all_registers(spark, run["data_dir"], out_dir, *run_args)


def run_log(
    work: Workspace, registers: Collection[Register] = REGISTERS.values()
) -> DataFrame:
    """Return every branch attempt across stages, with status, path, size, duration and error."""

    def list_stages(register: Register) -> list[str]:
        dir_names = Folder(work.spark, work.path(register.name)).names()
        return [TREATED, *(name for name in dir_names if name.startswith(GEOLOCATED))]

    return union_all(
        work.stage(register, stage)
        .log()
        .select(lit(register.name).alias("register"), lit(stage).alias("stage"), "*")
        for register in registers
        for stage in list_stages(register)
    )


def read_all_geolocated(work: Workspace, options: RunOptions) -> DataFrame:
    """Union all geolocated tables, with common ``register``, ``branch`` and ``id`` columns."""

    def read_register(register: Register) -> DataFrame:
        table = options.table_of(work, register, GEOLOCATED)
        df = table.read()
        return df.select(
            lit(register.name).alias("register"),
            table.label().alias("branch"),
            col(register.id).cast("string").alias("id"),
            *df.drop(register.id, *register.partition_by).columns,
        )

    return union_all(map(read_register, REGISTERS.values()))


def manifest(
    work: Workspace,
    registers: Collection[Register],
    stages: Sequence[str],
    options: RunOptions,
) -> DataFrame:
    """Count the total and geocoded rows in the files of each completed, non-empty branch."""

    def read_stage(register: Register, stage: str) -> DataFrame:
        table = options.table_of(work, register, stage)
        is_located = col("lon").isNotNull() if stage == GEOLOCATED else lit(None)
        return table.read().select(
            lit(register.name).alias("register"),
            lit(stage).alias("stage"),
            table.label().alias("branch"),
            is_located.cast("int").alias("is_located"),
        )

    return (
        union_all(
            read_stage(register, stage)
            for register in registers
            for stage in set(stages)
        )
        .groupBy("register", "stage", "branch")
        .agg(count("*").alias("n_rows"), F.sum("is_located").alias("n_located"))
    )


def _build_branches(
    table: BranchTable,
    inputs: Mapping[str, object],
    build_df: Callable[[Sequence[str]], DataFrame],
    options: RunOptions,
) -> list[str]:
    audit_cols = {options.run_column: lit(table.next_run)} if options.run_column else {}

    def build_with_run_id(branches: Sequence[str]) -> DataFrame:
        return build_df(branches).withColumns(audit_cols)

    return table.build(
        options.chosen(inputs), build_with_run_id, options.per_step, options.force
    )


def _quarantine_malformed_lines(
    work: Workspace, register: Register, sources: Sequence[Source]
) -> None:
    """Write the malformed lines in each CSV source's latest version, one partition per source."""
    by_name = {
        source.path.rpartition("/")[2]: source
        for source in filter(is_checked_csv, sources)
    }

    def read_malformed(names: Sequence[str]) -> DataFrame:
        return union_all(
            read_validated_lines(work.spark, work.inputs.folder.root, by_name[name])
            .filter(col("reason").isNotNull())
            .select("file_path", "raw_line", "reason", lit(name).alias("source"))
            for name in names
        )

    if by_name:
        path = work.path(f"{register.name}/{MALFORMED_LINES}")
        table = BranchTable(work.spark, path, ["source"])
        versions = work.inputs.sources(register)
        rebuilt = table.build(
            {name: versions[by_name[name]] for name in by_name}, read_malformed
        )
        if rebuilt and (n_malformed := table.read(rebuilt).count()):
            logger.warning("%d malformed lines were set aside in %s", n_malformed, path)


def _report_orphaned_branches(table: BranchTable, inputs: Collection[str]) -> list[str]:
    orphaned = sorted(table.finished().keys() - inputs)
    if orphaned:
        logger.warning(
            "%s keeps the branches %s, whose source has vanished", table.path, orphaned
        )
    return orphaned


def _record_run(
    work: Workspace,
    registers: Sequence[str],
    stages: Sequence[str],
    options: RunOptions,
    unexpected_files: Sequence[str],
) -> None:
    settings = {
        "data_dir": work.inputs.folder.root,
        "registers": registers,
        "stages": stages,
    }
    record = {
        **settings,
        "options": asdict(options),
        "unexpected_files": unexpected_files,
    }
    record_json = json.dumps(record, default=list)
    folder = Folder(work.spark, work.path(_RUNS_FOLDER))
    runs = folder.names()
    if not runs or folder.read_text(runs[-1]) != record_json:
        folder.write_text(f"{len(runs) + 1:08d}.json", record_json)
