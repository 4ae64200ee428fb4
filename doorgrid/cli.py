"""The command line: ``python -m doorgrid --help``."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from doorgrid.lineage import EXACT, MATCHINGS
from doorgrid.plans import (
    curation,
    fields,
    geocoding,
    history,
    ingest,
    models,
    quality,
    registers,
    spatial,
    stages,
)
from doorgrid.registers import (
    EQUAL_AREA,
    GRIDS,
    PERSON_BATCHES,
    REGISTERS,
    AddressColumns,
    Scope,
)
from doorgrid.session import build_session
from doorgrid.streaming import families, updates
from doorgrid.workspace import Workspace

_JOB_MODULES = (
    registers,
    ingest,
    fields,
    geocoding,
    quality,
    curation,
    history,
    spatial,
    models,
    families,
    updates,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the job modules that takes a session and an input folder."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    if args.command is None:
        for name, job in discover_jobs().items():
            print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")
    else:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Treat and geolocate registers, and print the manifest."""
    years = {name: (int(first), int(last)) for name, first, last in args.years}
    options = stages.RunOptions(
        args.branches,
        args.per_step,
        grid=args.grid,
        force=args.force,
        matching=args.matching,
        scope=Scope(years, args.batches),
    )
    choice = (args.registers, args.stages, options)
    _print_report(stages.run_all_registers(spark, args.input, args.output, *choice))


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish the latest run into the output folder."""
    _print_report(stages.resume(spark, args.output))


def _log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print every attempt at a branch, with its size, duration and error."""
    _print_report(stages.run_log(Workspace(spark, args.output, args.output)))


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job and store its result. Rows may be personal, so they are never printed."""
    job = discover_jobs()[args.name]
    takes_output = "out_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.input, args.output) if takes_output else job(spark, args.input)
    )
    _store(Workspace(spark, args.input, args.output), args.name, result)


def _geocode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a point and cell ids to any Parquet table of addresses."""
    work = Workspace(spark, args.input, args.output)
    address = AddressColumns(
        *(getattr(args, field) for field in AddressColumns._fields)
    )
    rows = spark.read.parquet(args.table)
    _store(work, "geocode", work.geolocate(rows, address, args.cache, args.grid))


def _print_report(report: DataFrame) -> None:
    """Print all rows in order as tab-separated values, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report.columns)
    writer.writerows(report.orderBy(*report.columns).toLocalIterator())


def _store(work: Workspace, name: str, result: DataFrame) -> None:
    table = work.versioned(f"results/{name}")
    table.replace(result)
    print(*table.live_paths())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorgrid")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="Name and describe every job.").set_defaults(
        command=None
    )

    def add(command: Callable, reads_input: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        added.set_defaults(command=command)
        if reads_input:
            added.add_argument(
                "--input", required=True, help="folder of tables and deliveries"
            )
        added.add_argument(
            "--output", required=True, help="folder for everything that is stored"
        )
        return added

    run, geocode = add(_run), add(_geocode)
    add(_resume, reads_input=False)
    add(_log, reads_input=False)
    add(_job).add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the 'list' command"
    )

    run.add_argument(
        "--registers", nargs="+", choices=REGISTERS, default=list(REGISTERS)
    )
    run.add_argument(
        "--stages", nargs="+", choices=stages.STAGES, default=stages.STAGES
    )
    run.add_argument(
        "--branches", nargs="+", help="years, batches or year/state labels"
    )
    run.add_argument("--per-step", type=int, help="branches per Spark job")
    run.add_argument(
        "--batches", type=int, default=PERSON_BATCHES, help="batches of persons"
    )
    run.add_argument(
        "--years",
        nargs=3,
        action="append",
        default=[],
        metavar=("REGISTER", "FIRST", "LAST"),
    )
    run.add_argument("--grid", choices=GRIDS, help="by default each register's own")
    run.add_argument("--matching", choices=MATCHINGS, default=EXACT)
    run.add_argument(
        "--force", action="store_true", help="also rewrite unchanged branches"
    )

    geocode.add_argument("table", help="Parquet file or folder")
    geocode.add_argument("--cache", help="name of the geocode cache to use and extend")
    for flag, field in zip(
        ("line", "bairro", "cep", "city", "state"), AddressColumns._fields
    ):
        geocode.add_argument(f"--{flag}", dest=field, metavar="COLUMN")
    geocode.add_argument("--grid", choices=GRIDS, default=EQUAL_AREA)
    return parser
