"""One job per register and stage. Each writes partitioned output and returns the stored rows.

The ``options`` are passed to ``RunOptions``. For example, ``branches`` limits a job to specific
partitions (years, batches or year/state labels), and every register can be geolocated on any
``grid`` and with any ``matching`` mode.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from doorgrid.concurrency import run_concurrently
from doorgrid.lineage import LEARNED, TOLERANT
from doorgrid.operators.joins import union_all
from doorgrid.plans.models import learn_spelling_rules
from doorgrid.plans.stages import (
    RunOptions,
    read_all_geolocated,
    prepare_matching,
    run_all_registers,
    store_geolocated,
    store_treated,
)
from doorgrid.registers import (
    CENSUS_ADDRESS,
    ESTABLISHMENT,
    FAMILY,
    H3,
    PERSON,
    SCHOOL,
    Register,
)
from doorgrid.storage.scratch import create_scratch_folder
from doorgrid.workspace import Workspace


def treat_family(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Standardize the family register and build its street lines, partitioned by year."""
    return _treat(spark, data_dir, out_dir, FAMILY, RunOptions(**options))


def treat_establishment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Standardize the employer register across format and schema changes, partitioned by year."""
    return _treat(spark, data_dir, out_dir, ESTABLISHMENT, RunOptions(**options))


def treat_person(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Standardize the person register and remove placeholder values, in consecutive batches."""
    return _treat(spark, data_dir, out_dir, PERSON, RunOptions(**options))


def treat_school(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Standardize the parseable lines of the school census, partitioned by year."""
    return _treat(spark, data_dir, out_dir, SCHOOL, RunOptions(**options))


def treat_census_address(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Build census street lines, place names and postal codes, partitioned by year and state."""
    return _treat(spark, data_dir, out_dir, CENSUS_ADDRESS, RunOptions(**options))


def geolocate_family(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Replace family addresses with coordinates and cell ids on both grids, partitioned by year."""
    return _geolocate(spark, data_dir, out_dir, FAMILY, RunOptions(**options))


def geolocate_family_h3(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Replace family addresses with coordinates and H3 ids, for joins with H3-indexed data."""
    return geolocate_family(spark, data_dir, out_dir, grid=H3, **options)


def geolocate_establishment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Replace establishment addresses with coordinates and cell ids, partitioned by year."""
    return _geolocate(spark, data_dir, out_dir, ESTABLISHMENT, RunOptions(**options))


def geolocate_person(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Replace person addresses with coordinates and cell ids, writing a few batches at a time."""
    return _geolocate(spark, data_dir, out_dir, PERSON, RunOptions(**options))


def geolocate_person_h3(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Replace person addresses with coordinates and H3 ids, writing to a separate table."""
    return geolocate_person(spark, data_dir, out_dir, grid=H3, **options)


def geolocate_school(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Replace school addresses with coordinates and cell ids by year, using the school cache."""
    return _geolocate(spark, data_dir, out_dir, SCHOOL, RunOptions(**options))


def geolocate_census_address(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Geocode census addresses from text alone and add cell ids, partitioned by year and state."""
    return _geolocate(spark, data_dir, out_dir, CENSUS_ADDRESS, RunOptions(**options))


def geolocate_registers_tolerant(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Geolocate all five registers with H3 ids, correcting errors that prevent a street match.

    See ``TolerantMatcher`` for the corrections. No cache is used, and the exact-match tables are
    left unchanged. ``code_address`` identifies the matched census address.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    run_options = RunOptions(**{"grid": H3, "matching": TOLERANT, **options})
    run_all_registers(spark, data_dir, out_dir, options=run_options)
    geolocated = read_all_geolocated(Workspace(spark, data_dir, out_dir), run_options)
    return geolocated.withColumnRenamed("matched_address", "code_address")


def learned_matching_gains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn spelling rules for three registers, geolocate with them and compare match levels.

    Returns row counts by register, exact match level and match level with the learned rules.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    learn_spelling_rules(spark, data_dir, out_dir)
    workspace = Workspace(spark, data_dir, out_dir)
    options = RunOptions(matching=LEARNED)

    def compute_match_levels(register: Register) -> DataFrame:
        store_treated(workspace, register)
        geolocated = store_geolocated(workspace, register, options).read()
        return geolocated.select(
            lit(register.name).alias("register"), "exact_nivel", "nivel"
        )

    level_dfs = run_concurrently(
        spark,
        *(partial(compute_match_levels, r) for r in (FAMILY, ESTABLISHMENT, PERSON))
    )
    return (
        union_all(level_dfs)
        .groupBy(*level_dfs[0].columns)
        .agg(count("*").alias("n_rows"))
    )


def _treat(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    register: Register,
    options: RunOptions,
) -> DataFrame:
    workspace = Workspace(spark, data_dir, out_dir, options.scope)
    return store_treated(workspace, register, options).read()


def _geolocate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    register: Register,
    options: RunOptions,
) -> DataFrame:
    workspace = Workspace(spark, data_dir, out_dir, options.scope)
    run_concurrently(
        spark,
        lambda: store_treated(workspace, register, options),
        lambda: prepare_matching(workspace, [register], options.matching),
    )
    return store_geolocated(workspace, register, options).read()
