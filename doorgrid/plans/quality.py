"""Data quality and accuracy reports for the registers, the geocoder and the census points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorgrid.analysis import accuracy, quality, sizing
from doorgrid.concurrency import run_concurrently
from doorgrid.lineage import EXACT, TOLERANT
from doorgrid.operators.cache import get_latest_entries
from doorgrid.operators.tolerant import TolerantMatcher
from doorgrid.plans.fields import RAW_FIELDS, load_raw_and_standardized
from doorgrid.registers import CENSUS_ADDRESS, ESTABLISHMENT, FAMILY, PERSON, SCHOOL
from doorgrid.storage.scratch import materialize
from doorgrid.workspace import Workspace

_UNCACHED_REGISTERS = (FAMILY, ESTABLISHMENT, PERSON)


def match_rate_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the share of rows at each match level per register, year and state."""
    workspace = Workspace(spark, data_dir, out_dir)
    group_columns = ["register", "ano", "estado"]
    schools = workspace.located(SCHOOL).withColumn("register", lit(SCHOOL.name))
    uncached = workspace.geocoder.geocode(
        workspace.stacked(*_UNCACHED_REGISTERS), is_standard=True
    )
    geocoded = uncached.select(*group_columns, "nivel").union(
        schools.select(*group_columns, "nivel")
    )
    return quality.compute_match_rates(geocoded, group_columns)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, rejected and distinct values of each address field, by register and year."""
    addresses = load_raw_and_standardized(Workspace(spark, data_dir))
    return quality.compute_completeness(addresses, RAW_FIELDS, ["register", "ano"])


def repeated_id_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find duplicate ids per register and year, and report whether their addresses conflict."""
    return quality.find_duplicate_ids(
        Workspace(spark, data_dir, out_dir).stacked(*_UNCACHED_REGISTERS)
    )


def unmatched_street_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each municipality's ten most common employer streets missing from the gazetteer."""
    workspace = Workspace(spark, data_dir, out_dir)
    match_fields = workspace.match_fields(ESTABLISHMENT, "id_estab", "ano")
    return quality.rank_unknown_streets(match_fields, workspace.gazetteer)


def review_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Draw a deterministic sample of twenty persons per state and match level for manual review."""
    workspace = Workspace(spark, data_dir, out_dir)
    geocoded = workspace.locate(PERSON, workspace.person_addresses())
    return quality.stratified_sample(geocoded, "file_offset", ["estado", "nivel"])


def geocode_review_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate exact and tolerant matching against manually confirmed address matches."""
    workspace = Workspace(spark, data_dir, out_dir)
    addresses, geocoder, cep_lookup = run_concurrently(
        spark,
        lambda: materialize(workspace.usable_addresses()),
        lambda: workspace.geocoder,
        lambda: workspace.cep_homes,
    )
    cases = accuracy.get_confirmed_cases(
        workspace.inputs.table("match_reviews"), addresses, workspace.places
    )
    matchers = {EXACT: geocoder, TOLERANT: TolerantMatcher(geocoder, cep_lookup)}
    return accuracy.evaluate_matchers(materialize(cases), addresses, matchers)


def geocode_position_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out geocoding error in metres for each census address."""
    errors = accuracy.compute_position_errors(
        Workspace(spark, data_dir).usable_addresses()
    )
    return errors.select(
        "code_address", "code_state", "nivel", "matched_address", "error_m"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper error quantiles per match level, by state and nationwide."""
    return accuracy.compute_error_quantiles(geocode_position_error(spark, data_dir))


def cell_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of addresses placed in the correct cell, by match level and resolution."""
    errors = accuracy.compute_position_errors(
        Workspace(spark, data_dir).usable_addresses()
    )
    return accuracy.compute_cell_agreement(errors)


def geocode_cache_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the latest entries in the input cache with fresh geocoding results."""
    workspace = Workspace(spark, data_dir, out_dir)
    return accuracy.detect_cache_drift(
        get_latest_entries(workspace.inputs.table("geocode_cache")), workspace.geocoder
    )


def point_in_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the municipality containing each census point and compare it with the declared one."""
    workspace = Workspace(spark, data_dir)
    return accuracy.check_municipalities(
        workspace.inputs.register(CENSUS_ADDRESS), workspace.boundaries()
    )


def census_point_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find census points that lie far from the other points on their street."""
    return accuracy.find_point_outliers(Workspace(spark, data_dir).usable_addresses())


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct addresses by register and year, to size geocoding jobs and the cache."""
    return sizing.count_distinct_addresses(
        Workspace(spark, data_dir, out_dir).stacked(*_UNCACHED_REGISTERS)
    )


def approx_cache_reuse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate yearly cache hits for employer addresses, assuming all earlier years are cached."""
    addresses = Workspace(spark, data_dir, out_dir).stacked(ESTABLISHMENT)
    return sizing.estimate_cache_reuse(addresses).drop("register")


def approx_crowded_doors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find addresses shared by at least 0.1% of all persons, which skew per-cell counts."""
    return sizing.find_frequent_addresses(
        Workspace(spark, data_dir, out_dir).match_fields(PERSON)
    )
