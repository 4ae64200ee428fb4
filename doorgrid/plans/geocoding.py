"""Geocoding jobs: gazetteer builds, cache maintenance and match refinement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2

from doorgrid.concurrency import run_concurrently
from doorgrid.functions.geo import is_valid_point
from doorgrid.functions.text import serialize_row, standardize_cep
from doorgrid.operators import refine
from doorgrid.operators.cache import CACHE_KEY, find_cache_misses, build_cache_requests
from doorgrid.operators.candidates import score_candidates
from doorgrid.operators.editions import LocatedAddresses
from doorgrid.operators.gazetteer import gazetteer_by_level, usable_addresses
from doorgrid.operators.geocode import LOCATION
from doorgrid.operators.joins import union_all
from doorgrid.operators.nearby import with_nearest
from doorgrid.operators.treat import TRIAL_ADDRESS, prepare_trial
from doorgrid.registers import (
    ADDRESS,
    CENSUS_ADDRESS,
    ESTABLISHMENT,
    ESTABLISHMENT_CACHE,
    FACILITY_CACHE,
    FAMILY,
    PERSON,
    SCHOOL,
    SCHOOL_CACHE,
)
from doorgrid.sources.facilities import FACILITY_ADDRESS
from doorgrid.storage.scratch import materialize
from doorgrid.workspace import Workspace

REVERSE_GEOCODE_RADIUS_M = 500

_ADDRESS_REGISTERS = (FAMILY, ESTABLISHMENT, PERSON, SCHOOL)


def gazetteer_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the gazetteer. Later jobs with the same ``out_dir`` reuse it."""
    return gazetteer_by_level(Workspace(spark, data_dir, out_dir).gazetteer)


def geocode_tiered(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode each distinct person address and include the ID of the matched census address."""
    workspace = Workspace(spark, data_dir, out_dir)
    addresses = (
        workspace.addresses(PERSON).groupBy(*ADDRESS).agg(count("*").alias("n_rows"))
    )
    return workspace.geocoder.geocode_each(addresses, is_standard=True).select(
        *ADDRESS,
        "n_rows",
        "nivel",
        col("matched_address").alias("code_address"),
        "lon",
        "lat",
    )


def address_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated, geocoded addresses of four registers with per-register row counts.

    ``address_id`` is a hash of the five address fields, so it is stable across runs.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    register_counts = [
        count_if(col("register") == r.name).alias(f"n_{r.name}")
        for r in _ADDRESS_REGISTERS
    ]
    addresses = (
        workspace.stacked(*_ADDRESS_REGISTERS)
        .groupBy(*ADDRESS)
        .agg(
            *register_counts,
            F.min("ano").alias("first_ano"),
            F.max("ano").alias("last_ano"),
        )
    )
    address_id = sha2(serialize_row(*ADDRESS), 256).alias("address_id")
    geocoded = workspace.geocoder.geocode_each(addresses, is_standard=True)
    geocoded_with_id = geocoded.select(address_id, *addresses.columns, *LOCATION)
    return workspace.versioned("address_book").replace(geocoded_with_id)


def follow_census_edition(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Incrementally geocode four registers against a census edition and report location changes.

    The first run writes the distinct addresses. Later runs re-geocode only those that could be
    affected by changes between editions. ``census`` defaults to the edition in the input data.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tables = (
        workspace.versioned(f"located_addresses/{name}")
        for name in ("table", "gazetteer")
    )
    located_addresses = LocatedAddresses(*tables, workspace.places)
    edition = workspace.inputs.register(CENSUS_ADDRESS) if census is None else census
    located_addresses.update(
        usable_addresses(edition, workspace.places.municipalities),
        lambda: workspace.stacked(*_ADDRESS_REGISTERS)
        .groupBy(*ADDRESS)
        .agg(count("*").alias("n_rows")),
    )
    return located_addresses.read()


def geocode_facility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode the health facilities using their cache, keeping their address columns."""
    return Workspace(spark, data_dir, out_dir).located_facilities()


def geocode_establishment_trial(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode the minimally preprocessed 2019 employer register using its cache."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.cache.geocode(
        _load_trial(workspace), ESTABLISHMENT_CACHE, TRIAL_ADDRESS
    )


def geocode_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct addresses missing from the input caches, to geocode on the next run."""
    workspace = Workspace(spark, data_dir)
    return find_cache_misses(
        _collect_cache_requests(workspace), workspace.inputs.table("geocode_cache")
    )


def geocode_cache_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the stored cache: keep valid entries, retry failed ones and insert missing ones."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.cache.upsert(_collect_cache_requests(workspace)).select(
        *CACHE_KEY, *LOCATION, "action"
    )


def geocode_fuzzy_street(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match unknown streets in the person register to census streets.

    Candidates must be in the same municipality and within an edit distance of two.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return refine.find_closest_streets(
        workspace.match_fields(PERSON), workspace.gazetteer
    )


def geocode_corrected(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode every establishment after correcting abbreviated and misspelled street names."""
    workspace = Workspace(spark, data_dir, out_dir)
    fields_df, geocoder = run_concurrently(
        spark,
        lambda: materialize(workspace.match_fields(ESTABLISHMENT, "id_estab", "ano")),
        lambda: workspace.geocoder,
    )
    corrected = refine.with_corrected_streets(fields_df, geocoder.gazetteer)
    return geocoder.match(corrected).select("id_estab", "ano", "correction", *LOCATION)


def geocode_interpolated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interpolate coordinates for unknown house numbers in the family register.

    Only known numbers on the same side of the street are used as reference points.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return refine.interpolate_numbers(
        workspace.match_fields(FAMILY), workspace.gazetteer
    )


def geocode_scored_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return ranked census candidates with score and status for each distinct employer address."""
    workspace = Workspace(spark, data_dir, out_dir)
    addresses = (
        workspace.stacked(ESTABLISHMENT)
        .groupBy(*ADDRESS)
        .agg(count("*").alias("n_rows"))
    )
    geocoder, cep_lookup = run_concurrently(
        spark, lambda: workspace.geocoder, lambda: workspace.cep_homes
    )
    return score_candidates(addresses, geocoder, cep_lookup)


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest census address within 500 metres of each cached point, if any."""
    inputs = Workspace(spark, data_dir).inputs
    cached = (
        inputs.table("geocode_cache")
        .filter(is_valid_point())
        .select("entry_id", "lon", "lat")
    )
    census = inputs.register(CENSUS_ADDRESS, spread=False)
    nearest = with_nearest(
        cached, census, "code_address", within_m=REVERSE_GEOCODE_RADIUS_M
    )
    return nearest.join(
        census.select("code_address", "cep"), "code_address", "left"
    ).select(
        "entry_id", "code_address", standardize_cep("cep").alias("cep"), "distance_m"
    )


def _load_trial(workspace: Workspace) -> DataFrame:
    return prepare_trial(
        workspace.inputs.register(ESTABLISHMENT, spread=False), workspace.places
    )


def _collect_cache_requests(workspace: Workspace) -> DataFrame:
    return union_all(
        [
            build_cache_requests(SCHOOL_CACHE, workspace.addresses(SCHOOL)),
            build_cache_requests(
                FACILITY_CACHE, workspace.facilities(), FACILITY_ADDRESS
            ),
            build_cache_requests(
                ESTABLISHMENT_CACHE, _load_trial(workspace), TRIAL_ADDRESS
            ),
        ]
    )
