"""Test that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from doorgrid.plans import (
    curation,
    curation_sql,
    fields,
    fields_sql,
    geocoding,
    geocoding_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    registers,
    registers_sql,
    rules_sql,
    spatial,
    spatial_sql,
    stages,
    stages_sql,
)
from doorgrid.streaming import updates, updates_sql
from tests.support import assert_same_table, run_sql, validate_and_drop_h3

REFERENCE_SQL = {
    curation.cep_directory: curation_sql.CEP_DIRECTORY,
    curation.repair_person_addresses: curation_sql.REPAIRED_PERSONS,
    curation.backfill_establishment_bairro: curation_sql.BACKFILLED_BAIRROS,
    curation.establishments_at_homes: curation_sql.SHARED_DOORS,
    curation.street_variant_clusters: curation_sql.STREET_VARIANTS,
    curation.approx_similar_addresses: curation_sql.ALL_SIMILAR_LINES,
    fields.standardize_text: fields_sql.STANDARD_TEXTS,
    fields.standardize_cep: fields_sql.STANDARD_CEPS,
    fields.standardize_number: fields_sql.STANDARD_NUMBERS,
    fields.lookup_state: fields_sql.PERSON_STATES,
    fields.lookup_muni: fields_sql.PERSON_MUNICIPALITIES,
    fields.standardize_address: fields_sql.STANDARD_ADDRESSES,
    fields.split_street_line: fields_sql.SPLIT_LINES,
    fields.expand_abbreviations: fields_sql.EXPANDED_LINES,
    geocoding.geocode_facility: geocoding_sql.GEOCODED_FACILITIES,
    geocoding.geocode_establishment_trial: geocoding_sql.GEOCODED_TRIAL,
    geocoding.gazetteer_build: rules_sql.GAZETTEER,
    geocoding.geocode_tiered: geocoding_sql.GEOCODED_PERSON_ADDRESSES,
    geocoding.geocode_cache_misses: geocoding_sql.CACHE_MISSES,
    geocoding.geocode_cache_upsert: geocoding_sql.MAINTAINED_CACHE,
    geocoding.geocode_fuzzy_street: geocoding_sql.CLOSEST_STREETS,
    geocoding.geocode_corrected: geocoding_sql.CORRECTED_ESTABLISHMENTS,
    geocoding.geocode_interpolated: geocoding_sql.INTERPOLATED_NUMBERS,
    geocoding.reverse_geocode: geocoding_sql.NEAREST_CENSUS_ADDRESSES,
    geocoding.address_book: geocoding_sql.ADDRESS_BOOK,
    history.family_address_spells: history_sql.ADDRESS_SPELLS,
    history.family_moves: history_sql.FAMILY_MOVES,
    history.migration_flows: history_sql.MIGRATION_FLOWS,
    history.establishment_turnover: history_sql.ESTABLISHMENT_TURNOVER,
    history.school_best_location: history_sql.BEST_SCHOOL_LOCATIONS,
    history.merge_person_updates: history_sql.MERGED_PERSONS,
    history.cell_family_change: history_sql.CELL_CHANGES,
    ingest.preprocess_facility: ingest_sql.FACILITY_ADDRESSES,
    ingest.prepare_establishment_trial: ingest_sql.TRIAL_ESTABLISHMENTS,
    ingest.changed_sources: ingest_sql.SOURCE_CHANGES,
    ingest.source_catalog: ingest_sql.EXPECTED_SOURCES,
    ingest.batch_plan: ingest_sql.PERSON_BATCHES,
    ingest.read_school_csv: ingest_sql.PARSED_SCHOOL_LINES,
    ingest.validate_person_rows: ingest_sql.DEFECTIVE_PERSONS,
    quality.match_rate_report: quality_sql.MATCH_RATES,
    quality.field_completeness: quality_sql.FIELD_PROFILE,
    quality.repeated_id_audit: quality_sql.DUPLICATE_IDS,
    quality.unmatched_street_ranking: quality_sql.TOP_UNKNOWN_STREETS,
    quality.geocode_position_error: quality_sql.POSITION_ERRORS,
    quality.cell_accuracy: quality_sql.CELL_AGREEMENT,
    quality.geocode_review_accuracy: quality_sql.REVIEW_SCORES,
    quality.geocode_cache_drift: quality_sql.CACHE_DRIFT,
    quality.point_in_municipality: quality_sql.CONTAINING_MUNICIPALITIES,
    quality.census_point_outliers: quality_sql.POINT_OUTLIERS,
    registers.treat_family: registers_sql.TREATED_FAMILIES,
    registers.treat_establishment: registers_sql.TREATED_ESTABLISHMENTS,
    registers.treat_person: registers_sql.TREATED_PERSONS,
    registers.treat_school: registers_sql.TREATED_SCHOOLS,
    registers.treat_census_address: registers_sql.TREATED_CENSUS_ADDRESSES,
    registers.geolocate_family: registers_sql.GEOLOCATED_FAMILIES,
    registers.geolocate_establishment: registers_sql.GEOLOCATED_ESTABLISHMENTS,
    registers.geolocate_person: registers_sql.GEOLOCATED_PERSONS,
    registers.geolocate_school: registers_sql.GEOLOCATED_SCHOOLS,
    registers.geolocate_census_address: registers_sql.GEOLOCATED_CENSUS_ADDRESSES,
    registers.geolocate_registers_tolerant: geocoding_sql.TOLERANT_LOCATIONS,
    spatial.cell_ids: spatial_sql.CENSUS_CELLS,
    spatial.opportunity_grid: spatial_sql.OPPORTUNITIES,
    spatial.nearest_school: spatial_sql.NEAREST_SCHOOLS,
    spatial.health_within_radius: spatial_sql.HEALTH_UNITS_NEARBY,
    spatial.school_access_ratio: spatial_sql.SCHOOL_SHARES,
    spatial.protected_cell_release: spatial_sql.PROTECTED_COUNTS,
    spatial.municipality_cell_cover: spatial_sql.MUNICIPALITY_COVER,
    spatial.export_cell_polygons: spatial_sql.CELL_CORNERS,
    spatial.settlement_clusters: spatial_sql.SETTLEMENTS,
    spatial.school_hop_distance: spatial_sql.SCHOOL_HOPS,
    spatial.business_districts: spatial_sql.BUSINESS_DISTRICTS,
    stages.run_all_registers: stages_sql.MANIFEST,
    updates.stream_geolocate_updates: updates_sql.GEOLOCATED_UPDATES,
    updates.stream_current_address: updates_sql.CURRENT_ADDRESSES,
    updates.stream_daily_match_rate: updates_sql.DAILY_MATCH_RATES,
    updates.stream_new_addresses: updates_sql.NEW_ADDRESSES,
    updates.stream_municipality_moves: updates_sql.MUNICIPALITY_MOVES,
    updates.stream_cell_population: updates_sql.CELL_POPULATION,
}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield a future per selected job on one input. Small jobs mostly wait, so run concurrently."""
    items = (item for item in request.session.items if item.module is request.module)
    selected_jobs = dict.fromkeys(item.callspec.params["job"] for item in items)

    def run_job(job):
        return validate_and_drop_h3(job(spark, data_dir)).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(results, data_dir, job):
    assert_same_table(results[job].result(), run_sql(data_dir, REFERENCE_SQL[job]))
