"""DuckDB reference queries for ``plans.geocoding``."""

from doorgrid.plans.fields_sql import with_expansion
from doorgrid.plans.ingest_sql import FACILITY_ADDRESSES, TRIAL_ESTABLISHMENTS
from doorgrid.plans.registers_sql import (
    ALL_TREATED_ADDRESSES,
    ESTABLISHMENT_ADDRESS,
    PERSON_ADDRESSES,
    THREE_REGISTERS,
    TREATED_ESTABLISHMENTS,
    TREATED_FAMILIES,
    TREATED_SCHOOLS,
)
from doorgrid.plans.rules_sql import (
    ADDRESS,
    CENSUS_POINTS,
    CURRENT_CACHE,
    GAZETTEER,
    USABLE_ADDRESSES,
    cep,
    digits,
    great_circle_distance,
    edit_distance,
    null_safe_equals,
    has_valid_coordinates,
    with_cached_location,
    with_location,
    with_match,
    with_match_fields,
    with_best_match,
)

_FACILITY_ADDRESS = "logradouro_completo, bairro, cep, municipio, uf"
_TRIAL_ADDRESS = "logradouro, bairro, cep, cidade, estado"

_PERSON_ADDRESS_COUNTS = f"""
SELECT {ADDRESS}, count(*) AS n_rows FROM ({PERSON_ADDRESSES}) GROUP BY ALL"""

GEOCODED_PERSON_ADDRESSES = f"""
SELECT {ADDRESS}, n_rows, g.nivel, g.code_address, g.lon, g.lat
FROM ({with_match(_PERSON_ADDRESS_COUNTS)})"""

ADDRESS_BOOK = with_location(
    f"""
SELECT sha256(to_json([{ADDRESS}])::VARCHAR) AS address_id, {ADDRESS},
    count(*) FILTER (register = 'family') AS n_family,
    count(*) FILTER (register = 'establishment') AS n_establishment,
    count(*) FILTER (register = 'person') AS n_person,
    count(*) FILTER (register = 'school') AS n_school, min(ano) AS first_ano, max(ano) AS last_ano
FROM ({THREE_REGISTERS} UNION ALL SELECT 'school', * FROM ({TREATED_SCHOOLS})) GROUP BY ALL"""
)

GEOCODED_FACILITIES = with_cached_location(
    FACILITY_ADDRESSES, "cnes", _FACILITY_ADDRESS
)

GEOCODED_TRIAL = with_cached_location(TRIAL_ESTABLISHMENTS, "rais", _TRIAL_ADDRESS)

CACHE_MISSES = f"""
WITH requests AS (
    SELECT 'censo_escolar' AS cache_name, {ADDRESS} FROM ({TREATED_SCHOOLS})
    UNION ALL SELECT 'cnes', {_FACILITY_ADDRESS} FROM ({FACILITY_ADDRESSES})
    UNION ALL SELECT 'rais', {_TRIAL_ADDRESS} FROM ({TRIAL_ESTABLISHMENTS}))
SELECT r.*, count(*) AS n_rows
FROM requests r ANTI JOIN geocode_cache c ON {null_safe_equals(f"cache_name, {ADDRESS}", "r", "c")}
GROUP BY ALL"""

_PENDING_REQUESTS = f"""
SELECT cache_name, {ADDRESS}, 'retried' AS action FROM ({CURRENT_CACHE}) WHERE NOT {has_valid_coordinates()}
UNION ALL SELECT cache_name, {ADDRESS}, 'inserted' FROM ({CACHE_MISSES})"""

MAINTAINED_CACHE = f"""
SELECT cache_name, {ADDRESS}, nivel, lon, lat, 'kept' AS action FROM ({CURRENT_CACHE})
WHERE {has_valid_coordinates()}
UNION ALL SELECT cache_name, {ADDRESS}, nivel, lon, lat, action FROM ({with_location(_PENDING_REQUESTS)})"""

PERSON_STREETS = f"""
SELECT f.code_muni, f.rua, count(*) AS n_rows FROM ({with_match_fields(PERSON_ADDRESSES)})
WHERE f.code_muni IS NOT NULL AND f.rua IS NOT NULL GROUP BY ALL"""

_STREET_CANDIDATE_CTES = f"""
streets AS MATERIALIZED (SELECT * FROM ({GAZETTEER}) WHERE nivel = 'logradouro'),
unknown AS MATERIALIZED (FROM typed_streets ANTI JOIN streets USING (code_muni, rua)),
close AS (
    SELECT code_muni, u.rua, s.rua AS matched_rua, {edit_distance("u.rua", "s.rua")}::INT AS edits,
        code_address, lon, lat
    FROM unknown u JOIN streets s USING (code_muni)
    WHERE abs(length(u.rua) - length(s.rua)) <= 2 AND {digits("u.rua")} = {digits("s.rua")}
    QUALIFY edits <= 2 AND rank() OVER (PARTITION BY code_muni, u.rua ORDER BY edits) = 1)"""

CLOSEST_STREETS = f"""
WITH typed_streets AS ({PERSON_STREETS}), {_STREET_CANDIDATE_CTES},
best AS (
    FROM close QUALIFY row_number() OVER (PARTITION BY code_muni, rua ORDER BY code_address) = 1)
FROM unknown LEFT JOIN best USING (code_muni, rua)"""


def _with_correction(fields_sql: str) -> str:
    """Build a query that corrects the street in the match fields ``f`` and adds ``correction``."""
    return f"""
    WITH typed AS MATERIALIZED ({fields_sql}),
    known AS MATERIALIZED (SELECT DISTINCT code_muni, rua FROM ({USABLE_ADDRESSES})),
    expansions AS ({with_expansion("SELECT DISTINCT f.rua AS logradouro FROM typed")}),
    spelled_out AS MATERIALIZED (
        SELECT typed.*, expanded FROM typed LEFT JOIN expansions e ON e.logradouro = f.rua),
    typed_streets AS (SELECT DISTINCT f.code_muni, expanded AS rua FROM spelled_out),
    {_STREET_CANDIDATE_CTES},
    sure AS (
        SELECT code_muni, rua, min(matched_rua) AS meant FROM close GROUP BY code_muni, rua, edits
        HAVING count(DISTINCT matched_rua) = 1
            AND length(regexp_extract(meant, '(?s) (.*)', 1)) >= 3 * edits)
    SELECT spelled_out.* EXCLUDE (f, expanded),
        CASE WHEN a.rua IS NOT NULL THEN 'none' WHEN b.rua IS NOT NULL THEN 'abbreviation'
            WHEN c.meant IS NOT NULL THEN 'spelling' ELSE 'none' END AS correction,
        struct_update(f, rua := coalesce(a.rua, b.rua, c.meant, f.rua)) AS f
    FROM spelled_out
    LEFT JOIN known a ON a.code_muni = f.code_muni AND a.rua = f.rua
    LEFT JOIN known b ON b.code_muni = f.code_muni AND b.rua = expanded
    LEFT JOIN sure c ON c.code_muni = f.code_muni AND c.rua = expanded"""


_CORRECTED_FIELDS = _with_correction(
    with_match_fields(TREATED_ESTABLISHMENTS, ESTABLISHMENT_ADDRESS)
)

CORRECTED_ESTABLISHMENTS = f"""
SELECT id_estab, ano, correction, g.nivel, g.lon, g.lat FROM ({with_best_match(_CORRECTED_FIELDS)})"""


def _interpolation_sql(matched_sql: str) -> str:
    return f"""
    WITH wanted AS MATERIALIZED (
        SELECT DISTINCT f.code_muni, f.rua, f.bairro, try_cast(f.numero AS BIGINT) AS numero, g
        FROM ({matched_sql}) WHERE g.nivel = 'logradouro' AND length(f.numero) <= 9),
    anchors AS (
        SELECT code_muni, rua, bairro, numero::BIGINT AS numero, lon, lat
        FROM ({GAZETTEER}) WHERE nivel = 'numero'),
    flanked AS (
        SELECT w.*, arg_max(a, a.numero) FILTER (a.numero < w.numero) AS low,
            arg_min(a, a.numero) FILTER (a.numero > w.numero) AS high
        FROM wanted w LEFT JOIN anchors a
            ON {null_safe_equals("code_muni, rua, bairro", "a", "w.g")} AND a.numero % 2 = w.numero % 2
        GROUP BY ALL),
    placed AS (SELECT *, (numero - low.numero) / (high.numero - low.numero) AS t FROM flanked)
    SELECT code_muni, rua, bairro, numero, low.numero AS low_number, high.numero AS high_number,
        ['street', 'nearest', 'between'][1 + (low IS NOT NULL)::INT + (high IS NOT NULL)::INT]
            AS method,
        coalesce((1 - t) * low.lon + t * high.lon, low.lon, high.lon, g.lon) AS lon,
        coalesce((1 - t) * low.lat + t * high.lat, low.lat, high.lat, g.lat) AS lat
    FROM placed"""


INTERPOLATED_NUMBERS = _interpolation_sql(with_match(TREATED_FAMILIES))


def with_tolerant_match(fields_sql: str) -> str:
    """Build a query that replaces the match fields ``f`` with the tolerant match result columns."""
    muni_filled_sql = f"""
    WITH homes AS (
        SELECT cep, code_muni FROM ({USABLE_ADDRESSES}) GROUP BY cep, code_muni
        QUALIFY row_number() OVER (PARTITION BY cep ORDER BY count(*) DESC, code_muni) = 1)
    SELECT e.* EXCLUDE (f, g), g.nivel AS exact_nivel,
        struct_update(f, code_muni := coalesce(f.code_muni, homes.code_muni)) AS f
    FROM ({with_best_match(fields_sql)}) e LEFT JOIN homes ON homes.cep = f.cep"""
    return f"""
    WITH mended AS MATERIALIZED ({with_best_match(_with_correction(muni_filled_sql))}),
    between_doors AS (FROM ({_interpolation_sql("FROM mended")}) WHERE method = 'between')
    SELECT mended.* EXCLUDE (f, g, correction), g.nivel, g.code_address,
        b.method IS NOT NULL AS interpolated, coalesce(b.lon, g.lon) AS lon,
        coalesce(b.lat, g.lat) AS lat
    FROM mended LEFT JOIN between_doors b
        ON {null_safe_equals("code_muni, rua, bairro", "b", "f")} AND b.numero::VARCHAR = f.numero"""


TOLERANT_LOCATIONS = f"""
SELECT * EXCLUDE ({ADDRESS}) FROM ({with_tolerant_match(with_match_fields(ALL_TREATED_ADDRESSES))})"""

NEAREST_CENSUS_ADDRESSES = f"""
WITH entries AS MATERIALIZED (SELECT * FROM geocode_cache WHERE {has_valid_coordinates()}),
census AS MATERIALIZED ({CENSUS_POINTS}),
nearest AS (
    SELECT entry_id, code_address, {cep("c.cep")} AS cep, {great_circle_distance("e", "c")} AS distance_m
    FROM entries e JOIN census c ON c.lat BETWEEN e.lat - 0.005 AND e.lat + 0.005
    WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY distance_m, code_address) = 1)
FROM (SELECT entry_id FROM entries) LEFT JOIN nearest USING (entry_id)"""
