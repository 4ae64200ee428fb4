"""DuckDB SQL equivalents of the jobs in ``plans.quality``, with exact values for its estimates."""

from doorgrid.plans.fields_sql import RAW_AND_STANDARD_ADDRESSES
from doorgrid.plans.geocoding_sql import with_tolerant_match
from doorgrid.plans.registers_sql import (
    ESTABLISHMENT_ADDRESS,
    LOCATED_SCHOOLS,
    PERSON_ADDRESSES,
    THREE_REGISTERS,
    TREATED_ESTABLISHMENTS,
)
from doorgrid.plans.rules_sql import (
    ADDRESS,
    CELLS,
    CENSUS_POINTS,
    CURRENT_CACHE,
    GAZETTEER,
    LEVEL_FIELDS,
    USABLE_ADDRESSES,
    cep,
    great_circle_distance,
    point_in_ring,
    text,
    has_valid_coordinates,
    with_line_parts,
    with_location,
    with_match,
    with_match_fields,
    with_best_match,
)

MATCH_RATES = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY register, ano, estado) AS share
FROM (
    SELECT register, ano, estado, coalesce(nivel, 'unmatched') AS nivel, count(*) AS n_rows
    FROM (SELECT register, ano, estado, nivel FROM ({with_location(THREE_REGISTERS)})
        UNION ALL SELECT 'school', ano, estado, nivel FROM ({LOCATED_SCHOOLS}))
    GROUP BY ALL)"""

_PER_FIELD_STATS = " UNION ALL ".join(
    f"""SELECT register, ano, '{field}' AS field, count(*) AS n_rows,
        count(*) FILTER ({text(f"raw_{field}")} IS NULL) AS n_blank,
        count(*) FILTER ({text(f"raw_{field}")} IS NOT NULL AND {field} IS NULL) AS n_rejected,
        count(DISTINCT {field}) AS n_distinct
    FROM fields GROUP BY ALL"""
    for field in ("logradouro", "numero", "bairro", "cep", "municipio", "estado")
)

FIELD_PROFILE = (
    f"WITH fields AS MATERIALIZED ({RAW_AND_STANDARD_ADDRESSES}) {_PER_FIELD_STATS}"
)

DUPLICATE_IDS = f"""
SELECT register, id, ano, count(*) AS n_rows, count(DISTINCT [{ADDRESS}]) AS n_addresses,
    if(n_addresses = 1, 'copy', 'conflict') AS kind
FROM ({THREE_REGISTERS}) WHERE id IS NOT NULL GROUP BY register, id, ano HAVING n_rows > 1"""

TOP_UNKNOWN_STREETS = f"""
WITH used AS (
    SELECT f.code_muni, f.rua, count(*) AS n_rows, count(DISTINCT id_estab) AS n_establishments,
        max(ano) AS last_ano
    FROM ({with_match_fields(TREATED_ESTABLISHMENTS, ESTABLISHMENT_ADDRESS)})
    WHERE f.code_muni IS NOT NULL AND f.rua IS NOT NULL GROUP BY ALL)
SELECT code_muni, row_number() OVER (
        PARTITION BY code_muni ORDER BY n_establishments DESC, n_rows DESC, rua)::INT AS place,
    rua, n_rows, n_establishments, last_ano
FROM used ANTI JOIN (FROM ({GAZETTEER}) WHERE nivel = 'logradouro') USING (code_muni, rua)
QUALIFY place <= 10"""

PERSON_STRATA = (
    f"SELECT file_offset, estado, nivel FROM ({with_location(PERSON_ADDRESSES)})"
)

_LEAVE_ONE_OUT_MATCHES = " UNION ALL ".join(
    f"""SELECT a.code_address, {rank} AS rank, '{level}' AS nivel,
        min([if(a.bairro = b.bairro AND {"rua" in join_keys}, 0, 1), b.code_address])[2] AS other
    FROM usable a JOIN usable b USING ({", ".join(join_keys)})
    WHERE a.code_address <> b.code_address GROUP BY ALL"""
    for rank, (level, join_keys) in enumerate(LEVEL_FIELDS.items())
)

POSITION_ERRORS = f"""
WITH usable AS MATERIALIZED ({USABLE_ADDRESSES}),
best AS (
    FROM ({_LEAVE_ONE_OUT_MATCHES}) QUALIFY row_number() OVER (PARTITION BY code_address ORDER BY rank) = 1)
SELECT a.code_address, a.code_state, nivel, other AS matched_address,
    {great_circle_distance("a", "b")} AS error_m
FROM usable a LEFT JOIN best USING (code_address) LEFT JOIN usable b ON b.code_address = other"""

_SAME_CELLS = ", ".join(f"a.cell_res{res} = b.cell_res{res}" for res in (9, 8, 7))

CELL_AGREEMENT = f"""
WITH cells AS MATERIALIZED (SELECT code_address, {CELLS} FROM census_addresses),
compared AS (
    SELECT nivel, unnest([9, 8, 7]) AS resolution, unnest([{_SAME_CELLS}]) AS is_right
    FROM ({POSITION_ERRORS}) JOIN cells a USING (code_address)
    JOIN cells b ON b.code_address = matched_address)
SELECT nivel, resolution, count(*) AS n_rows, count(*) FILTER (is_right) AS n_right_cell,
    avg(is_right::INT) AS right_cell_share
FROM compared GROUP BY ALL"""

CACHE_DRIFT = f"""
SELECT entry_id, cache_name, nivel AS old_nivel, g.nivel AS new_nivel,
    CASE WHEN {has_valid_coordinates()} THEN {great_circle_distance("e", "g")} END AS shift_m,
    CASE WHEN shift_m <= 500 THEN 'agrees' WHEN shift_m > 500 THEN 'moved'
        WHEN {has_valid_coordinates()} THEN 'lost'
        WHEN g.lon IS NOT NULL THEN 'gained' ELSE 'unmatched' END AS verdict
FROM ({with_match(CURRENT_CACHE)}) e"""

CONTAINING_MUNICIPALITIES = f"""
WITH found AS (
    SELECT code_address, min(m.code_muni) AS found_muni
    FROM ({CENSUS_POINTS}) p JOIN municipalities m ON {point_in_ring("p", "m.boundary")} GROUP BY ALL)
SELECT code_address, code_muni, found_muni,
    CASE WHEN NOT {has_valid_coordinates()} THEN 'no_point' WHEN found_muni IS NULL THEN 'outside'
        WHEN found_muni = code_muni THEN 'agrees' ELSE 'differs' END AS verdict
FROM census_addresses LEFT JOIN found USING (code_address)"""

POINT_OUTLIERS = f"""
WITH centred AS (
    SELECT *, struct_pack(lon := median(lon) OVER street, lat := median(lat) OVER street) AS centre
    FROM ({USABLE_ADDRESSES}) WHERE rua IS NOT NULL
    WINDOW street AS (PARTITION BY code_muni, rua, bairro) QUALIFY count(*) OVER street >= 5)
SELECT code_address, distance_m, median(distance_m) OVER street AS median_distance_m,
    code_address = min(code_address) OVER street AS is_representative
FROM (SELECT *, {great_circle_distance("c", "centre")} AS distance_m FROM centred c)
WINDOW street AS (PARTITION BY code_muni, rua, bairro)
QUALIFY distance_m > 1000 AND distance_m > 5 * median_distance_m"""

DISTINCT_ADDRESSES = f"""
SELECT coalesce(register, 'all') AS register, coalesce(ano::VARCHAR, 'all') AS period,
    count(*) AS n_rows, count(DISTINCT [{ADDRESS}]) AS n_addresses
FROM ({THREE_REGISTERS}) t GROUP BY ROLLUP (t.register, ano)
HAVING ano IS NOT NULL OR grouping(ano) = 1"""

REUSED_ADDRESSES = f"""
WITH dated AS (
    SELECT ano, [{ESTABLISHMENT_ADDRESS}] AS address, min(ano) OVER (PARTITION BY address) AS since
    FROM ({TREATED_ESTABLISHMENTS}))
SELECT *, sum(n_addresses - n_reused) OVER (ORDER BY ano)::BIGINT AS n_cumulative
FROM (SELECT ano, count(*) AS n_rows, count(DISTINCT address) AS n_addresses,
    count(DISTINCT address) FILTER (since < ano) AS n_reused FROM dated GROUP BY ano)"""

PERSONS_PER_DOOR = f"""
SELECT f.code_muni, f.rua, f.numero, count(*) AS n_rows FROM ({with_match_fields(PERSON_ADDRESSES)})
WHERE f.code_muni IS NOT NULL AND f.rua IS NOT NULL AND f.numero IS NOT NULL GROUP BY ALL"""

REVIEW_SCORES = f"""
WITH census AS MATERIALIZED ({USABLE_ADDRESSES}),
cases AS MATERIALIZED (
    SELECT truth, struct_pack(code_muni := m.code_muni, rua := r.rua, numero := r.numero,
        bairro := {text("r.bairro")}, cep := {cep("r.cep")}) AS f
    FROM ({with_line_parts("FROM match_reviews", "logr_completo")}) r
    JOIN census truth ON truth.code_address = r.code_address
    LEFT JOIN municipalities m ON m.code_muni = r.code_muni
    WHERE same_place AND truth.rua IS NOT NULL),
answers AS (
    SELECT 'exact' AS matcher, truth, g.nivel, g.code_address, g.lon, g.lat
    FROM ({with_best_match("FROM cases")})
    UNION ALL SELECT 'tolerant', truth, nivel, code_address, lon, lat
    FROM ({with_tolerant_match("FROM cases")}))
SELECT matcher, coalesce(a.nivel, 'unmatched') AS nivel, count(*) AS n_cases,
    count(*) FILTER (c.code_muni = truth.code_muni AND c.rua = truth.rua) AS n_right_street,
    count(*) FILTER (c.code_muni = truth.code_muni AND c.rua = truth.rua
        AND c.numero = truth.numero) AS n_right_door,
    median({great_circle_distance("a", "truth")}) AS median_error_m
FROM answers a LEFT JOIN census c USING (code_address) GROUP BY ALL"""
