"""DuckDB SQL equivalents of the jobs in ``plans.history``."""

from doorgrid.plans.registers_sql import (
    GEOLOCATED_FAMILIES,
    GEOLOCATED_SCHOOLS,
    TREATED_FAMILIES,
    treat_persons_sql,
)
from doorgrid.plans.rules_sql import (
    ADDRESS,
    CELLS,
    great_circle_distance,
    has_valid_coordinates,
    with_location,
    with_place,
)

ADDRESS_SPELLS = f"""
WITH known AS (
    FROM (SELECT DISTINCT * FROM ({TREATED_FAMILIES}))
    QUALIFY count(*) OVER (PARTITION BY id_familia, ano) = 1),
spells AS (
    SELECT id_familia, island, min(ano) AS first_ano, max(ano) AS last_ano, {ADDRESS}
    FROM (SELECT *, ano - row_number() OVER (PARTITION BY id_familia, {ADDRESS} ORDER BY ano)
        AS island
        FROM known)
    GROUP BY ALL)
SELECT id_familia, row_number() OVER (PARTITION BY id_familia ORDER BY first_ano)::INT AS spell_no,
    first_ano, last_ano, {ADDRESS}
FROM spells"""

FAMILY_MOVES = f"""
WITH years AS MATERIALIZED (
    FROM (SELECT DISTINCT id_familia, ano, lon, lat, cell_res8 FROM ({GEOLOCATED_FAMILIES})
        WHERE nivel IN ('numero', 'logradouro'))
    QUALIFY count(*) OVER (PARTITION BY id_familia, ano) = 1)
SELECT b.id_familia, a.ano AS from_ano, b.ano AS to_ano, a.cell_res8 AS from_cell,
    b.cell_res8 AS to_cell, {great_circle_distance("a", "b")} AS distance_m
FROM years b ASOF JOIN years a ON a.id_familia = b.id_familia AND b.ano > a.ano
WHERE distance_m > 500"""

MIGRATION_FLOWS = f"""
WITH known AS (
    SELECT co_familiar_fam AS id, ano, min(found_muni) AS muni
    FROM ({with_place("FROM families", "co_uf", "cd_ibge_cadastro")})
    WHERE ano BETWEEN 2011 AND 2022 GROUP BY ALL HAVING count(DISTINCT found_muni) = 1),
flows AS (
    SELECT b.ano, a.muni AS from_muni, b.muni AS to_muni, count(*) AS n_families
    FROM known a JOIN known b ON a.id = b.id AND a.ano = b.ano - 1 AND a.muni <> b.muni
    GROUP BY ALL)
SELECT f.*, f.n_families - coalesce(back.n_families, 0) AS net_families
FROM flows f LEFT JOIN flows back
    ON back.ano = f.ano AND back.from_muni = f.to_muni AND back.to_muni = f.from_muni"""

CELL_CHANGES = f"""
WITH members AS MATERIALIZED (
    SELECT cell_res8, ano, list(DISTINCT id_familia) AS ids FROM ({GEOLOCATED_FAMILIES})
    WHERE nivel IN ('numero', 'logradouro', 'cep') GROUP BY ALL),
dense AS (
    SELECT cell_res8, ano, coalesce(ids, []) AS now,
        lag(now) OVER (PARTITION BY cell_res8 ORDER BY ano) AS earlier
    FROM (SELECT DISTINCT cell_res8, unnest(range(2011, 2023))::INT AS ano FROM members)
    LEFT JOIN members USING (cell_res8, ano))
SELECT cell_res8, ano, len(now) AS n_families,
    if(ano > 2011, len([id FOR id IN now IF NOT list_contains(earlier, id)]), NULL) AS n_arrived,
    len([id FOR id IN earlier IF NOT list_contains(now, id)]) AS n_left
FROM dense"""

ESTABLISHMENT_TURNOVER = f"""
WITH present AS MATERIALIZED (
    SELECT DISTINCT id_estab AS id, ano, found_muni AS code_muni
    FROM ({with_place("FROM establishments", "uf", "codemun")})
    WHERE ano BETWEEN 2002 AND 2021 AND id_estab <> ''),
compared AS (
    SELECT id, ano, code_muni, bool_or(now) AS here, bool_or(NOT now) AS was_here
    FROM (SELECT *, true AS now FROM present
          UNION ALL SELECT id, ano + 1, code_muni, false FROM present)
    WHERE code_muni IS NOT NULL AND ano BETWEEN 2003 AND 2021 GROUP BY ALL),
known AS (
    SELECT *, EXISTS (FROM present p WHERE p.id = c.id AND p.ano = c.ano) AS lives,
        EXISTS (FROM present p WHERE p.id = c.id AND p.ano = c.ano - 1) AS lived
    FROM compared c)
SELECT code_muni, ano, count(*) FILTER (here) AS n_active,
    count(*) FILTER (here AND NOT was_here AND NOT lived) AS n_opened,
    count(*) FILTER (here AND NOT was_here AND lived) AS n_moved_in,
    count(*) FILTER (was_here AND NOT here AND NOT lives) AS n_closed,
    count(*) FILTER (was_here AND NOT here AND lives) AS n_moved_out
FROM known GROUP BY ALL"""

BEST_SCHOOL_LOCATIONS = f"""
WITH schools AS MATERIALIZED (FROM ({GEOLOCATED_SCHOOLS}) WHERE co_entidade IS NOT NULL),
points AS MATERIALIZED (FROM schools WHERE {has_valid_coordinates()}),
best AS (
    FROM points QUALIFY row_number() OVER (PARTITION BY co_entidade ORDER BY
        list_position(['numero', 'logradouro', 'cep', 'bairro', 'municipio'], nivel) NULLS LAST,
        ano DESC, lon, lat) = 1),
shifted AS (
    SELECT co_entidade, b.ano AS best_ano, b.nivel, b.lon, b.lat, b.cell_res9,
        max({great_circle_distance("b", "p")}) AS max_shift_m
    FROM best b JOIN points p USING (co_entidade) GROUP BY ALL)
FROM (SELECT co_entidade, count(DISTINCT ano) AS n_years FROM schools GROUP BY ALL)
LEFT JOIN shifted USING (co_entidade)"""

_RAW_ADDRESS = (
    "uf_dom, codmun_dom, cep, bairro, tipologradouro, logradouro, nrologradouro"
)

REGISTERED_PERSONS = f"""
SELECT cpf, NULL::BIGINT AS update_id, {_RAW_ADDRESS} FROM persons
QUALIFY file_offset = max(file_offset) OVER (PARTITION BY cpf)"""

LATEST_UPDATES = """
FROM person_updates
QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY changed_at DESC, update_id DESC) = 1"""


def geolocated_persons_sql(source_sql: str) -> str:
    geocoded_sql = with_location(treat_persons_sql(source_sql, "cpf, update_id"))
    return f"SELECT cpf, update_id, nivel, lon, lat, {CELLS} FROM ({geocoded_sql})"


MERGED_PERSONS = geolocated_persons_sql(
    f"""
FROM ({REGISTERED_PERSONS}) ANTI JOIN person_updates USING (cpf)
UNION ALL SELECT cpf, update_id, {_RAW_ADDRESS} FROM ({LATEST_UPDATES}) WHERE NOT is_removal"""
)
