"""DuckDB reference queries for the jobs in ``plans.spatial``."""

from doorgrid.plans.geocoding_sql import GEOCODED_FACILITIES
from doorgrid.plans.registers_sql import (
    GEOLOCATED_FAMILIES,
    LOCATED_FAMILIES,
    LOCATED_SCHOOLS,
    THREE_REGISTERS,
)
from doorgrid.plans.rules_sql import (
    CELLS,
    CENSUS_POINTS,
    xy_to_lon_lat,
    great_circle_distance,
    hexagon,
    point_in_ring,
    hex_side_length,
    has_valid_coordinates,
    with_location,
)

_IS_PRECISELY_LOCATED = (
    f"nivel IN ('numero', 'logradouro', 'cep') AND {has_valid_coordinates()}"
)


def _occupied_cells_sql(resolution: int) -> str:
    return f"""
    SELECT '{resolution}:' || h.q || ':' || h.r AS cell, h.q, h.r, count(*) AS n_addresses,
        min(code_address) AS first_address, count(*) FILTER (code_especie IN (1, 2)) AS n_dwellings,
        count(*) FILTER (code_especie = 4) AS n_schools,
        min(code_address) FILTER (code_especie = 4) AS first_school
    FROM (SELECT *, {hexagon(resolution)} AS h FROM ({CENSUS_POINTS})) GROUP BY ALL"""


def _within_grid_distance(radius: int) -> str:
    return f"""b.q BETWEEN a.q - {radius} AND a.q + {radius}
        AND abs(a.q - b.q) + abs(a.r - b.r) + abs(a.q - b.q + a.r - b.r) <= {2 * radius}"""


CENSUS_CELLS = f"SELECT code_address, {CELLS} FROM census_addresses"

OPPORTUNITIES = f"""
WITH located AS (
    SELECT register, id, nivel, lon, lat FROM ({with_location(THREE_REGISTERS)})
    WHERE register = 'person' OR ano = if(register = 'family', 2022, 2021)
    UNION ALL SELECT 'school', co_entidade, nivel, lon, lat FROM ({LOCATED_SCHOOLS})
    WHERE ano = 2023
    UNION ALL SELECT 'facility', NULL, nivel, lon, lat FROM ({GEOCODED_FACILITIES})),
celled AS (
    SELECT register, id, unnest([9, 8, 7]) AS resolution,
        unnest([cell_res9, cell_res8, cell_res7]) AS cell
    FROM (SELECT *, {CELLS} FROM located WHERE {_IS_PRECISELY_LOCATED}))
SELECT resolution, cell, count(DISTINCT id) FILTER (register = 'person') AS n_persons,
    count(DISTINCT id) FILTER (register = 'family') AS n_families,
    count(DISTINCT id) FILTER (register = 'establishment') AS n_establishments,
    count(DISTINCT id) FILTER (register = 'school') AS n_schools,
    count(*) FILTER (register = 'facility') AS n_facilities
FROM celled GROUP BY ALL"""

PROTECTED_COUNTS = f"""
WITH at9 AS MATERIALIZED (
    FROM ({GEOLOCATED_FAMILIES}) WHERE nivel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ano, id_familia ORDER BY lon, lat) = 1),
at8 AS (FROM at9 QUALIFY count(*) OVER (PARTITION BY ano, cell_res9) < 5),
at7 AS (FROM at8 QUALIFY count(*) OVER (PARTITION BY ano, cell_res8) < 5)
""" + " UNION ALL ".join(
    f"""SELECT ano, cell_res{n} AS cell, {n} AS resolution, count(*) AS n_families
    FROM at{n} GROUP BY ALL HAVING n_families >= 5""" for n in (9, 8, 7)
)

MUNICIPALITY_COVER = f"""
WITH corners AS (
    SELECT code_muni, {hexagon(7)} AS h
    FROM (SELECT code_muni, unnest(boundary, recursive := true) FROM municipalities)),
grid AS (
    SELECT code_muni, q, unnest(rs) AS r
    FROM (SELECT code_muni, unnest(range(min(h.q) - 2, max(h.q) + 3)) AS q,
        range(min(h.r) - 2, max(h.r) + 3) AS rs FROM corners GROUP BY code_muni)),
centres AS (
    SELECT *, {xy_to_lon_lat(f"{hex_side_length(7)} * sqrt(3) * (q + r / 2)", f"1.5 * {hex_side_length(7)} * r")} FROM grid),
cover AS (
    SELECT code_muni, q, r FROM centres c JOIN municipalities m USING (code_muni)
    WHERE {point_in_ring("c", "m.boundary")})
SELECT code_muni, count(q) AS n_cells, count(*) FILTER (o.n_dwellings > 0) AS n_inhabited,
    coalesce(sum(o.n_dwellings), 0)::BIGINT AS n_dwellings
FROM municipalities LEFT JOIN cover USING (code_muni) LEFT JOIN ({_occupied_cells_sql(7)}) o USING (q, r)
GROUP BY code_muni"""

_CORNER_X = (
    f"{hex_side_length(8)} * (sqrt(3) * (q + r / 2) + cos(radians(30 + 60 * corner)))"
)
_CORNER_Y = f"{hex_side_length(8)} * (1.5 * r + sin(radians(30 + 60 * corner)))"

CELL_CORNERS = f"""
SELECT cell AS cell_res8, corner, {xy_to_lon_lat(_CORNER_X, _CORNER_Y)}, n_addresses
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS corner FROM ({_occupied_cells_sql(8)}))"""

NEAREST_SCHOOLS = f"""
WITH homes AS (
    SELECT DISTINCT id_familia, ano, lon, lat FROM ({LOCATED_FAMILIES}) WHERE {_IS_PRECISELY_LOCATED}),
schools AS MATERIALIZED (
    FROM ({LOCATED_SCHOOLS}) WHERE {_IS_PRECISELY_LOCATED} AND co_entidade IS NOT NULL),
nearest AS (
    SELECT h.*, min(struct_pack(distance_m := {great_circle_distance("h", "s")}, co_entidade)) AS best
    FROM homes h LEFT JOIN schools s USING (ano) GROUP BY ALL)
SELECT id_familia, ano, lon, lat, best.co_entidade, best.distance_m FROM nearest"""

HEALTH_UNITS_NEARBY = f"""
WITH points AS MATERIALIZED ({CENSUS_POINTS}),
pairs AS (
    SELECT d.code_address, {great_circle_distance("d", "u")} AS metres
    FROM (FROM points WHERE code_especie IN (1, 2)) d
    LEFT JOIN (FROM points WHERE code_especie = 5) u ON u.lat BETWEEN d.lat - 0.01 AND d.lat + 0.01)
SELECT code_address, count(*) FILTER (metres <= 500) AS n_within_500m,
    count(*) FILTER (metres <= 1000) AS n_within_1000m,
    min(metres) FILTER (metres <= 1000) AS nearest_m
FROM pairs GROUP BY code_address"""

SCHOOL_SHARES = f"""
WITH cells AS MATERIALIZED ({_occupied_cells_sql(9)}),
loads AS (
    SELECT a.q, a.r, a.n_schools, sum(b.n_dwellings) AS dwellings
    FROM cells a JOIN cells b ON {_within_grid_distance(3)} WHERE a.n_schools > 0 GROUP BY ALL)
SELECT a.cell AS cell_res9, a.n_dwellings, coalesce(sum(b.n_schools), 0)::BIGINT AS n_schools,
    coalesce(sum(b.n_schools / b.dwellings), 0) AS access
FROM cells a LEFT JOIN loads b ON {_within_grid_distance(3)} WHERE a.n_dwellings > 0 GROUP BY ALL"""

_ADJACENT_CELLS = f"""
cells AS MATERIALIZED ({_occupied_cells_sql(9)}),
adjacent AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM cells a JOIN cells b ON {_within_grid_distance(1)} AND a.cell <> b.cell)"""

SCHOOL_HOPS = f"""
WITH RECURSIVE {_ADJACENT_CELLS},
reached(cell, hops, school_address) USING KEY (cell) AS (
    SELECT cell, 0, first_school FROM cells WHERE first_school IS NOT NULL
    UNION ALL SELECT other, min(hops) + 1, min(school_address)
    FROM reached JOIN adjacent USING (cell)
    WHERE other NOT IN (SELECT cell FROM recurring.reached) GROUP BY other)
SELECT cell AS cell_res9, hops, school_address FROM cells LEFT JOIN reached USING (cell)"""

SETTLEMENTS = f"""
WITH RECURSIVE {_ADJACENT_CELLS},
labels(cell, label) USING KEY (cell) AS (
    SELECT cell, first_address FROM cells
    UNION ALL SELECT other, min(l.label)
    FROM labels l JOIN adjacent USING (cell) JOIN recurring.labels known ON known.cell = other
    WHERE l.label < known.label GROUP BY other)
SELECT cell AS cell_res9, n_addresses, label AS settlement_id,
    count(*) OVER (PARTITION BY label) AS settlement_cells,
    sum(n_addresses) OVER (PARTITION BY label)::BIGINT AS settlement_addresses
FROM cells JOIN labels USING (cell)"""

BUSINESS_DISTRICTS = f"""
WITH RECURSIVE shops AS MATERIALIZED (FROM ({CENSUS_POINTS}) WHERE code_especie = 6),
near AS MATERIALIZED (
    SELECT a.code_address AS id, b.code_address AS other
    FROM shops a JOIN shops b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE a.code_address <> b.code_address AND {great_circle_distance("a", "b")} <= 100),
cores(id, label) USING KEY (id) AS (
    SELECT id, id FROM near GROUP BY id HAVING count(*) >= 4
    UNION ALL SELECT other, min(c.label)
    FROM cores c JOIN near USING (id) JOIN recurring.cores known ON known.id = other
    WHERE c.label < known.label GROUP BY other),
touched AS (SELECT other, min(label) AS label FROM cores JOIN near USING (id) GROUP BY other)
SELECT code_address,
    CASE WHEN id IS NOT NULL THEN 'core' WHEN other IS NOT NULL THEN 'border' ELSE 'noise' END
        AS point_kind,
    coalesce(cores.label, touched.label) AS district_id
FROM shops LEFT JOIN cores ON id = code_address LEFT JOIN touched ON other = code_address"""
