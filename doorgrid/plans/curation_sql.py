"""DuckDB reference queries for ``plans.curation``, with exact baselines for its approximations."""

from doorgrid.plans.geocoding_sql import PERSON_STREETS
from doorgrid.plans.registers_sql import (
    PERSON_ADDRESSES,
    THREE_REGISTERS,
    TREATED_ESTABLISHMENTS,
)
from doorgrid.plans.rules_sql import (
    CENSUS_POINTS,
    USABLE_ADDRESSES,
    cep,
    digits,
    edit_distance,
    with_line_parts,
    with_match_fields,
)


def _mode_sql(keys: str, column: str) -> str:
    return f"""
    SELECT {keys}, {column} FROM usable WHERE {column} IS NOT NULL GROUP BY {keys}, {column}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {column}) = 1"""


CEP_DIRECTORY = f"""
WITH usable AS MATERIALIZED ({USABLE_ADDRESSES}),
sizes AS (
    SELECT cep, count(*) AS n_addresses, count(DISTINCT code_muni) AS n_munis,
        count(DISTINCT (code_muni, rua)) FILTER (rua IS NOT NULL) AS n_streets
    FROM usable GROUP BY cep)
FROM sizes JOIN ({_mode_sql("cep", "code_muni")}) USING (cep)
LEFT JOIN ({_mode_sql("cep, code_muni", "bairro")}) USING (cep, code_muni)"""

REPAIRED_PERSONS = f"""
WITH usable AS MATERIALIZED ({USABLE_ADDRESSES}),
examined AS (
    SELECT file_offset, f, home.code_muni AS home, street.cep AS usual,
        CASE WHEN f.code_muni IS NULL AND home.code_muni IS NOT NULL THEN 'muni_filled'
            WHEN street.cep IS NOT NULL AND f.cep IS NULL THEN 'cep_filled'
            WHEN street.cep <> f.cep AND (home.code_muni IS NULL OR home.code_muni <> f.code_muni)
                THEN 'cep_replaced'
            ELSE 'none' END AS repair
    FROM ({with_match_fields(PERSON_ADDRESSES)})
    LEFT JOIN ({_mode_sql("cep", "code_muni")}) home ON home.cep = f.cep
    LEFT JOIN ({_mode_sql("code_muni, rua", "cep")}) street
        ON street.code_muni = f.code_muni AND street.rua = f.rua)
SELECT file_offset, if(repair = 'muni_filled', home, f.code_muni) AS code_muni,
    if(repair IN ('cep_filled', 'cep_replaced'), usual, f.cep) AS cep, repair
FROM examined"""

BACKFILLED_BAIRROS = f"""
WITH split AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id
    FROM ({with_line_parts(TREATED_ESTABLISHMENTS, "logradouro")}))
SELECT t.id_estab, t.ano, t.logradouro, coalesce(t.bairro, d.bairro) AS bairro,
    if(t.bairro IS NULL, d.ano, t.ano) AS source_ano
FROM split t LEFT JOIN (FROM split WHERE bairro IS NOT NULL) d
    USING (id_estab, estado, municipio, rua)
QUALIFY row_number() OVER (PARTITION BY t.row_id
    ORDER BY abs(d.ano - t.ano), d.ano, d.bairro) = 1"""

STREET_VARIANTS = f"""
WITH RECURSIVE spellings AS MATERIALIZED ({PERSON_STREETS}),
alike AS MATERIALIZED (
    SELECT code_muni, a.rua AS one, b.rua AS other
    FROM spellings a JOIN spellings b USING (code_muni)
    WHERE least(length(a.rua), length(b.rua)) >= 12 AND abs(length(a.rua) - length(b.rua)) <= 1
        AND {digits("a.rua")} = {digits("b.rua")}),
links AS MATERIALIZED (FROM alike WHERE {edit_distance("one", "other")} = 1),
reach(code_muni, start, rua) AS (
    SELECT code_muni, rua, rua FROM spellings
    UNION SELECT r.code_muni, start, other
    FROM reach r JOIN links l ON l.code_muni = r.code_muni AND one = rua),
clusters AS (
    SELECT code_muni, start AS rua, first(rua ORDER BY n_rows DESC, rua) AS canonical_rua,
        count(*) AS n_variants
    FROM reach JOIN spellings USING (code_muni, rua) GROUP BY code_muni, start)
FROM spellings JOIN clusters USING (code_muni, rua)"""

SHARED_DOORS = f"""
WITH occupants AS MATERIALIZED (
    SELECT DISTINCT register, id, f.code_muni, f.rua, f.numero
    FROM ({with_match_fields(THREE_REGISTERS)})
    WHERE id IS NOT NULL AND (register = 'person' OR ano = 2021))
SELECT e.id AS id_estab, code_muni, rua, numero,
    count(*) FILTER (o.register = 'person') AS n_persons,
    count(*) FILTER (o.register = 'family') AS n_families,
    count(*) FILTER (o.register = 'establishment' AND o.id <> e.id) AS n_other_establishments
FROM occupants e JOIN occupants o USING (code_muni, rua, numero)
WHERE e.register = 'establishment' GROUP BY ALL"""

ALL_SIMILAR_LINES = f"""
WITH lines AS MATERIALIZED (
    SELECT *, list_distinct([line[i:i + 2] FOR i IN range(1, length(line) - 1)]) AS trigrams
    FROM (SELECT DISTINCT register, estado, municipio, logr_completo AS line
          FROM ({THREE_REGISTERS}))
    WHERE length(line) >= 3)
SELECT estado, municipio, e.line AS establishment_line, p.line AS person_line,
    len(list_intersect(e.trigrams, p.trigrams)) / list_unique(e.trigrams || p.trigrams)
        AS similarity
FROM lines e JOIN lines p USING (estado, municipio)
WHERE e.register = 'establishment' AND p.register = 'person' AND similarity >= 0.75"""

POINTS_BY_CEP = f"SELECT {cep('cep')} AS cep, lon, lat FROM ({CENSUS_POINTS})"
