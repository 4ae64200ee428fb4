"""DuckDB SQL equivalents of the jobs in ``plans.registers``, excluding H3 ids."""

from doorgrid.plans.ingest_sql import BATCHED_PERSONS, PARSED_SCHOOL_LINES
from doorgrid.plans.rules_sql import (
    ADDRESS,
    CELLS,
    cep,
    number,
    text,
    with_cached_location,
    with_location,
    with_place,
)

_PLACE_NAME_COLUMNS = "muni_name AS municipio, state_name AS estado"

ESTABLISHMENT_ADDRESS = "logradouro, bairro, cep, municipio, estado"
ESTABLISHMENT_STREET = "if(ano = 2008 OR ano >= 2011, logradouro, endereco)"
ESTABLISHMENT_BAIRRO = "if(ano >= 2011, bairro, NULL)"

TREATED_FAMILIES = f"""
WITH parts AS (
    SELECT *, if(no_tip_logradouro_fam = '10A', 'RUA', nullif(no_tip_logradouro_fam, '')) AS kind,
        nullif(nullif(no_tit_logradouro_fam, 'PIO'), '') AS title,
        {text("no_logradouro_fam")} || coalesce(' ' || {number("nu_logradouro_fam")}, '') AS line
    FROM ({with_place("FROM families", "co_uf", "cd_ibge_cadastro")}))
SELECT co_familiar_fam AS id_familia, ano,
    if(line IS NULL OR split_part(line, ' ', 1) = kind, line, concat_ws(' ', kind, title, line))
        AS logr_completo,
    {text("no_localidade_fam")} AS bairro, {cep("nu_cep_logradouro_fam")} AS cep, {_PLACE_NAME_COLUMNS}
FROM parts WHERE ano BETWEEN 2011 AND 2022"""

TREATED_ESTABLISHMENTS = f"""
SELECT nullif(id_estab, '') AS id_estab, ano, {text(ESTABLISHMENT_STREET)} AS logradouro,
    {text(ESTABLISHMENT_BAIRRO)} AS bairro, {cep("cep")} AS cep, {_PLACE_NAME_COLUMNS}
FROM ({with_place("FROM establishments", "uf", "codemun")}) WHERE ano BETWEEN 2002 AND 2021"""


def treat_persons_sql(source_sql: str, passthrough_columns: str) -> str:
    return f"""
    WITH parts AS (
        SELECT *, nullif(nullif(tipologradouro, 'OUTROS'), '') AS kind,
            nullif(concat_ws(' ', nullif({text("logradouro")}, 'X'),
                nullif(nullif({number("nrologradouro")}, 'X'), '0')), '') AS line
        FROM ({with_place(source_sql, "uf_dom", "codmun_dom")}))
    SELECT {passthrough_columns},
        if(split_part(line, ' ', 1) = kind, line, nullif(concat_ws(' ', kind, line), ''))
            AS logr_completo,
        nullif({text("bairro")}, 'X') AS bairro, {cep("cep")} AS cep, {_PLACE_NAME_COLUMNS}
    FROM parts"""


TREATED_PERSONS = treat_persons_sql(BATCHED_PERSONS, "cpf, lote")
PERSON_ADDRESSES = treat_persons_sql("FROM persons", "file_offset, cpf")

TREATED_SCHOOLS = f"""
SELECT co_entidade, ano,
    nullif(concat_ws(' ', {text("ds_endereco")}, {number("nu_endereco")}), '') AS logr_completo,
    {text("no_bairro")} AS bairro, {cep("co_cep")} AS cep, {_PLACE_NAME_COLUMNS}
FROM ({with_place(PARSED_SCHOOL_LINES, "co_uf", "co_municipio")})
WHERE status = 'ok' AND ano BETWEEN 2007 AND 2023"""

TREATED_CENSUS_ADDRESSES = f"""
SELECT code_address, ano, coalesce(code_state || '_' || abbrev_state, 'unknown') AS uf,
    nullif(concat_ws(' ', nullif(nom_tipo_seglogr, ''), nullif(nom_titulo_seglogr, ''),
        nullif(nom_seglogr, ''), if(num_andress = 0, 'S/N', num_andress::VARCHAR)), '')
        AS logradouro_completo,
    desc_localidade, {cep("cep")} AS cep, {_PLACE_NAME_COLUMNS}
FROM ({with_place("FROM census_addresses", "code_state", "code_muni")})
LEFT JOIN states USING (code_state)"""

LOCATED_FAMILIES = with_location(TREATED_FAMILIES)
LOCATED_SCHOOLS = with_cached_location(TREATED_SCHOOLS, "censo_escolar")

_CENSUS_ADDRESS = "logradouro_completo, desc_localidade, cep, municipio, estado"


def _geolocated_sql(passthrough_columns: str, geocoded_sql: str) -> str:
    return (
        f"SELECT {passthrough_columns}, nivel, lon, lat, {CELLS} FROM ({geocoded_sql})"
    )


GEOLOCATED_FAMILIES = _geolocated_sql("id_familia, ano", LOCATED_FAMILIES)
GEOLOCATED_ESTABLISHMENTS = _geolocated_sql(
    "id_estab, ano", with_location(TREATED_ESTABLISHMENTS, ESTABLISHMENT_ADDRESS)
)
GEOLOCATED_PERSONS = _geolocated_sql("cpf, lote", with_location(TREATED_PERSONS))
GEOLOCATED_SCHOOLS = _geolocated_sql("co_entidade, ano", LOCATED_SCHOOLS)
GEOLOCATED_CENSUS_ADDRESSES = _geolocated_sql(
    "code_address, ano, uf", with_location(TREATED_CENSUS_ADDRESSES, _CENSUS_ADDRESS)
)

THREE_REGISTERS = f"""
SELECT 'family' AS register, id_familia::VARCHAR AS id, ano, {ADDRESS} FROM ({TREATED_FAMILIES})
UNION ALL
SELECT 'establishment', id_estab, ano, {ESTABLISHMENT_ADDRESS} FROM ({TREATED_ESTABLISHMENTS})
UNION ALL SELECT 'person', cpf, NULL, {ADDRESS} FROM ({PERSON_ADDRESSES})"""

ALL_TREATED_ADDRESSES = f"""
SELECT 'family' AS register, ano::VARCHAR AS branch, id_familia::VARCHAR AS id, {ADDRESS}
FROM ({TREATED_FAMILIES})
UNION ALL SELECT 'establishment', ano::VARCHAR, id_estab, {ESTABLISHMENT_ADDRESS}
FROM ({TREATED_ESTABLISHMENTS})
UNION ALL SELECT 'person', lote, cpf, {ADDRESS} FROM ({TREATED_PERSONS})
UNION ALL SELECT 'school', ano::VARCHAR, co_entidade, {ADDRESS} FROM ({TREATED_SCHOOLS})
UNION ALL SELECT 'census_address', ano || '/' || uf, code_address::VARCHAR, {_CENSUS_ADDRESS}
FROM ({TREATED_CENSUS_ADDRESSES})"""
