"""DuckDB reference queries for ``plans.fields``."""

from doorgrid.plans.registers_sql import (
    ESTABLISHMENT_BAIRRO,
    ESTABLISHMENT_STREET,
    TREATED_ESTABLISHMENTS,
)
from doorgrid.plans.rules_sql import cep, number, text, with_line_parts, with_place

STANDARD_TEXTS = f"""
SELECT file_offset, {text("logradouro")} AS logradouro, {text("bairro")} AS bairro FROM persons"""

STANDARD_CEPS = f"SELECT file_offset, {cep('cep')} AS cep FROM persons"

STANDARD_NUMBERS = (
    f"SELECT file_offset, {number('nrologradouro')} AS numero FROM persons"
)

_PERSONS_WITH_PLACE = with_place("FROM persons", "uf_dom", "codmun_dom")

PERSON_STATES = f"""
SELECT file_offset, found_state AS code_state, state_name AS estado FROM ({_PERSONS_WITH_PLACE})"""

PERSON_MUNICIPALITIES = f"""
SELECT file_offset, found_muni AS code_muni, muni_name AS municipio FROM ({_PERSONS_WITH_PLACE})"""

_RAW_ADDRESSES = f"""
SELECT 'family' AS register, co_familiar_fam::VARCHAR AS id, ano,
    no_logradouro_fam AS raw_logradouro, nu_logradouro_fam AS raw_numero,
    no_localidade_fam AS raw_bairro, nu_cep_logradouro_fam::VARCHAR AS raw_cep,
    cd_ibge_cadastro::VARCHAR AS raw_municipio, co_uf::VARCHAR AS raw_estado
FROM families
UNION ALL SELECT 'establishment', id_estab, ano, {ESTABLISHMENT_STREET}, NULL,
    {ESTABLISHMENT_BAIRRO}, cep, codemun, uf
FROM establishments
UNION ALL SELECT 'person', cpf, NULL, logradouro, nrologradouro, bairro, cep, codmun_dom, uf_dom
FROM persons"""

RAW_AND_STANDARD_ADDRESSES = f"""
SELECT *, {text("raw_logradouro")} AS logradouro, {number("raw_numero")} AS numero,
    {text("raw_bairro")} AS bairro, {cep("raw_cep")} AS cep, muni_name AS municipio,
    state_name AS estado
FROM ({with_place(_RAW_ADDRESSES, "raw_estado", "raw_municipio")})"""

STANDARD_ADDRESSES = f"""
SELECT register, id, ano, logradouro, numero, bairro, cep, municipio, estado
FROM ({RAW_AND_STANDARD_ADDRESSES})"""

_LINES = f"""
SELECT logradouro, count(*) AS n_rows FROM ({TREATED_ESTABLISHMENTS})
WHERE logradouro IS NOT NULL GROUP BY ALL"""

SPLIT_LINES = with_line_parts(_LINES, "logradouro")


def with_expansion(lines_sql: str) -> str:
    """Build a query that adds ``expanded``, the street line with its abbreviations expanded.

    The rows of ``lines_sql`` must be unique on ``logradouro``.
    """
    return f"""
    WITH abbreviations(short, long, last_place) AS (VALUES
        ('R', 'RUA', 1), ('AV', 'AVENIDA', 1), ('TV', 'TRAVESSA', 1), ('AL', 'ALAMEDA', 1),
        ('PC', 'PRACA', 1), ('EST', 'ESTRADA', 1), ('ROD', 'RODOVIA', 1), ('DR', 'DOUTOR', 2),
        ('PROF', 'PROFESSOR', 2), ('CEL', 'CORONEL', 2), ('PE', 'PADRE', 2), ('STA', 'SANTA', 2),
        ('GEN', 'GENERAL', 2)),
    words AS (
        SELECT *, unnest(string_split(logradouro, ' ')) AS word,
            generate_subscripts(string_split(logradouro, ' '), 1) AS place
        FROM ({lines_sql}))
    SELECT words.* EXCLUDE (word, place),
        string_agg(coalesce(long, word), ' ' ORDER BY place) AS expanded
    FROM words LEFT JOIN abbreviations ON word IN (short, short || '.') AND place <= last_place
    GROUP BY ALL"""


EXPANDED_LINES = with_expansion(_LINES)
