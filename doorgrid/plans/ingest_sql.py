"""DuckDB SQL equivalents of the jobs in ``plans.ingest``."""

from doorgrid.plans.rules_sql import cep, text, with_place

EXPECTED_SOURCES = """
WITH years AS (SELECT range::INT AS ano FROM range(2002, 2024)),
sources AS (
    SELECT 'family/cad_familia_12' || ano || '.parquet' AS path, 'family' AS register, ano,
        NULL::VARCHAR AS uf
    FROM years WHERE ano BETWEEN 2011 AND 2022
    UNION ALL SELECT 'school/microdados_ed_basica_' || ano || '.csv', 'school', ano, NULL
    FROM years WHERE ano >= 2007
    UNION ALL SELECT 'establishment/estab' || ano || if(ano = 2008 OR ano >= 2016, '.csv', ''),
        'establishment', ano, NULL
    FROM years WHERE ano <= 2021
    UNION ALL SELECT 'person/cpf.csv', 'person', NULL, NULL
    UNION ALL SELECT 'census_address/2022/' || code_state || '_' || abbrev_state || '.parquet',
        'census_address', 2022, code_state || '_' || abbrev_state
    FROM states)
SELECT *, if(path LIKE '%.csv', 'csv', 'parquet') AS file_format,
    CASE WHEN register = 'school' THEN 'ISO-8859-1' WHEN path LIKE '%.csv' THEN 'UTF-8' END
        AS encoding
FROM sources"""

SOURCE_CHANGES = f"""
WITH aged AS (
    SELECT *, (file_path, size_bytes, modified_at) AS file,
        dense_rank() OVER (ORDER BY scanned_at DESC) AS age
    FROM source_files),
compared AS (
    SELECT path, register, ano, count(*) FILTER (age = 1) AS n_files,
        coalesce(sum(size_bytes) FILTER (age = 1), 0)::BIGINT AS total_bytes,
        list_sort(list(file) FILTER (age = 1)) AS latest,
        list_sort(list(file) FILTER (age = 2)) AS earlier
    FROM ({EXPECTED_SOURCES}) LEFT JOIN aged
        ON file_path = path OR starts_with(file_path, path || '/')
    GROUP BY ALL)
SELECT path, register, ano, n_files, total_bytes,
    CASE WHEN latest IS NULL AND earlier IS NULL THEN 'missing' WHEN earlier IS NULL THEN 'added'
        WHEN latest IS NULL THEN 'removed' WHEN latest = earlier THEN 'unchanged'
        ELSE 'changed' END AS status,
    status IN ('added', 'changed') AS rebuild
FROM compared"""

BATCHED_PERSONS = """
SELECT *, row_number() OVER (ORDER BY file_offset) - 1 AS n_before,
    printf('%02d', n_before // ceil(count(*) OVER () / 50)::BIGINT + 1) AS lote
FROM persons"""

PERSON_BATCHES = f"""
SELECT lote, count(*) AS n_rows, min(n_before) AS n_skip, min(file_offset) AS first_offset,
    max(file_offset) AS last_offset
FROM ({BATCHED_PERSONS}) GROUP BY lote"""

_SCHOOL_NAMES = (
    "CO_ENTIDADE CO_UF CO_MUNICIPIO DS_ENDERECO NU_ENDERECO NO_BAIRRO CO_CEP".split()
)
_SCHOOL_FIELDS = ", ".join(
    f"if(status = 'ok', nullif(l.fields[list_position(h.fields, '{name}')], ''), NULL)"
    f" AS {name.lower()}"
    for name in _SCHOOL_NAMES
)
_CSV_FIELD = '("(?:[^"]|"")*"|[^";]*);'

PARSED_SCHOOL_LINES = f"""
WITH decoded AS (
    SELECT *, concat(array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''), ';')
            AS line
    FROM school_lines),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line, '(?:{_CSV_FIELD})*') THEN
        [if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line, '{_CSV_FIELD}', 1)] END AS fields
    FROM decoded)
SELECT l.file_id, l.line_no, l.ano,
    CASE WHEN NOT coalesce(list_has_all(h.fields, {_SCHOOL_NAMES}), false) THEN 'bad_header'
        WHEN len(l.fields) = len(h.fields) THEN 'ok' ELSE 'malformed' END AS status,
    {_SCHOOL_FIELDS}
FROM split l LEFT JOIN (SELECT * FROM split WHERE line_no = 1) h USING (file_id)
WHERE l.line_no > 1 AND octet_length(l.raw_line) > 0"""

DEFECTIVE_PERSONS = f"""
SELECT file_offset, cpf, concat_ws(',',
    if(regexp_full_match(cpf, '[0-9]{{11}}'), NULL, 'bad_id'),
    if(count(*) OVER (PARTITION BY cpf) > 1, 'repeated_id', NULL),
    if(found_state IS NULL, 'unknown_state', NULL),
    if(found_muni IS NULL, 'unknown_muni', NULL),
    if(found_state <> muni_state, 'state_mismatch', NULL),
    if({cep("cep")} IS NULL, 'bad_cep', NULL),
    if({text("logradouro")} <> 'X', NULL, 'no_street')) AS reasons
FROM ({with_place("FROM persons", "uf_dom", "codmun_dom")}) QUALIFY reasons <> ''"""

FACILITY_ADDRESSES = """
WITH trimmed AS (
    SELECT sheet_id, row_no, [nullif(trim(cell, ' ' || chr(9)), '') FOR cell IN cells] AS cells
    FROM facility_rows)
SELECT sheet_id, r.row_no, r.cells[list_position(h.cells, 'UF')] AS uf,
    r.cells[list_position(h.cells, 'MUNICÍPIO')] AS municipio,
    nullif(concat_ws(' ', r.cells[list_position(h.cells, 'LOGRADOURO')],
        r.cells[list_position(h.cells, 'NUMERO')]), '') AS logradouro_completo,
    r.cells[list_position(h.cells, 'BAIRRO')] AS bairro,
    r.cells[list_position(h.cells, 'CEP')] AS cep
FROM trimmed r JOIN trimmed h USING (sheet_id)
WHERE r.row_no > 16 AND h.row_no = 16
    AND list_has_all(h.cells, ['UF', 'MUNICÍPIO', 'LOGRADOURO', 'NUMERO', 'BAIRRO', 'CEP'])"""

TRIAL_ESTABLISHMENTS = """
WITH typed AS (
    SELECT nullif(logradouro, '') AS logradouro, nullif(bairro, '') AS bairro, codemun,
        CASE WHEN regexp_full_match(trim(uf, ' '), '[0-9]{1,9}') THEN uf::INT END AS uf,
        CASE WHEN regexp_full_match(trim(cep, ' '), '[0-9]{1,9}') THEN cep::INT END AS cep
    FROM establishments WHERE ano = 2019)
SELECT logradouro, bairro, printf('%08d', cep) AS cep,
    (SELECT arg_min(name_muni, code_muni) FROM municipalities
        WHERE left(code_muni::VARCHAR, 6) = codemun) AS cidade,
    (SELECT name_state FROM states WHERE code_state = uf) AS estado
FROM typed"""
