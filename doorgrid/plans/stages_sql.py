"""DuckDB reference queries for the jobs in ``plans.stages``."""

from doorgrid.plans import registers_sql

_REGISTERS = {
    "family": ("ano", "id_familia", registers_sql.GEOLOCATED_FAMILIES),
    "establishment": ("ano", "id_estab", registers_sql.GEOLOCATED_ESTABLISHMENTS),
    "person": ("lote", "cpf", registers_sql.GEOLOCATED_PERSONS),
    "school": ("ano", "co_entidade", registers_sql.GEOLOCATED_SCHOOLS),
    "census_address": (
        "ano || '/' || uf",
        "code_address",
        registers_sql.GEOLOCATED_CENSUS_ADDRESSES,
    ),
}

ALL_GEOLOCATED = " UNION ALL ".join(
    f"""SELECT '{register}' AS register, ({branch})::VARCHAR AS branch, {id_col}::VARCHAR AS id,
        nivel, lon, lat FROM ({query})"""
    for register, (branch, id_col, query) in _REGISTERS.items()
)

MANIFEST = f"""
SELECT register, unnest(['treated', 'geolocated']) AS stage, branch, n_rows,
    unnest([NULL, n_points]) AS n_located
FROM (SELECT register, branch, count(*) AS n_rows, count(lon) AS n_points
    FROM ({ALL_GEOLOCATED}) GROUP BY ALL)"""
