"""DuckDB SQL for the expected output of the ``streaming.updates`` jobs over the full feed."""

from doorgrid.plans.history_sql import (
    LATEST_UPDATES,
    MERGED_PERSONS,
    REGISTERED_PERSONS,
    geolocated_persons_sql,
)
from doorgrid.plans.registers_sql import PERSON_ADDRESSES, treat_persons_sql
from doorgrid.plans.rules_sql import ADDRESS, CELLS, with_location, with_place

_CHANGES = """
SELECT DISTINCT *, epoch_us(received_at) - epoch_us(changed_at) > 168 * 3600e6 AS is_late
FROM person_updates WHERE NOT is_removal"""

_TREATED_CHANGES = treat_persons_sql(_CHANGES, "update_id, cpf, changed_at, is_late")

GEOLOCATED_UPDATES = f"""
SELECT update_id, cpf, changed_at, is_late, nivel, lon, lat, {CELLS}
FROM ({with_location(_TREATED_CHANGES)})"""

CURRENT_ADDRESSES = f"""
SELECT cpf, update_id, changed_at, is_removal,
    {", ".join(f"if(is_removal, NULL, {field}) AS {field}" for field in ADDRESS.split(", "))}
FROM ({treat_persons_sql(LATEST_UPDATES, "cpf, update_id, changed_at, is_removal")})"""

DAILY_MATCH_RATES = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, count(*) AS n_updates,
    count(nivel) AS n_matched, count(*) FILTER (nivel IN ('numero', 'logradouro')) AS n_precise,
    n_precise / n_updates AS precise_share
FROM ({with_location(_TREATED_CHANGES)}) WHERE NOT is_late GROUP BY change_day"""

NEW_ADDRESSES = with_location(
    f"SELECT {ADDRESS} FROM ({_TREATED_CHANGES}) EXCEPT SELECT {ADDRESS} FROM ({PERSON_ADDRESSES})"
)

MUNICIPALITY_MOVES = f"""
SELECT update_id, cpf, changed_at, lag(found_muni) OVER person AS from_muni, found_muni AS to_muni,
    (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER person)) // 1000000 AS gap_seconds
FROM ({with_place(_CHANGES, "uf_dom", "codmun_dom")}) WHERE found_muni IS NOT NULL
WINDOW person AS (PARTITION BY cpf ORDER BY changed_at, update_id) QUALIFY from_muni <> to_muni"""

CELL_POPULATION = f"""
SELECT cell_res7, count(*) FILTER (at_start) AS n_start, count(*) FILTER (NOT at_start) AS n_now
FROM (SELECT cell_res7, true AS at_start FROM ({geolocated_persons_sql(REGISTERED_PERSONS)})
    UNION ALL SELECT cell_res7, false FROM ({MERGED_PERSONS}))
WHERE cell_res7 IS NOT NULL GROUP BY cell_res7"""
