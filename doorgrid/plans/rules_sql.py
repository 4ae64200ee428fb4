"""Shared transformation rules in DuckDB SQL, over tables named after the inputs.

These queries are brute-force reference implementations of the definitions. They share no code
with the Spark jobs, so comparing the two is an independent correctness check.
"""

ADDRESS = "logr_completo, bairro, cep, municipio, estado"
EARTH_RADIUS_M = "6371007.2::DOUBLE"

_CELL_AREAS_M2 = {9: 105332.513, 8: 737327.598, 7: 5161293.360}


def text(value: str) -> str:
    uppercased = f"upper(replace({value}::VARCHAR, 'ß', 'SS'))"
    unaccented = f"translate({uppercased}, 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN')"
    stripped = rf"regexp_replace({unaccented}, '[\x{{300}}-\x{{36F}}]', '', 'g')"
    return rf"nullif(trim(regexp_replace({stripped}, '[\x09-\x0D \xA0]+', ' ', 'g'), ' '), '')"


def digits(value: str) -> str:
    return f"regexp_replace({value}::VARCHAR, '[^0-9]', '', 'g')"


def cep(value: str) -> str:
    code = digits(value)
    return f"if(length({code}) <= 8 AND ltrim({code}, '0') <> '', lpad({code}, 8, '0'), NULL)"


def number(value: str) -> str:
    cleaned = text(value)
    return f"""CASE WHEN {cleaned} IN ('SN', 'S N') THEN 'S/N'
        WHEN regexp_full_match({cleaned}, '[0-9]+')
        THEN coalesce(nullif(ltrim({cleaned}, '0'), ''), '0') ELSE {cleaned} END"""


def edit_distance(left: str, right: str) -> str:
    """Compute the character-level Levenshtein distance between two standardized strings.

    DuckDB counts bytes, so non-ASCII characters are first mapped to lowercase ASCII letters.
    """
    non_ascii = f"regexp_replace({left} || {right}, '[ -~]', '', 'g')"
    charset = (
        f"array_to_string(list_sort(list_distinct(string_split({non_ascii}, ''))), '')"
    )
    encoded = [
        f"translate({x}, {charset}, 'abcdefghijklmnopqrstuvwxyz')"
        for x in (left, right)
    ]
    return f"levenshtein({', '.join(encoded)})"


def null_safe_equals(columns: str, left: str, right: str) -> str:
    """Build a null-safe equality condition on the comma-separated columns."""
    names = columns.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def with_place(query: str, state: str, muni: str) -> str:
    """Add found_state, state_name, found_muni, muni_name and muni_state from the lookup tables."""
    return f"""
    WITH spelled AS (
        SELECT *, {text(state)} AS state_text, {text(muni)} AS muni_text FROM ({query})),
    state_forms AS (
        SELECT form, min(code_state) AS code FROM (
            SELECT code_state,
                unnest([code_state::VARCHAR, {text("abbrev_state")}, {text("name_state")}]) AS form
            FROM states) GROUP BY form),
    coded AS (
        SELECT spelled.*, f.code AS found_state, coalesce(m7.code_muni, m6.code, mn.code)
            AS found_muni
        FROM spelled LEFT JOIN state_forms f ON f.form = state_text
        LEFT JOIN municipalities m7 ON m7.code_muni::VARCHAR = muni_text
        LEFT JOIN (SELECT left(code_muni::VARCHAR, 6) AS form, min(code_muni) AS code
            FROM municipalities GROUP BY ALL) m6 ON m6.form = muni_text
        LEFT JOIN (SELECT {text("name_muni")} AS form, code_state, min(code_muni) AS code
            FROM municipalities GROUP BY ALL) mn ON mn.form = muni_text AND mn.code_state = f.code)
    SELECT coded.* EXCLUDE (state_text, muni_text), s.name AS state_name, m.name AS muni_name,
        m.code_state AS muni_state
    FROM coded
    LEFT JOIN (SELECT *, {text("name_state")} AS name FROM states) s ON s.code_state = found_state
    LEFT JOIN (SELECT *, {text("name_muni")} AS name FROM municipalities) m
        ON m.code_muni = found_muni"""


def with_line_parts(query: str, line: str) -> str:
    """Parse a street line into rua, numero and complemento columns."""
    return f"""
    WITH worded AS (
        SELECT *, string_split({text(f"replace({line}, ',', ' ')")}, ' ') AS words FROM ({query})),
    marked AS (
        SELECT *, list_filter(range(3, len(words) + 1),
            lambda i: regexp_full_match(words[i], '[0-9]+|S/N'))[1] AS k FROM worded)
    SELECT * EXCLUDE (words, k),
        array_to_string(CASE WHEN k IS NULL THEN words
            WHEN k > 3 AND words[k - 1] IN ('N', 'Nº') THEN words[1:k - 2]
            ELSE words[1:k - 1] END, ' ') AS rua,
        nullif(nullif(ltrim(words[k], '0'), ''), 'S/N') AS numero,
        nullif(array_to_string(words[k + 1:], ' '), '') AS complemento
    FROM marked"""


def with_match_fields(query: str, address: str = ADDRESS) -> str:
    """Add a struct ``f`` of the match fields: code_muni, rua, numero, bairro and cep."""
    line, bairro, postcode, muni, state = address.split(", ")
    return f"""
    SELECT * EXCLUDE (found_state, found_muni, state_name, muni_name, muni_state, rua, numero,
            complemento),
        struct_pack(code_muni := found_muni, rua, numero, bairro := {text(bairro)},
            cep := {cep(postcode)}) AS f
    FROM ({with_line_parts(with_place(query, state, muni), line)})"""


def has_valid_coordinates(table: str = "") -> str:
    lon, lat = (f"{table}.{axis}".lstrip(".") for axis in ("lon", "lat"))
    return f"""coalesce({lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90
        AND isfinite({lon} + {lat}) AND NOT ({lon} = 0 AND {lat} = 0), false)"""


def great_circle_distance(a: str, b: str) -> str:
    """Compute the haversine distance in metres between the lon/lat of two tables or structs."""
    return f"""(2 * {EARTH_RADIUS_M} * asin(sqrt(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""


def hex_side_length(resolution: int) -> str:
    return f"sqrt(2 * {_CELL_AREAS_M2[resolution]}::DOUBLE / (3 * sqrt(3)))"


def hexagon(resolution: int) -> str:
    """Return a valid point's axial (q, r) struct: the nearest of four candidate cell centres."""
    s = hex_side_length(resolution)
    x = f"({EARTH_RADIUS_M} * radians(lon) * cos(pi() / 12))"
    y = f"({EARTH_RADIUS_M} * sin(radians(lat)) / cos(pi() / 12))"
    r = f"({y} / (1.5 * {s}))"
    q = f"({x} / (sqrt(3) * {s}) - {r} / 2)"
    candidates = f"""list_transform([0, 1, 2, 3], lambda n:
        struct_pack(q := floor({q})::BIGINT + n % 2, r := floor({r})::BIGINT + n // 2))"""
    dist_sq = (
        f"pow({s} * sqrt(3) * (h.q + h.r / 2) - {x}, 2) + pow(1.5 * {s} * h.r - {y}, 2)"
    )
    return f"(list_min(list_transform({candidates}, lambda h: struct_pack(gap := {dist_sq}, h)))).h"


def cell(resolution: int) -> str:
    id_expr = f"'{resolution}:' || c.q || ':' || c.r"
    id_list = f"list_transform([{hexagon(resolution)}], lambda c: {id_expr})"
    return f"CASE WHEN {has_valid_coordinates()} THEN {id_list}[1] END"


def xy_to_lon_lat(x: str, y: str) -> str:
    """Convert projected grid coordinates to lon and lat columns."""
    return f"""degrees(({x}) / ({EARTH_RADIUS_M} * cos(pi() / 12))) AS lon,
        degrees(asin(greatest(-1, least(1, ({y}) * cos(pi() / 12) / {EARTH_RADIUS_M})))) AS lat"""


def point_in_ring(point: str, ring: str) -> str:
    a, b = f"{ring}[i]", f"{ring}[i + 1]"
    lons, lats = (f"[v.{axis} FOR v IN {ring}]" for axis in ("lon", "lat"))
    return f"""{point}.lon BETWEEN list_min({lons}) AND list_max({lons})
        AND {point}.lat BETWEEN list_min({lats}) AND list_max({lats})
        AND len(list_filter(range(1, len({ring})), lambda i:
            ({a}.lat > {point}.lat) <> ({b}.lat > {point}.lat) AND {point}.lon < {a}.lon
            + ({b}.lon - {a}.lon) * ({point}.lat - {a}.lat) / ({b}.lat - {a}.lat))) % 2 = 1"""


CELLS = ", ".join(
    f"{cell(resolution)} AS cell_res{resolution}" for resolution in _CELL_AREAS_M2
)

CENSUS_POINTS = f"SELECT * FROM census_addresses WHERE {has_valid_coordinates()}"

USABLE_ADDRESSES = f"""
SELECT code_address, code_state, code_muni,
    if({text("nom_seglogr")} IS NULL, NULL,
        {text("concat_ws(' ', nom_tipo_seglogr, nom_titulo_seglogr, nom_seglogr)")}) AS rua,
    if(num_andress > 0, num_andress::VARCHAR, NULL) AS numero,
    {text("desc_localidade")} AS bairro, {cep("cep")} AS cep, lon, lat
FROM ({CENSUS_POINTS}) WHERE code_muni IN (SELECT code_muni FROM municipalities)"""

# Join keys for each match level.
LEVEL_FIELDS = {
    "numero": ("code_muni", "rua", "numero"),
    "logradouro": ("code_muni", "rua"),
    "cep": ("cep",),
    "bairro": ("code_muni", "bairro"),
    "municipio": ("code_muni",),
}


def _level_rows(level: str, join_keys: tuple[str, ...]) -> str:
    group_by = (*join_keys, "bairro") if "rua" in join_keys else join_keys
    fields = ("code_muni", "rua", "numero", "bairro", "cep")
    return f"""
    SELECT '{level}' AS nivel, {", ".join(f if f in group_by else f"NULL AS {f}" for f in fields)},
        count(*) AS n_addresses, min(u.code_address) AS code_address,
        arg_min(lon, u.code_address) AS lon, arg_min(lat, u.code_address) AS lat
    FROM usable u WHERE {" AND ".join(f"u.{f} IS NOT NULL" for f in join_keys)}
    GROUP BY {", ".join(group_by)}"""


GAZETTEER = f"WITH usable AS MATERIALIZED ({USABLE_ADDRESSES}) " + " UNION ALL ".join(
    _level_rows(*level) for level in LEVEL_FIELDS.items()
)


def with_match(query: str, address: str = ADDRESS) -> str:
    """Add the match fields ``f`` and the best-matching gazetteer row ``g``."""
    return with_best_match(with_match_fields(query, address))


def with_best_match(fields_query: str) -> str:
    matches = " UNION ALL ".join(
        f"""SELECT f, {rank} AS rank, g FROM asked JOIN gazetteer g
        ON g.nivel = '{level}' AND {" AND ".join(f"g.{name} = f.{name}" for name in fields)}"""
        for rank, (level, fields) in enumerate(LEVEL_FIELDS.items())
    )
    return f"""
    WITH gazetteer AS MATERIALIZED ({GAZETTEER}),
    fielded AS MATERIALIZED ({fields_query}),
    asked AS (SELECT DISTINCT f FROM fielded),
    winners AS (
        SELECT f, g FROM ({matches}) QUALIFY row_number() OVER (PARTITION BY f
            ORDER BY rank, coalesce(g.bairro = f.bairro, false) DESC, g.code_address) = 1)
    SELECT fielded.*, g
    FROM fielded LEFT JOIN winners ON fielded.f IS NOT DISTINCT FROM winners.f"""


def with_location(query: str, address: str = ADDRESS) -> str:
    return f"SELECT * EXCLUDE (f, g), g.nivel, g.lon, g.lat FROM ({with_match(query, address)})"


CURRENT_CACHE = f"""
SELECT * FROM geocode_cache QUALIFY row_number() OVER (
    PARTITION BY cache_name, {ADDRESS} ORDER BY cached_at DESC, entry_id DESC) = 1"""


def with_cached_location(query: str, cache_name: str, address: str = ADDRESS) -> str:
    join_keys = zip(address.split(", "), ADDRESS.split(", "))
    columns = (
        f"if(c.entry_id IS NULL, t.{n}, c.{n}) AS {n}" for n in ("nivel", "lon", "lat")
    )
    return f"""
    SELECT t.* EXCLUDE (nivel, lon, lat), {", ".join(columns)}, c.entry_id IS NOT NULL AS from_cache
    FROM ({with_location(query, address)}) t
    LEFT JOIN (SELECT * FROM ({CURRENT_CACHE}) WHERE cache_name = '{cache_name}') c
        ON {" AND ".join(f"t.{left} IS NOT DISTINCT FROM c.{right}" for left, right in join_keys)}"""
