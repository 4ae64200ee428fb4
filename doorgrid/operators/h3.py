"""Compute standard H3 cell ids with Spark expressions.

H3 projects a point onto the nearest face of an icosahedron, where the cells of each resolution
form a hexagonal lattice, seven times finer than the previous one. A lattice point is represented
as a + b*w, where w is the unit vector at 120 degrees. An index encodes one of 122 base cells,
followed by one digit per resolution that selects one of seven children.
"""

import cmath
import math
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, when

from doorgrid.functions.geo import to_cartesian, is_valid_point
from doorgrid.functions.hexgrid import RESOLUTIONS, round_to_axial
from doorgrid.functions.reuse import evaluate_once, constant_lookup_sql

# The faces of the H3 icosahedron, by face number: latitude and longitude of the centre and the
# azimuth of the first axis, in radians.
FACES = (
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
)

# For each base cell that spans several faces, the face whose axes orient its children.
HOME_FACES = {
    1: 2,
    4: 0,
    5: 1,
    11: 1,
    13: 3,
    14: 11,
    19: 2,
    22: 0,
    24: 10,
    28: 4,
    30: 0,
    35: 11,
    38: 12,
    39: 6,
    40: 7,
    43: 3,
    49: 14,
    52: 10,
    53: 4,
    54: 12,
    58: 13,
    63: 6,
    67: 5,
    68: 16,
    69: 8,
    72: 7,
    78: 15,
    81: 14,
    82: 13,
    83: 5,
    86: 9,
    91: 17,
    93: 16,
    97: 8,
    99: 17,
    102: 19,
    107: 9,
    108: 15,
    110: 18,
    116: 18,
    117: 19,
    120: 19,
}

# The index digit of the child in each direction, in 60-degree steps from the first axis.
DIGITS = (4, 6, 2, 3, 1, 5)
# A pentagon has no child in direction 4. These are the others, starting towards its home face.
PENTAGON_DIRECTIONS = (3, 5, 0, 1, 2)

_BASE_SPACING = (3 - math.sqrt(5)) / 2
_ROTATION_60_DEG = cmath.rect(1, math.pi / 3)
_OMEGA = _ROTATION_60_DEG**2
_UNIT_VECTORS = ((1, 0), (1, 1), (0, 1), (-1, 0), (-1, -1), (0, -1))
_BASE_SPAN = range(-2, 3)


def with_h3_cells(
    df: DataFrame,
    resolutions: Sequence[int] = RESOLUTIONS,
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """Add ``h3_res<n>`` for each requested resolution (1 to 15), null for invalid points."""
    if not all(1 <= resolution <= 15 for resolution in resolutions):
        raise ValueError(f"H3 resolutions must be from 1 to 15, not {resolutions}")
    projected_df = _project_to_nearest_face(df, lon, lat)
    for resolution in resolutions:
        projected_df = _with_h3_index(projected_df, resolution)
    return projected_df.select(
        *df.columns, *(f"h3_res{resolution}" for resolution in resolutions)
    )


def _project_to_nearest_face(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Add the nearest ``_face`` and face coordinates ``_u``, ``_v``, in units of base cell spacing."""
    bases = _face_basis_vectors()

    def dot_sql(weights: Iterable[str]) -> str:
        return " + ".join(f"{weight} * _{axis}" for weight, axis in zip(weights, "xyz"))

    cosines = array(
        *(expr(dot_sql(f"{x:.17e}" for x in centre)) for centre in bases[:, 0])
    )
    nearest_face = expr("int(array_position(_closeness, array_max(_closeness))) - 1")
    depth, u, v = (
        dot_sql(
            constant_lookup_sql(weights, "_face", "double")
            for weights in bases[:, axis].T
        )
        for axis in range(3)
    )
    return (
        df.withColumns(dict(zip(("_x", "_y", "_z"), to_cartesian(lon, lat))))
        .withColumn("_closeness", cosines)
        .withColumn(
            "_face", evaluate_once(when(is_valid_point(lon, lat), nearest_face))
        )
        .withColumn("_depth", expr(depth) * _BASE_SPACING)
        .selectExpr("*", f"({u}) / _depth as _u", f"({v}) / _depth as _v")
    )


def _with_h3_index(projected_df: DataFrame, resolution: int) -> DataFrame:
    """Find the cell's lattice point, traverse up to its base cell, and encode the path as an index.

    Two resolutions make the lattice exactly seven times finer along each axis, so each step moves
    up two levels using a lookup on the coordinates modulo 7.
    """
    scale = 7 ** (resolution // 2) * (2 - _OMEGA if resolution % 2 else 1)
    x = col("_u") * scale.real - col("_v") * scale.imag
    y = col("_u") * scale.imag + col("_v") * scale.real
    q, r = round_to_axial(x, y * math.sqrt(3))
    # An odd resolution starts from the cell's central child, whose digit is 0.
    a, b = (3 * q + 2 * r, q + 3 * r) if resolution % 2 else (q + r, r)
    steps = [f"_step{i}" for i in range((resolution + 1) // 2)]
    carry_a, carry_b, leading_directions, digit_pairs = _build_step_tables()
    remainders = evaluate_once(expr("int(7 * pmod(_a, 7) + pmod(_b, 7))"))
    lattice_df = projected_df.withColumns({"_a": a, "_b": b})
    for step in reversed(steps):
        grandparent = {
            "_a": expr(f"floor(_a / 7) + {constant_lookup_sql(carry_a, step)}"),
            "_b": expr(f"floor(_b / 7) + {constant_lookup_sql(carry_b, step)}"),
        }
        lattice_df = lattice_df.withColumn(step, remainders).withColumns(grandparent)

    leading_sql = f"coalesce({', '.join(constant_lookup_sql(leading_directions, step) for step in steps)}, 0)"
    base_sql = constant_lookup_sql(
        _build_base_cell_table(),
        f"int(((_face * 5 + _a + 2) * 5 + _b + 2) * 6 + {leading_sql})",
    )
    bits_sql = "_base div 6"
    for step in steps:
        bits_sql = f"shiftleft({bits_sql}, 6) | {constant_lookup_sql(digit_pairs, f'6 * {step} + _base % 6')}"
    n_unused_bits = 3 * (15 - resolution)
    fixed_bits = 1 << 59 | resolution << 52 | (1 << n_unused_bits) - 1
    index_sql = f"{fixed_bits}L | shiftleft(shiftright({bits_sql}, {3 * (resolution % 2)}), {n_unused_bits})"
    hex_sql = f"if(_base is null, null, format_string('%x', {index_sql}))"
    return lattice_df.withColumn("_base", evaluate_once(expr(base_sql))).select(
        *projected_df.columns, expr(hex_sql).alias(f"h3_res{resolution}")
    )


def _parent(a: int, b: int, is_odd: bool) -> tuple[int, int, int | None]:
    """Return the parent's lattice point and the child's direction from it (None if central).

    The parent is the quotient by 2 - w at odd resolutions and by 3 + w at even ones. The
    remainder is computed modulo 7, where w is congruent to 2 or 4, respectively.
    """
    w, scaled_a, scaled_b = (
        (2, 3 * a - b, a + 2 * b) if is_odd else (4, 2 * a + b, 3 * b - a)
    )
    directions = {
        (da + w * db) % 7: direction for direction, (da, db) in enumerate(_UNIT_VECTORS)
    }
    return round(scaled_a / 7), round(scaled_b / 7), directions.get((a + w * b) % 7)


@cache
def _build_step_tables() -> tuple[list, list, list, list]:
    """Build lookup tables by remainder pair: the carries into the grandparent's a and b, the
    leading non-central direction, and the two digits under each of the six rotations.
    """
    carry_a = []
    carry_b = []
    leading_directions = []
    digit_pairs = []
    for remainders in product(range(7), repeat=2):
        *parent, fine = _parent(*remainders, is_odd=False)
        a, b, coarse = _parent(*parent, is_odd=True)
        carry_a.append(a)
        carry_b.append(b)
        leading_directions.append(fine if coarse is None else coarse)
        digit_pairs += [
            8 * _direction_to_digit(coarse, rotation)
            + _direction_to_digit(fine, rotation)
            for rotation in range(6)
        ]
    return carry_a, carry_b, leading_directions, digit_pairs


def _direction_to_digit(direction: int | None, rotation: int) -> int:
    return 0 if direction is None else DIGITS[(direction + rotation) % 6]


@cache
def _face_basis_vectors() -> np.ndarray:
    """Return each face's orthonormal basis: its centre, its first axis and their cross product."""
    lat, lon, azimuth = np.array(FACES).T
    up = np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )
    east = np.stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)], axis=1)
    first_axis = (
        np.cos(azimuth)[:, None] * np.cross(up, east) + np.sin(azimuth)[:, None] * east
    )
    return np.stack([up, first_axis, np.cross(up, first_axis)], axis=1)


def _project_to_sphere(face: int, position: complex) -> np.ndarray:
    offset = position * _BASE_SPACING
    vector = np.array([1, offset.real, offset.imag]) @ _face_basis_vectors()[face]
    return vector / np.linalg.norm(vector)


def _direction(face: int, target: np.ndarray) -> int:
    """Return the direction from a face's centre to a point, in 60-degree steps from its first axis."""
    _, u, v = _face_basis_vectors()[face] @ target
    return round(math.atan2(v, u) * 3 / math.pi)


@cache
def _build_base_cell_table() -> list[int]:
    """Tabulate ``6 * base cell + rotation`` by face, base lattice point and leading direction.

    Base cells are numbered from north to south. The rotation maps directions on the point's face
    to directions on the base cell's home face.
    """
    centres = _face_basis_vectors()[:, 0]
    positions = [
        0,
        *(_ROTATION_60_DEG**n for n in range(6)),
        *(2 * _OMEGA**n for n in range(3)),
    ]
    cells: list[tuple[np.ndarray, int]] = []
    for face in range(len(FACES)):
        for point in (_project_to_sphere(face, position) for position in positions):
            if all(point @ existing < 0.999 for existing, _ in cells):
                cells.append((point, face))
    cells.sort(key=lambda cell: -cell[0][2])
    points = np.array([point for point, _ in cells])
    home_faces = dict(enumerate(face for _, face in cells)) | HOME_FACES

    def get_rotation(face: int, cell: int, leading: int) -> int:
        home_face, point = home_faces[cell], points[cell]
        if (
            point @ centres[home_face] < 0.8
        ):  # Only pentagons, at the vertices, are this far out.
            return _pentagon_rotation(face, home_face, point, leading)
        if face == home_face:
            return 0
        return (
            _direction(home_face, centres[face])
            + 3
            - _direction(face, centres[home_face])
        )

    table = []
    for face in range(len(FACES)):
        for position in (a + b * _OMEGA for a in _BASE_SPAN for b in _BASE_SPAN):
            cell = int(np.argmax(points @ _project_to_sphere(face, position)))
            table += [
                6 * cell + get_rotation(face, cell, leading) % 6 for leading in range(6)
            ]
    return table


def _pentagon_rotation(
    face: int, home_face: int, vertex: np.ndarray, leading: int
) -> int:
    """Return a pentagon's rotation by mapping the five faces at its vertex to its five directions."""
    start, end = (
        np.cross(vertex, _face_basis_vectors()[i, 0]) for i in (home_face, face)
    )
    face_offset = round(
        math.atan2(vertex @ np.cross(start, end), start @ end) * 2.5 / math.pi
    )
    direction_offset = (leading - _direction(face, vertex)) % 6 - 3
    return PENTAGON_DIRECTIONS[(face_offset + direction_offset) % 5] - leading
