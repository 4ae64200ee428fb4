"""A small input dataset covering edge cases. All names, IDs and coordinates are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import csv

from doorgrid.registers import REGISTERS
from doorgrid.sources.schemas import column_types

ALTA = 1100015
BAIXA = 1100023
OTHER_ALTA = 2200014

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def moment(hours: float) -> datetime:
    return datetime(2023, 9, 1, tzinfo=UTC) + timedelta(hours=hours)


def update(
    update_id, cpf, hours, town=None, street="DAS FLORES", number="10", delay=1
) -> tuple:
    """Build a change feed record. Omitting the town produces a delete event."""
    address = (
        ("NO", str(town), None, "CENTRO", "RUA", street, number)
        if town
        else (None,) * 7
    )
    return (
        update_id,
        cpf,
        town is None,
        moment(hours),
        moment(hours + delay),
        *address,
    )


def _make_square(west: float, south: float) -> list[dict]:
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return [{"lon": west + dx, "lat": south + dy} for dx, dy in corners]


_BOUNDARIES = {
    ALTA: _make_square(-51.0, -11.0),
    BAIXA: _make_square(-52.0, -11.0),
    OTHER_ALTA: _make_square(-41.0, -21.0),
}
_CACHED_ADDRESS = ("RUA DAS FLORES 30", "CENTRO", "01000001", "SERRA ALTA", "NORTAO")
_SCHOOL_HEADER = (
    b"CO_ENTIDADE;CO_UF;CO_MUNICIPIO;DS_ENDERECO;NU_ENDERECO;NO_BAIRRO;CO_CEP"
)

TABLES = {
    "states": [(11, "NO", "Nortão"), (22, "SU", "Sulina")],
    "municipalities": [
        (ALTA, "Serra Alta", 11),
        (BAIXA, "Várzea", 11),
        (OTHER_ALTA, "Serra Alta", 22),
    ],
    "census_addresses": [
        (
            1,
            2022,
            11,
            ALTA,
            "CENTRO",
            "RUA",
            "",
            "DAS FLORES",
            10,
            "01000-001",
            1,
            -50.5,
            -10.5,
        ),
        (
            2,
            2022,
            11,
            ALTA,
            "CENTRO",
            "RUA",
            "",
            "DAS FLORES",
            10,
            "01000001",
            1,
            -50.5001,
            -10.5,
        ),
        (
            3,
            2022,
            11,
            ALTA,
            "CENTRO",
            "RUA",
            None,
            "DAS FLORES",
            30,
            "1000001",
            4,
            -50.502,
            -10.5,
        ),
        (
            4,
            2022,
            11,
            ALTA,
            "Vila Nova",
            "RUA",
            "",
            "Das Flores",
            10,
            "01000002",
            5,
            -50.6,
            -10.6,
        ),
        (
            5,
            2022,
            11,
            ALTA,
            None,
            "AVENIDA",
            "DOUTOR",
            "JOÃO",
            0,
            None,
            6,
            -50.7,
            -10.7,
        ),
        (
            6,
            2022,
            11,
            BAIXA,
            "CENTRO",
            "RUA",
            "",
            "DAS FLORES",
            10,
            "02000000",
            2,
            -51.5,
            -10.5,
        ),
        (
            7,
            2022,
            11,
            BAIXA,
            "SITIO",
            "RUA",
            "",
            "PERDIDA",
            7,
            "02000000",
            1,
            math.nan,
            -10.5,
        ),
        (8, 2022, 11, BAIXA, "", None, "", " ", None, "00000000", None, 0.0, 0.0),
        (
            9,
            2022,
            99,
            9999999,
            "CENTRO",
            "RUA",
            "",
            "SEM DONO",
            1,
            "09000000",
            1,
            -50.5,
            -10.4,
        ),
    ],
    "families": [
        (1, 2011, 11, ALTA, "centro", "10A", "PIO", "das  flores", "010", 1000001),
        (1, 2011, 11, ALTA, "centro", "10A", "PIO", "das  flores", "010", 1000001),
        (1, 2012, 11, BAIXA // 10, None, "RUA", "DOUTOR", "Rua das Flores", "10", None),
        (2, 2012, None, None, None, None, None, None, None, None),
        (3, 2010, 11, ALTA, "CENTRO", "RUA", None, "DAS FLORES", "10", None),
    ],
    "establishments": [
        (
            "007",
            2002,
            "11",
            "110001",
            "R. das Flores, 10",
            "LEFTOVER",
            "LEFTOVER",
            "1000001",
        ),
        ("007", 2008, "11", "110001", "LEFTOVER", 'Rua das Flores, 10 "B"', None, ""),
        ("007", 2011, "NO", "110001", None, "RUA DAS FLORES 10", "Vila Nova", None),
        ("", 2019, " 11", "1100015", None, "", None, "0"),
    ],
    "persons": [
        (
            900,
            "00000000001",
            "NO",
            str(BAIXA),
            None,
            "CENTRO",
            "RUA",
            "DAS FLORES",
            "10",
        ),
        (
            100,
            "00000000001",
            "NO",
            str(ALTA),
            None,
            "CENTRO",
            "RUA",
            "DAS FLORES",
            "10",
        ),
        (
            300,
            "00000000002",
            "nortao",
            "serra alta",
            "01000001",
            "x",
            "OUTROS",
            "X",
            "000",
        ),
        (2**40, "3", None, None, None, None, None, None, None),
    ],
    "school_lines": [
        (1, 2007, 1, _SCHOOL_HEADER),
        (1, 2007, 2, b"01;11;1100015;Avenida Doutor Jo\xe3o;SN;;"),
        (1, 2007, 3, b'02;11;1100015;"RUA DAS FLORES";30;CENTRO;1000001'),
        (1, 2007, 4, b"03;11;cut short"),
        (1, 2007, 5, b""),
    ],
    "facility_rows": [
        (1, 16, ["UF", "MUNICÍPIO", "LOGRADOURO", "NUMERO", "BAIRRO", " CEP"]),
        (1, 17, ["NO", "Várzea", "Rua das Flores\t", "10"]),
        (1, 18, []),
        (2, 16, ["UF", "CEP"]),
        (2, 17, ["NO", "02000000"]),
        (3, 17, ["NO"]),
    ],
    "geocode_cache": [
        (1, "censo_escolar", *_CACHED_ADDRESS, "cep", -50.0, -10.0, moment(5)),
        (2, "censo_escolar", *_CACHED_ADDRESS, None, None, None, moment(5)),
    ],
    "person_updates": [update(1, "00000000002", 0, BAIXA), update(2, "3", 0)],
    "match_reviews": [
        (1, None, None, None, 0, 404, None),
        (5, "RUA A", "", "0", ALTA, 1, True),
    ],
    "source_files": [
        ("person/cpf.csv", moment(0), 10, moment(-5)),
        ("person/cpf.csv.bak", moment(0), 10, moment(-5)),
    ],
}


def as_arrow(table: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types(table).items()}
    )
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    if table == "municipalities":
        return data.append_column(
            "boundary", pa.array(_BOUNDARIES[row[0]] for row in rows)
        )
    return data


def write_file(path: Path, data: pa.Table | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(data, bytes):
        path.write_bytes(data)
    elif path.suffix == ".csv":
        csv.write_csv(data, path)
    else:
        pq.write_table(data, path)


def write(data_dir: Path, **overrides: list[tuple] | None) -> str:
    """Write the tables as Parquet. An override replaces a table's rows; None skips the table."""
    for table, rows in (TABLES | overrides).items():
        if rows is not None:
            write_file(data_dir / f"{table}.parquet", as_arrow(table, rows))
    return str(data_dir)


def write_source_files(data_dir: Path) -> str:
    """Write the test dataset with the five registers in their raw source file formats."""

    def filter_year(table: str, year: int) -> pa.Table:
        return as_arrow(
            table, [row for row in TABLES[table] if row[1] == year]
        ).drop_columns("ano")

    persons = as_arrow("persons", sorted(TABLES["persons"]))
    school_lines = [row[3] for row in TABLES["school_lines"]]
    files = {
        "family/cad_familia_122011.parquet": filter_year("families", 2011),
        "family/cad_familia_122012.parquet": filter_year("families", 2012),
        "establishment/estab2002/0.parquet": filter_year(
            "establishments", 2002
        ).drop_columns("bairro"),
        "establishment/estab2008.csv": filter_year("establishments", 2008).drop_columns(
            "endereco"
        ),
        "establishment/estab2011/0.parquet": filter_year("establishments", 2011),
        "establishment/estab2019.csv": filter_year("establishments", 2019),
        "person/cpf.csv": persons.drop_columns("file_offset"),
        "school/microdados_ed_basica_2007.csv": b"\n".join(school_lines),
        "census_address/2022/11_NO.parquet": filter_year("census_addresses", 2022),
    }
    for relative_path, data in files.items():
        write_file(data_dir / relative_path, data)
    return write(data_dir, **{register.table: None for register in REGISTERS.values()})
