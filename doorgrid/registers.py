"""Definitions of the five registers: years, id and address columns, and output partitioning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from doorgrid.functions.text import as_text

PERSON_BATCHES = 50

EQUAL_AREA, H3, BOTH_GRIDS = GRIDS = ("equal-area", "h3", "both")

# The employer register's file format and schema changed over the years.
ESTABLISHMENT_EARLY_CSV_YEAR = 2008
ESTABLISHMENT_FIRST_BAIRRO_YEAR = 2011
ESTABLISHMENT_FIRST_CSV_YEAR = 2016

# Geocode cache names for schools, health facilities and establishments.
SCHOOL_CACHE = "censo_escolar"
FACILITY_CACHE = "cnes"
ESTABLISHMENT_CACHE = "rais"

# Census address use codes (``code_especie``).
DWELLING_USES = (1, 2)
SCHOOL_USE = 4
HEALTH_USE = 5
BUSINESS_USE = 6


class AddressColumns(NamedTuple):
    """Mapping of geocoder input fields to a table's column names; None marks a missing field."""

    logr_completo: str | None = "logr_completo"
    bairro: str | None = "bairro"
    cep: str | None = "cep"
    municipio: str | None = "municipio"
    estado: str | None = "estado"

    def values(self, prefix: str = "") -> dict[str, Column]:
        """Return the five fields as string columns, keyed by ``prefix`` plus the canonical name."""
        return {
            prefix + name: as_text(source) for name, source in self._asdict().items()
        }

    def renamed(self) -> list[Column]:
        """Return the five fields aliased to their canonical names."""
        return [column.alias(name) for name, column in self.values().items()]


ADDRESS = AddressColumns()


@dataclass(frozen=True)
class Register:
    """Configuration for a register. A branch is one output partition, such as a year or a batch.

    ``is_standard`` means the treated stage standardizes all address fields except the street line.
    ``grid`` and ``per_step`` (branches per step) are geolocation defaults that a run can override.
    """

    name: str
    table: str
    id: str
    years: range = range(0)
    partition_by: tuple[str, ...] = ("ano",)
    address: AddressColumns = ADDRESS
    is_standard: bool = True
    cache: str | None = None
    grid: str = EQUAL_AREA
    per_step: int | None = None

    def year(self) -> Column:
        """Return the ``ano`` column, or a null literal if the register has no years."""
        return col("ano") if self.years else lit(None).cast("int")

    def in_years(self, years: range | None = None) -> Column:
        """Return a predicate for rows in ``years``, defaulting to the register's year range."""
        years = years or self.years
        return col("ano").between(years[0], years[-1])

    def in_latest_year(self) -> Column:
        return col("ano") == self.years[-1]


FAMILY = Register(
    "family", "families", "id_familia", range(2011, 2023), grid=BOTH_GRIDS
)
ESTABLISHMENT = Register(
    "establishment",
    "establishments",
    "id_estab",
    range(2002, 2022),
    address=AddressColumns("logradouro"),
)
PERSON = Register("person", "persons", "cpf", partition_by=("lote",), per_step=10)
SCHOOL = Register(
    "school", "school_lines", "co_entidade", range(2007, 2024), cache=SCHOOL_CACHE
)
CENSUS_ADDRESS = Register(
    "census_address",
    "census_addresses",
    "code_address",
    range(2022, 2023),
    partition_by=("ano", "uf"),
    address=AddressColumns("logradouro_completo", "desc_localidade"),
    is_standard=False,
)

REGISTERS = {
    register.name: register
    for register in (FAMILY, ESTABLISHMENT, PERSON, SCHOOL, CENSUS_ADDRESS)
}


@dataclass(frozen=True)
class Scope:
    """The number of person ``batches``, and (first, last) ``years`` overrides by register name."""

    years: Mapping[str, Sequence[int]] = field(default_factory=dict)
    batches: int = PERSON_BATCHES

    def __post_init__(self):
        if self.batches < 1:
            raise ValueError("there must be at least one batch")
        for name, (first, last) in self.years.items():
            if name not in REGISTERS or not REGISTERS[name].years or first > last:
                raise ValueError(f"{name!r} can't have the years {first} to {last}")

    def years_of(self, register: Register) -> range:
        if register.name not in self.years:
            return register.years
        first, last = self.years[register.name]
        return range(first, last + 1)
