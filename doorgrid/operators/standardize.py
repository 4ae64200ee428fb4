"""Map source-specific address columns to a standardized schema."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from doorgrid.functions.text import (
    as_text,
    standardize_cep,
    standardize_number,
    standardize_text,
)
from doorgrid.operators.places import Places
from doorgrid.sources.columns import require_columns


@dataclass(frozen=True)
class AddressFields:
    """The source column of each address field, or None if the table has no such column."""

    logradouro: str | None = None
    numero: str | None = None
    bairro: str | None = None
    cep: str | None = None
    municipio: str | None = None
    estado: str | None = None

    def sources(self) -> list[str]:
        return [source for source in asdict(self).values() if source]

    def values(self) -> dict[str, Column]:
        """Return each field's source column as text, or null if the field is unmapped."""
        return {field: as_text(source) for field, source in asdict(self).items()}


FIELDS = tuple(asdict(AddressFields()))


def standardize_address(
    df: DataFrame, fields: AddressFields, places: Places
) -> DataFrame:
    """Set the six standardized fields, keeping other columns. No rows are dropped or duplicated."""
    require_columns(df.columns, fields.sources(), "the address table")
    raw = {field: source or as_text(None) for field, source in asdict(fields).items()}
    standardized = {
        "logradouro": standardize_text(raw["logradouro"]),
        "numero": standardize_number(raw["numero"]),
        "bairro": standardize_text(raw["bairro"]),
        "cep": standardize_cep(raw["cep"]),
        "municipio": col("muni.name"),
        "estado": col("state.name"),
    }
    resolved = places.with_place(df, raw["estado"], raw["municipio"])
    return resolved.withColumns(standardized).drop("state", "muni")
