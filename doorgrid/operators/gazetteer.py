"""Gazetteer of one census point per door, street, postal code, neighbourhood and municipality."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    min_by,
    when,
)

from doorgrid.functions.geo import is_valid_point
from doorgrid.functions.reuse import built_once
from doorgrid.functions.text import standardize_cep, standardize_text
from doorgrid.operators.joins import broadcast_if_small

MATCH_FIELDS = ("code_muni", "rua", "numero", "bairro", "cep")
STREET = ("code_muni", "rua")
DOOR = (*STREET, "numero")

# Match levels, from most to least precise.
LEVELS = ("numero", "logradouro", "cep", "bairro", "municipio")
STREET_OR_FINER = LEVELS[:2]
CEP_OR_FINER = LEVELS[:3]


class Tier(NamedTuple):
    """An address matching rule that requires an exact match on all join ``keys``."""

    nivel: str
    keys: tuple[str, ...]


# In priority order. Street names are not unique within a municipality, so doors and streets are
# matched in the address's own neighbourhood first, then in any neighbourhood.
TIERS = (
    Tier("numero", (*DOOR, "bairro")),
    Tier("numero", DOOR),
    Tier("logradouro", (*STREET, "bairro")),
    Tier("logradouro", STREET),
    Tier("cep", ("cep",)),
    Tier("bairro", ("code_muni", "bairro")),
    Tier("municipio", ("code_muni",)),
)
DOOR_IN_BAIRRO, ANY_DOOR, STREET_IN_BAIRRO, ANY_STREET, CEP, BAIRRO, MUNICIPIO = range(
    len(TIERS)
)
# The tiers the geocoder joins against. The first two also cover their per-neighbourhood tiers.
LOOKUP_TIERS = (ANY_DOOR, ANY_STREET, CEP, BAIRRO, MUNICIPIO)
AREA_TIERS = LOOKUP_TIERS[2:]


def with_census_fields(census: DataFrame) -> DataFrame:
    """Add the match fields ``rua``, ``numero``, ``bairro`` and ``cep`` to raw census rows."""
    full_name = concat_ws(" ", "nom_tipo_seglogr", "nom_titulo_seglogr", "nom_seglogr")
    has_name = standardize_text("nom_seglogr").isNotNull()
    return census.withColumns(
        {
            "rua": standardize_text(full_name),
            "numero": when(col("num_andress") > 0, col("num_andress").cast("string")),
            "bairro": standardize_text("desc_localidade"),
            "cep": standardize_cep("cep"),
        }
    ).withColumn("rua", when(has_name, col("rua")))


def usable_addresses(census: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return match fields for census rows with valid coordinates and a known municipality."""
    muni_codes = broadcast_if_small(municipalities.select("code_muni"))
    valid_rows = census.filter(is_valid_point()).join(
        muni_codes, "code_muni", "left_semi"
    )
    return with_census_fields(valid_rows).select(
        "code_address", "code_state", *MATCH_FIELDS, "lon", "lat"
    )


def tier_key() -> dict[str, Column]:
    """Return expressions that null out match fields outside the key of the row's ``tier``."""
    return {
        field: expr(f"if({_is_key_field_sql(field)}, {field}, null)")
        for field in MATCH_FIELDS
    }


def explode_by_tier(
    addresses: DataFrame, tiers: Sequence[int] = range(len(TIERS))
) -> DataFrame:
    """Explode each address into one row per eligible ``tier``, with that tier's key.

    Doors and streets without a neighbourhood are kept with a null ``bairro``.
    """
    return (
        addresses.withColumn("tier", explode(lit(list(tiers))))
        .filter(" and ".join(map(_required_field_check_sql, MATCH_FIELDS)))
        .withColumns(tier_key())
    )


def build_gazetteer(addresses: DataFrame) -> DataFrame:
    """Build one row per tier and key, using the coordinates of the smallest ``code_address``.

    Each group is represented by a real address because a centroid might not lie on any street.
    ``ANY_DOOR`` and ``ANY_STREET`` rows also include ``by_bairro``, a map from neighbourhood to
    entry, so a single join also covers the per-neighbourhood tier.
    """
    entries = (
        explode_by_tier(
            addresses, (DOOR_IN_BAIRRO, STREET_IN_BAIRRO, CEP, BAIRRO, MUNICIPIO)
        )
        .groupBy("tier", *MATCH_FIELDS)
        .agg(
            count("*").alias("n_addresses"),
            F.min("code_address").alias("code_address"),
            min_by("lon", "code_address").alias("lon"),
            min_by("lat", "code_address").alias("lat"),
        )
    )
    # Group same-named doors and streets across neighbourhoods; other entries form one-row groups.
    grouped = entries.groupBy(
        "tier", *DOOR, "cep", expr("if(rua is null, bairro, null)")
    ).agg(
        expr(
            "sort_array(collect_list(struct(code_address, lon, lat, bairro, n_addresses))) own"
        ),
        F.sum("n_addresses").alias("n_in_all"),
    )
    by_bairro = """map_from_entries(transform(filter(own, e -> e.bairro is not null),
        e -> (e.bairro, struct(tier, e.code_address as matched_address, e.lon, e.lat))))"""
    return (
        grouped.selectExpr(
            "*", "explode(sequence(if(rua is null, 0, -1), size(own) - 1)) as at"
        )
        .selectExpr("*", "at < 0 as sums_up", "own[greatest(at, 0)] as entry")
        .selectExpr(
            "tier + int(sums_up) as tier",
            *DOOR,
            "if(sums_up, null, entry.bairro) as bairro",
            "cep",
            "if(sums_up, n_in_all, entry.n_addresses) as n_addresses",
            *("entry.code_address", "entry.lon", "entry.lat"),
            f"if(sums_up, {by_bairro}, null) as by_bairro",
        )
    )


def select_tier_rows(
    gazetteer: DataFrame, tier: int, *columns: Column | str
) -> DataFrame:
    """Filter to one tier and select its key columns plus ``columns``."""
    return gazetteer.filter(f"tier = {tier}").select(*TIERS[tier].keys, *columns)


@built_once
def nivel_of(tier: str) -> Column:
    """Map the tier index in the given column to its match level."""
    return get(lit([entry.nivel for entry in TIERS]), tier)


def gazetteer_by_level(gazetteer: DataFrame) -> DataFrame:
    """Label gazetteer rows by match level, excluding the two cross-neighbourhood rollup tiers."""
    detail_rows = gazetteer.filter(~col("tier").isin(ANY_DOOR, ANY_STREET))
    return detail_rows.select(nivel_of("tier").alias("nivel"), "*").drop(
        "tier", "by_bairro"
    )


def _is_key_field_sql(field: str) -> str:
    """Return a SQL predicate that checks whether ``field`` is a key column of the row's ``tier``."""
    tier_indices = [str(i) for i, tier in enumerate(TIERS) if field in tier.keys]
    return f"tier in ({', '.join(tier_indices)})"


def _required_field_check_sql(field: str) -> str:
    is_optional = _is_key_field_sql("rua") if field == "bairro" else "false"
    return f"({field} is not null or not {_is_key_field_sql(field)} or {is_optional})"
