"""Register-specific cleaning rules that turn raw columns into a treated address.

A treated address has a street line, ``bairro``, ``cep``, ``municipio`` and ``estado``. The
transforms are row-level apart from two small lookups, so they need no shuffle and also work on
streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, when

from doorgrid.functions.street import census_line, family_line, person_line
from doorgrid.functions.text import (
    CEP_DIGITS,
    empty_to_null,
    join_words,
    parse_small_integer,
    without_fillers,
    zero_pad,
)
from doorgrid.operators.joins import broadcast_if_small
from doorgrid.operators.places import Places, short_muni_code
from doorgrid.operators.standardize import AddressFields, standardize_address
from doorgrid.registers import (
    ESTABLISHMENT,
    ESTABLISHMENT_EARLY_CSV_YEAR,
    ESTABLISHMENT_FIRST_BAIRRO_YEAR,
    FAMILY,
    SCHOOL,
    AddressColumns,
)

FAMILY_FIELDS = AddressFields(
    logradouro="no_logradouro_fam",
    numero="nu_logradouro_fam",
    bairro="no_localidade_fam",
    cep="nu_cep_logradouro_fam",
    municipio="cd_ibge_cadastro",
    estado="co_uf",
)
ESTABLISHMENT_FIELDS = AddressFields(
    logradouro="logradouro",
    bairro="bairro",
    cep="cep",
    municipio="codemun",
    estado="uf",
)
PERSON_FIELDS = AddressFields(
    logradouro="logradouro",
    numero="nrologradouro",
    bairro="bairro",
    cep="cep",
    municipio="codmun_dom",
    estado="uf_dom",
)
SCHOOL_FIELDS = AddressFields(
    logradouro="ds_endereco",
    numero="nu_endereco",
    bairro="no_bairro",
    cep="co_cep",
    municipio="co_municipio",
    estado="co_uf",
)
CENSUS_FIELDS = AddressFields(cep="cep", municipio="code_muni", estado="code_state")

# Nonstandard codes and placeholder values found in the family and person registers.
FAMILY_TYPE_CODES = {"10A": "RUA"}
FAMILY_TITLE_PLACEHOLDER = "PIO"
PERSON_TYPE_PLACEHOLDER = "OUTROS"
PERSON_TEXT_PLACEHOLDER = "X"
PERSON_NUMBER_PLACEHOLDERS = ("X", "0")

TRIAL_YEAR = 2019
TRIAL_ADDRESS = AddressColumns("logradouro", municipio="cidade")

_PLACE_FIELDS = ("cep", "municipio", "estado")


def treat_families(
    families: DataFrame, places: Places, years: range | None = None
) -> DataFrame:
    """Return treated family addresses with ``id_familia`` and ``ano``.

    The street type and title are not standardized.
    """
    decoded = families.filter(FAMILY.in_years(years)).replace(
        FAMILY_TYPE_CODES, subset=["no_tip_logradouro_fam"]
    )
    street_line = family_line(
        without_fillers("no_tip_logradouro_fam", ""),
        without_fillers("no_tit_logradouro_fam", FAMILY_TITLE_PLACEHOLDER, ""),
        col("logradouro"),
        col("numero"),
    )
    return standardize_address(decoded, FAMILY_FIELDS, places).select(
        col("co_familiar_fam").alias(FAMILY.id),
        "ano",
        street_line.alias("logr_completo"),
        "bairro",
        *_PLACE_FIELDS,
    )


def unify_establishment_schema(establishments: DataFrame) -> DataFrame:
    """Align all years to one schema, ignoring values in columns that don't apply to a year."""
    has_bairro = col("ano") >= ESTABLISHMENT_FIRST_BAIRRO_YEAR
    has_logradouro = has_bairro | (col("ano") == ESTABLISHMENT_EARLY_CSV_YEAR)
    return establishments.withColumns(
        {
            "logradouro": when(has_logradouro, col("logradouro")).otherwise(
                col("endereco")
            ),
            "bairro": when(has_bairro, col("bairro")),
        }
    ).drop("endereco")


def treat_establishments(
    establishments: DataFrame, places: Places, years: range | None = None
) -> DataFrame:
    """Return treated establishment addresses with ``id_estab`` and ``ano``.

    The free-text street line keeps the column name ``logradouro``.
    """
    unified = unify_establishment_schema(
        establishments.filter(ESTABLISHMENT.in_years(years))
    )
    return standardize_address(unified, ESTABLISHMENT_FIELDS, places).select(
        empty_to_null("id_estab").alias("id_estab"),
        "ano",
        "logradouro",
        "bairro",
        *_PLACE_FIELDS,
    )


def treat_persons(persons: DataFrame, places: Places, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and treated address for the person register or its change feed.

    Placeholders are removed after standardization, so variants such as ' x ' are removed too.
    """
    street_line = person_line(
        without_fillers("tipologradouro", PERSON_TYPE_PLACEHOLDER, ""),
        without_fillers("logradouro", PERSON_TEXT_PLACEHOLDER),
        without_fillers("numero", *PERSON_NUMBER_PLACEHOLDERS),
    )
    return standardize_address(persons, PERSON_FIELDS, places).select(
        *keep,
        street_line.alias("logr_completo"),
        without_fillers("bairro", PERSON_TEXT_PLACEHOLDER).alias("bairro"),
        *_PLACE_FIELDS,
    )


def treat_schools(
    parsed_lines: DataFrame, places: Places, years: range | None = None
) -> DataFrame:
    """Return treated addresses with ``co_entidade`` and ``ano`` from successfully parsed lines."""
    valid_lines = parsed_lines.filter((col("status") == "ok") & SCHOOL.in_years(years))
    street_line = join_words("logradouro", "numero")
    return standardize_address(valid_lines, SCHOOL_FIELDS, places).select(
        SCHOOL.id, "ano", street_line.alias("logr_completo"), "bairro", *_PLACE_FIELDS
    )


def treat_census_addresses(census: DataFrame, places: Places) -> DataFrame:
    """Return treated census addresses with ``ano`` and the state label ``uf``.

    Street and locality text is not standardized.
    """
    street_cols = (
        "nom_tipo_seglogr",
        "nom_titulo_seglogr",
        "nom_seglogr",
        "num_andress",
    )
    return standardize_address(
        places.with_state_label(census), CENSUS_FIELDS, places
    ).select(
        "code_address",
        "ano",
        "uf",
        census_line(*map(col, street_cols)).alias("logradouro_completo"),
        "desc_localidade",
        *_PLACE_FIELDS,
    )


def prepare_trial(
    establishments: DataFrame, places: Places, year: int = TRIAL_YEAR
) -> DataFrame:
    """Return one year of employer addresses with zero-padded postal codes and place names.

    Standardization is skipped to evaluate how the geocoder performs on raw addresses.
    """
    states = places.states.select(col("code_state").alias("uf"), "name_state")
    cities = places.municipalities.groupBy(short_muni_code().alias("codemun")).agg(
        min_by("name_muni", "code_muni").alias("cidade")
    )
    return (
        unify_establishment_schema(establishments.filter(col("ano") == year))
        .withColumn("uf", parse_small_integer("uf"))
        .join(broadcast_if_small(states), "uf", "left")
        .join(broadcast_if_small(cities), "codemun", "left")
        .select(
            empty_to_null("logradouro").alias("logradouro"),
            empty_to_null("bairro").alias("bairro"),
            zero_pad(parse_small_integer("cep"), CEP_DIGITS).alias("cep"),
            "cidade",
            col("name_state").alias("estado"),
        )
    )
