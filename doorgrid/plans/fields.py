"""Jobs that standardize individual fields or full addresses across registers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from doorgrid.functions import street, text
from doorgrid.operators import standardize, treat
from doorgrid.operators.joins import union_all
from doorgrid.registers import ESTABLISHMENT, FAMILY, PERSON
from doorgrid.sources.inputs import InputTables
from doorgrid.workspace import Workspace

RAW_FIELDS = standardize.AddressFields(
    *(f"typed_{field}" for field in standardize.FIELDS)
)


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase each person's street and neighbourhood, removing accents and extra spaces."""
    cleaned_cols = [
        text.standardize_text(name).alias(name) for name in ("logradouro", "bairro")
    ]
    return (
        InputTables(spark, data_dir)
        .register(PERSON)
        .select("file_offset", *cleaned_cols)
    )


def standardize_cep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's postal code as eight digits, or null if it is invalid."""
    persons = InputTables(spark, data_dir).register(PERSON, spread=False)
    return persons.select("file_offset", text.standardize_cep("cep").alias("cep"))


def standardize_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading zeros from each person's house number and normalize 'no number' variants."""
    persons = InputTables(spark, data_dir).register(PERSON, spread=False)
    return persons.select(
        "file_offset", text.standardize_number("nrologradouro").alias("numero")
    )


def lookup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each person's raw state value to its code and standard name."""
    workspace = Workspace(spark, data_dir)
    return workspace.places.with_state(
        workspace.inputs.register(PERSON, spread=False), "uf_dom"
    ).select(
        "file_offset",
        col("state.code").alias("code_state"),
        col("state.name").alias("estado"),
    )


def lookup_muni(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each person's raw municipality value to its code and standard name."""
    workspace = Workspace(spark, data_dir)
    persons = workspace.inputs.register(PERSON, spread=False)
    return workspace.places.with_place(persons, "uf_dom", "codmun_dom").select(
        "file_offset",
        col("muni.code").alias("code_muni"),
        col("muni.name").alias("municipio"),
    )


def standardize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize families, establishments and persons to one schema, keeping placeholders."""
    addresses = load_raw_and_standardized(Workspace(spark, data_dir))
    return addresses.select("register", "id", "ano", *standardize.FIELDS)


def split_street_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct employer street line into street, house number and complement."""
    parts = street.split_line(street.clean_line("logradouro"))
    lines = _establishment_lines(spark, data_dir).withColumn("parts", parts)
    return lines.select(
        "logradouro",
        "n_rows",
        street.street_of("parts").alias("rua"),
        street.number_of("parts").alias("numero"),
        street.complement_of("parts").alias("complemento"),
    )


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the abbreviated street type and title in each distinct employer street line."""
    lines = _establishment_lines(spark, data_dir)
    return lines.withColumn("expanded", street.expand_abbreviations("logradouro"))


def load_raw_and_standardized(workspace: Workspace) -> DataFrame:
    """Union the family, establishment and person registers, with raw and standardized fields."""
    establishments = treat.unify_establishment_schema(
        workspace.inputs.register(ESTABLISHMENT)
    )
    registers = [
        (
            FAMILY,
            workspace.inputs.register(FAMILY),
            "co_familiar_fam",
            treat.FAMILY_FIELDS,
        ),
        (ESTABLISHMENT, establishments, "id_estab", treat.ESTABLISHMENT_FIELDS),
        (PERSON, workspace.inputs.register(PERSON), "cpf", treat.PERSON_FIELDS),
    ]
    raw_addresses = union_all(
        df.select(
            lit(register.name).alias("register"),
            col(id_column).cast("string").alias("id"),
            register.year().alias("ano"),
            *(
                value.alias(f"typed_{field}")
                for field, value in fields.values().items()
            ),
        )
        for register, df, id_column, fields in registers
    )
    return standardize.standardize_address(raw_addresses, RAW_FIELDS, workspace.places)


def _establishment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employer register's distinct treated street lines with their row counts."""
    establishments = (
        InputTables(spark, data_dir)
        .register(ESTABLISHMENT)
        .filter(ESTABLISHMENT.in_years())
    )
    return (
        treat.unify_establishment_schema(establishments)
        .withColumn("logradouro", text.standardize_text("logradouro"))
        .groupBy("logradouro")
        .agg(count("logradouro").alias("n_rows"))
        .filter("n_rows > 0")
    )
