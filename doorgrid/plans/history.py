"""Jobs that track families, establishments, schools and persons over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorgrid.analysis import history
from doorgrid.operators.standardize import AddressFields
from doorgrid.operators.treat import ESTABLISHMENT_FIELDS, FAMILY_FIELDS
from doorgrid.registers import ESTABLISHMENT, FAMILY, SCHOOL, Register
from doorgrid.workspace import Workspace


def family_address_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each family's address history, with the first and last year at each residence."""
    return history.compute_address_spells(
        Workspace(spark, data_dir, out_dir).addresses(FAMILY)
    )


def family_moves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect family moves of over 500 metres, ignoring spelling changes and coarse matches."""
    return history.detect_moves(Workspace(spark, data_dir, out_dir).points(FAMILY))


def migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count families that changed municipality year over year, by origin and destination."""
    residences = _with_code_muni(Workspace(spark, data_dir), FAMILY, FAMILY_FIELDS)
    return history.compute_migration_flows(
        residences.withColumnRenamed("co_familiar_fam", FAMILY.id)
    )


def cell_family_change(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count families, arrivals and departures in each resolution 8 cell for every year."""
    return history.compute_cell_changes(
        Workspace(spark, data_dir, out_dir).points(FAMILY), FAMILY.years
    )


def establishment_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, opened, closed, moved-in and moved-out establishments per municipality-year."""
    establishments = _with_code_muni(
        Workspace(spark, data_dir), ESTABLISHMENT, ESTABLISHMENT_FIELDS
    )
    return history.compute_turnover(establishments, ESTABLISHMENT.years)


def school_best_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each school's best point across all years and measure how far the others deviate."""
    return history.select_best_school_locations(
        Workspace(spark, data_dir, out_dir).points(SCHOOL)
    )


def merge_person_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored, geocoded person table and return the updated table."""
    workspace = Workspace(spark, data_dir, out_dir)
    person_table = workspace.person_locations("person/current")
    person_table.merge(workspace.inputs.table("person_updates"))
    return person_table.read()


def _with_code_muni(
    workspace: Workspace, register: Register, fields: AddressFields
) -> DataFrame:
    df = workspace.inputs.register(register, spread=False).filter(register.in_years())
    enriched = workspace.places.with_place(df, fields.estado, fields.municipio)
    return enriched.withColumn("code_muni", col("muni.code"))
