"""Jobs that repair, backfill and link addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorgrid.analysis import clusters, history, linkage, postal
from doorgrid.operators.geocode import match_fields
from doorgrid.registers import CENSUS_ADDRESS, ESTABLISHMENT, FAMILY, PERSON
from doorgrid.sources.inputs import InputTables
from doorgrid.workspace import Workspace


def cep_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postal code's municipality, main neighbourhood and size from the census."""
    return postal.build_postal_directory(Workspace(spark, data_dir).usable_addresses())


def cep_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postal code's geometric median, a central point that is robust to outliers."""
    return postal.compute_geometric_medians(
        InputTables(spark, data_dir).register(CENSUS_ADDRESS, spread=False)
    )


def repair_person_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute persons' municipalities from the postal code, and postal codes from the street."""
    workspace = Workspace(spark, data_dir)
    fields_df = match_fields(
        workspace.person_addresses(), workspace.places, keep=["file_offset"]
    )
    repaired = postal.with_repairs(fields_df, workspace.usable_addresses())
    return repaired.select("file_offset", "code_muni", "cep", "repair")


def backfill_establishment_bairro(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill an establishment's missing neighbourhood from its other years on the same street."""
    return history.backfill_bairro(
        Workspace(spark, data_dir, out_dir).addresses(ESTABLISHMENT)
    )


def street_variant_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster street spellings in the person register, using the most frequent as canonical."""
    return clusters.cluster_street_variants(
        Workspace(spark, data_dir, out_dir).match_fields(PERSON)
    )


def establishments_at_homes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the other entities at each establishment's address in the latest employer year."""
    workspace = Workspace(spark, data_dir, out_dir)
    current = workspace.stacked(ESTABLISHMENT, FAMILY, PERSON).filter(
        ESTABLISHMENT.in_latest_year() | (col("register") == PERSON.name)
    )
    fields_df = match_fields(
        current, workspace.places, keep=["register", "id"], is_standard=True
    )
    return linkage.count_colocated_entities(fields_df)


def approx_similar_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find similar employer and person street lines within a municipality, for record linkage."""
    workspace = Workspace(spark, data_dir, out_dir)
    return linkage.find_similar_street_lines(
        workspace.stacked(ESTABLISHMENT), workspace.stacked(PERSON)
    )
