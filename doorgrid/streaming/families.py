"""Standardize and geolocate family register files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from doorgrid.functions.hexgrid import cell_columns
from doorgrid.operators.geocode import LOCATION
from doorgrid.operators.treat import treat_families
from doorgrid.registers import FAMILY
from doorgrid.storage.partitioned import read_partitions
from doorgrid.streaming.landing import read_landing_stream, run_available_now
from doorgrid.workspace import Workspace


def stream_geolocate_families(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Geolocate new family files, append them to a year-partitioned table, and return the table.

    Files arrive in ``families.parquet`` under ``landing_dir``, which defaults to ``data_dir``.
    Each file is processed exactly once, even across restarts.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    families = read_landing_stream(spark, landing_dir or data_dir, FAMILY.table)
    geocoded = workspace.locate(FAMILY, treat_families(families, workspace.places))
    geolocated = geocoded.select(FAMILY.id, "ano", *LOCATION).withColumns(
        cell_columns()
    )
    path = workspace.path("family_stream/geolocated")
    writer = (
        geolocated.writeStream.format("parquet").partitionBy("ano").option("path", path)
    )
    run_available_now(writer, workspace.path("family_stream/progress"))
    return read_partitions(spark, path, geolocated.schema)
