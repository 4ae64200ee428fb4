"""Sequential pipeline execution, where each stage reads the previous stage's Parquet output."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorgrid.storage.files import fingerprint
from doorgrid.storage.scratch import materialize_with_cleanup, release, scratch_scope
from doorgrid.storage.versioned import VersionedTable

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]


def apply_stages(stages: Stages, docs: DataFrame, data_dir: str) -> DataFrame:
    """Run the stages in order and return the final result.

    Scratch storage holds the output of at most two stages at a time.
    """
    previous_outputs = []
    for _, stage in stages:
        docs = materialize_with_cleanup(
            partial(stage, docs.sparkSession, docs, data_dir)
        )
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def materialize_stages(
    stages: Stages, docs: DataFrame, data_dir: str, out_dir: str, inputs: object
) -> DataFrame:
    """Run the stages, write each output to its ``stage_table``, and return the final result.

    ``inputs`` is a JSON-serializable cache key and must change whenever a result would. A stage is
    skipped if it already completed with the same inputs and upstream stages. Otherwise it writes a
    new table version, so an interrupted run never corrupts an earlier result.
    """
    spark, cache_key = docs.sparkSession, inputs
    for name, stage in stages:
        table = stage_table(spark, out_dir, name)
        cache_key = fingerprint([cache_key, name])
        if table.built_from != cache_key:
            with scratch_scope():
                table.replace(stage(spark, docs, data_dir), built_from=cache_key)
        docs = table.read()
    return docs


def stage_table(spark: SparkSession, out_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/{name}")
