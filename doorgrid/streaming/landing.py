"""Read a landing table as a file stream and process all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from doorgrid.sources.schemas import SCHEMAS
from doorgrid.storage.scratch import materialize, scratch_scope

MAX_FILES_PER_BATCH = 10_000
# Version 0 is reserved for a table's initial state, before the stream starts.
FIRST_VERSION = 1


def read_landing_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream ``<table>.parquet`` under ``data_dir``, either one file or a landing directory."""
    reader = spark.readStream.schema(SCHEMAS[table])
    # A file stream needs a directory or glob path; the braces make this a glob with one match.
    path = f"{data_dir}/{{{table}.parquet}}"
    return reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH).parquet(path)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all available data, resuming from the checkpoint in ``checkpoint_dir``."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def drain_in_batches(
    stream: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], object]
) -> None:
    """Call ``handler`` with each new micro-batch and its version number.

    An interrupted batch is replayed with the same version. Each batch is materialized in the
    caller's session, so it can be read repeatedly and with adaptive query execution. The batch
    and any scratch tables created by ``handler`` are released when the batch finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                materialize(batch_df, session=stream.sparkSession),
                FIRST_VERSION + batch_id,
            )

    run_available_now(stream.writeStream.foreachBatch(process_batch), checkpoint_dir)
