"""Streaming jobs that consume the person register's change feed.

Each job processes the files that have arrived in ``person_updates.parquet`` since its last run
with the same ``out_dir``, updates its output table, and returns that table. Updates may be
duplicated, out of order or arbitrarily late, so no job uses a watermark. Writes are versioned by
batch, so replaying a batch after a restart is idempotent. Until the first file arrives, a job's
output is the same as if it had processed an empty file.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    struct,
    unix_micros,
)

from doorgrid.functions.hexgrid import cell_columns
from doorgrid.operators.gazetteer import STREET_OR_FINER
from doorgrid.operators.geocode import LOCATION
from doorgrid.operators.joins import null_safe_anti_join, union_all
from doorgrid.operators.merge import UPDATE_ORDER, select_newer_updates, treat_updates
from doorgrid.operators.ordering import with_adjacent_values
from doorgrid.operators.treat import treat_persons
from doorgrid.registers import ADDRESS, PERSON
from doorgrid.storage.scratch import materialize
from doorgrid.storage.upserts import UpsertTable
from doorgrid.storage.versioned import VersionedTable
from doorgrid.streaming.landing import (
    FIRST_VERSION,
    read_landing_stream,
    drain_in_batches,
)
from doorgrid.workspace import Workspace

FEED = "person_updates"
LATE_AFTER_HOURS = 168

_MICROS_PER_HOUR = 3_600_000_000


def is_late() -> Column:
    delay = unix_micros("received_at") - unix_micros("changed_at")
    return delay > LATE_AFTER_HOURS * _MICROS_PER_HOUR


def stream_geolocate_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and geolocate address changes, and store them without the address columns."""
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.versioned("geolocated_updates/table")
    keep_columns = ["update_id", "cpf", "changed_at", "is_late"]

    def geolocate_batch(changes: DataFrame, version: int) -> None:
        new_updates = _deduplicate_updates(changes, table, version).withColumn(
            "is_late", is_late()
        )
        table.append(
            _geocode_updates(workspace, new_updates, keep_columns).withColumns(
                cell_columns()
            ),
            version,
        )

    changes = _read_address_changes(spark, data_dir)
    _consume_feed(
        changes, workspace.path("geolocated_updates/progress"), geolocate_batch, table
    )
    return table.read()


def stream_current_address(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each person's latest standardized address. Removals become null-address tombstones."""
    workspace = Workspace(spark, data_dir, out_dir)
    table = UpsertTable(workspace.versioned("current_address/table"), ["cpf"])

    def upsert_batch(updates: DataFrame, version: int) -> None:
        table.upsert(
            treat_updates(
                select_newer_updates(updates, table, version), workspace.places
            ),
            version,
        )

    _consume_feed(
        read_landing_stream(spark, data_dir, FEED),
        workspace.path("current_address/progress"),
        upsert_batch,
        table,
    )
    return table.read()


def stream_daily_match_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count matched and precisely matched changes per UTC day; route late ones to a side table."""
    workspace = Workspace(spark, data_dir, out_dir)
    counts = workspace.versioned("daily_match_rate/table")
    counted_table = workspace.versioned("daily_match_rate/counted_updates")
    late_table = workspace.versioned("daily_match_rate/late_updates")
    epoch_day = floor(unix_micros("changed_at") / (24 * _MICROS_PER_HOUR)).cast("int")
    metrics = {
        "n_updates": count("*"),
        "n_matched": count("nivel"),
        "n_precise": count_if(col("nivel").isin(*STREET_OR_FINER)),
    }

    def aggregate_batch(changes: DataFrame, version: int) -> None:
        late_table.append(
            _deduplicate_updates(changes.filter(is_late()), late_table, version),
            version,
        )
        on_time = _deduplicate_updates(
            changes.filter(~is_late()), counted_table, version
        )
        match_levels = counted_table.append(
            _geocode_updates(workspace, on_time, UPDATE_ORDER).drop("lon", "lat"),
            version,
        )
        by_day = match_levels.groupBy(
            date_from_unix_date(epoch_day).alias("change_day")
        )
        counts.append(
            by_day.agg(*(expr.alias(name) for name, expr in metrics.items())), version
        )

    changes = _read_address_changes(spark, data_dir)
    _consume_feed(
        changes, workspace.path("daily_match_rate/progress"), aggregate_batch, counts
    )
    sums = (F.sum(name).alias(name) for name in metrics)
    totals = counts.read().groupBy("change_day").agg(*sums)
    return totals.withColumn("precise_share", col("n_precise") / col("n_updates"))


def stream_new_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode and cache each distinct feed address that is not in the person register."""
    workspace = Workspace(spark, data_dir, out_dir)
    cache = workspace.versioned("new_addresses/table")
    baseline = workspace.versioned("new_addresses/known_at_start")
    if not baseline.exists:
        baseline.replace(workspace.addresses(PERSON).select(*ADDRESS).distinct())

    def cache_new_addresses(changes: DataFrame, version: int) -> None:
        existing_dfs = (table.read() for table in (baseline, cache) if table.exists)
        known_addresses = union_all(existing_dfs).select(*ADDRESS)
        addresses = treat_persons(changes, workspace.places, []).distinct()
        new_addresses = null_safe_anti_join(addresses, known_addresses, ADDRESS)
        geocoded = workspace.geocoder.geocode_few(new_addresses, is_standard=True)
        cache.append(geocoded.select(*ADDRESS, *LOCATION), version)

    changes = _read_address_changes(spark, data_dir)
    _consume_feed(
        changes, workspace.path("new_addresses/progress"), cache_new_addresses, cache
    )
    return cache.read()


def stream_municipality_moves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track moves between municipalities in event-time order.

    Each change is stored with its predecessor. Each batch is merged into the affected persons'
    histories, and rows whose predecessor has changed are upserted again. This lets a late update
    create, modify or cancel a move.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = UpsertTable(workspace.versioned("municipality_moves/table"), ["update_id"])

    def merge_history(changes: DataFrame, version: int) -> None:
        history = (
            workspace.places.with_place(changes.distinct(), "uf_dom", "codmun_dom")
            .select("update_id", "cpf", "changed_at", col("muni.code").alias("to_muni"))
            .filter(col("to_muni").isNotNull())
        )
        columns = [*history.columns, "previous"]
        history = history.withColumn("stored_previous", lit(None))
        if table.existed_before(version):
            stored = materialize(table.read(version, among=changes.select("cpf")))
            new_rows = history.join(stored, "update_id", "left_anti")
            history = new_rows.unionByName(
                stored.withColumnRenamed("previous", "stored_previous")
            )
        stay = struct(*UPDATE_ORDER, "to_muni")
        ordered = with_adjacent_values(
            history.withColumn("stay", stay), ["cpf"], UPDATE_ORDER, "stay"
        )
        is_unchanged = (col("previous") == col("stored_previous")).eqNullSafe(True)
        table.upsert(ordered.filter(~is_unchanged).select(*columns), version)

    changes = _read_address_changes(spark, data_dir)
    _consume_feed(
        changes, workspace.path("municipality_moves/progress"), merge_history, table
    )
    gap = F.expr(
        "(unix_micros(changed_at) - unix_micros(previous.changed_at)) div 1000000"
    )
    moves = table.read().filter(col("previous.to_muni") != col("to_muni"))
    return moves.select(
        "update_id",
        "cpf",
        "changed_at",
        col("previous.to_muni").alias("from_muni"),
        "to_muni",
        gap.alias("gap_seconds"),
    )


def stream_cell_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the person count per resolution 7 cell, alongside the register's initial count."""
    workspace = Workspace(spark, data_dir, out_dir)
    persons = workspace.person_locations("cell_population/persons")
    counts = workspace.versioned("cell_population/table")

    def to_deltas(df: DataFrame, n_start: int, n_now: int) -> DataFrame:
        return df.select(
            "cell_res7", lit(n_start).alias("n_start"), lit(n_now).alias("n_now")
        )

    def write_totals(partial_counts: list[DataFrame], version: int) -> None:
        totals = (
            union_all(partial_counts)
            .filter(col("cell_res7").isNotNull())
            .groupBy("cell_res7")
            .agg(F.sum("n_start").alias("n_start"), F.sum("n_now").alias("n_now"))
        )
        counts.replace(totals.filter("n_start > 0 or n_now > 0"), version)

    def update_counts(updates: DataFrame, version: int) -> None:
        new_rows = persons.merge(updates, version)
        old_rows = persons.read(before=version, among=new_rows.select("cpf"))
        write_totals(
            [
                counts.read(before=version),
                to_deltas(new_rows, 0, 1),
                to_deltas(old_rows, 0, -1),
            ],
            version,
        )

    write_totals([to_deltas(persons.read(before=FIRST_VERSION), 1, 1)], version=0)
    feed = read_landing_stream(spark, data_dir, FEED)
    drain_in_batches(feed, workspace.path("cell_population/progress"), update_counts)
    return counts.read()


def _consume_feed(
    feed: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, int], None],
    table: VersionedTable | UpsertTable,
) -> None:
    """Process available batches, then initialize the table with an empty batch if it is missing."""
    drain_in_batches(feed, checkpoint_dir, handler)
    if not table.exists:
        handler(feed.sparkSession.createDataFrame([], feed.schema).limit(0), 0)


def _read_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_stream(spark, data_dir, FEED).filter(~col("is_removal"))


def _geocode_updates(
    workspace: Workspace, updates: DataFrame, keep: Sequence[str]
) -> DataFrame:
    standardized = treat_persons(updates, workspace.places, keep)
    return workspace.geocoder.geocode_few(standardized, is_standard=True).select(
        *keep, *LOCATION
    )


def _deduplicate_updates(
    updates: DataFrame, table: VersionedTable, version: int
) -> DataFrame:
    """Return the distinct updates whose ID was not in the table before this batch.

    Unlike streaming ``dropDuplicates``, this combines duplicates map-side before the shuffle and
    avoids keeping an unbounded state store alongside the table.
    """
    deduplicated = updates.distinct()
    if not table.live_writes(version):
        return deduplicated
    return null_safe_anti_join(deduplicated, table.read(before=version), ["update_id"])
