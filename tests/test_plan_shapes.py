"""Test that physical plans have the properties the design relies on at scale."""

import re
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from doorgrid.learning import municipality
from doorgrid.operators import joins
from doorgrid.operators.cells import with_cells
from doorgrid.operators.gazetteer import LOOKUP_TIERS
from doorgrid.operators.geocode import Geocoder
from doorgrid.operators.merge import select_newer_updates
from doorgrid.operators.ordering import top_per_group
from doorgrid.plans.stages import geolocated_rows, store_treated
from doorgrid.registers import (
    CENSUS_ADDRESS,
    ESTABLISHMENT,
    FAMILY,
    GRIDS,
    PERSON,
    REGISTERS,
    AddressColumns,
)
from doorgrid.storage.scratch import materialize
from doorgrid.storage.upserts import UpsertTable
from doorgrid.storage.versioned import VersionedTable
from doorgrid.workspace import Workspace
from tests import village
from tests.support import assert_same_rows, executed_plan, make_df, count_shuffled_rows


@pytest.fixture
def like_large_data(set_conf, nothing_broadcast):
    """Simulate large data by disabling broadcasts and lowering the skew threshold to a few KB."""
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as key"
    )


@pytest.mark.parametrize("register", [FAMILY, ESTABLISHMENT, PERSON, CENSUS_ADDRESS])
def test_treated_stage_does_not_shuffle(work, register):
    for df in (work.addresses(register), work.treated(register)):
        assert "ShuffleQueryStage" not in executed_plan(df)


def test_source_files_pass_through_both_stages_without_shuffle(spark, tmp_path):
    work = Workspace(spark, village.write_source_files(tmp_path))
    store_treated(work, FAMILY)
    for df in (work.treated(FAMILY), geolocated_rows(work, FAMILY, ["2011", "2012"])):
        assert "ShuffleQueryStage" not in executed_plan(df)


@pytest.mark.parametrize("grid", GRIDS)
def test_geolocation_runs_in_jvm_and_prunes_tier_partitions(work, grid):
    plan = executed_plan(with_cells(work.located(FAMILY), grid))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|ShuffleQueryStage", plan)
    assert len(re.findall(r"PartitionFilters: \[isnotnull\(tier", plan)) == len(
        LOOKUP_TIERS
    )


@pytest.mark.parametrize("register, grid", list(zip(REGISTERS.values(), cycle(GRIDS))))
def test_codegen_methods_stay_below_jit_size_limit(work, capsys, register, grid):
    geolocated = with_cells(
        work.geocoder.geocode(work.treated(register), register.address), grid
    )
    geolocated.collect()
    geolocated.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?[0-9]+)", capsys.readouterr().out)
    assert method_sizes and all(0 < int(size) < 8000 for size in method_sizes)


def test_four_large_tiers_use_two_sort_merge_joins(work, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    tier_bytes = [joins.MAX_BROADCAST_BYTES + 1] * 4 + [joins.MAX_BROADCAST_BYTES] * 3
    geocoded = Geocoder(work.gazetteer, work.places, tier_bytes).geocode(
        work.addresses(FAMILY)
    )
    plan = executed_plan(geocoded)
    assert (
        plan.count("SortMergeJoin") == 2
        and plan.count("Exchange hashpartitioning") == 4
    )
    assert_same_rows(geocoded, work.geocoder.geocode(work.addresses(FAMILY)))


def test_stored_rows_are_shuffled_once_when_address_and_street_tiers_are_large(
    spark, village_dir, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    work = Workspace(spark, village_dir)
    years = ["2011", "2012"]
    store_treated(work, FAMILY)
    expected = geolocated_rows(work, FAMILY, years).collect()
    monkeypatch.setattr(work.geocoder, "_shuffled", set(LOOKUP_TIERS[:2]))
    geolocated = geolocated_rows(work, FAMILY, years)
    assert executed_plan(geolocated).count("Exchange hashpartitioning") == 2
    assert_same_rows(geolocated, expected)


def test_scans_use_predicate_pushdown_and_column_pruning(work):
    plan = executed_plan(work.treated(FAMILY).filter("ano = 2012").select("id_familia"))
    assert "EqualTo(ano,2012)" in plan
    assert "no_logradouro_fam" not in plan


def test_lookup_join_with_aggregate_splits_skewed_partition(like_large_data, hot_rows):
    joined = joins.lookup_join(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(joined.select(F.sum(col("count") + col("id"))))


def test_known_hot_key_is_salted(like_large_data, set_conf, monkeypatch, hot_rows):
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    key_counts = hot_rows.groupBy("key").agg(count("*").alias("size"))
    joined = joins.skew_aware_lookup_join(hot_rows, key_counts, ["key"], "size")
    task_stats = (
        joined.groupBy(spark_partition_id()).agg(count("id"), F.sum("size")).collect()
    )
    _, n_rows, sizes = zip(*task_stats)
    assert (sum(n_rows), sum(sizes)) == (90_000, 30_000**2 + 60_000) and max(
        n_rows
    ) < 9_000


def test_hot_address_is_geocoded_once_and_rejoined_with_skew_join(
    work, like_large_data, hot_rows
):
    address = AddressColumns(None, None, "key", None, None)
    geocoded = Geocoder(work.gazetteer, work.places).geocode(hot_rows, address)
    plan = executed_plan(geocoded.select(count("nivel") + F.sum("id")))
    assert "skew=true" in re.search(r"SortMergeJoin.*", plan).group()


def test_hot_address_triggers_skew_join_in_each_shuffled_tier(
    work, like_large_data, hot_rows
):
    df = hot_rows.selectExpr(
        "*", "concat('RUA A ', key + 1) as line", f"{village.ALTA} as town"
    )
    geocoder = Geocoder(work.gazetteer, work.places, tier_bytes=[1, 1, 1, 1, 0, 0, 0])
    geocoded = geocoder.geocode(df, AddressColumns("line", "key", None, "town", None))
    plan = executed_plan(geocoded.select(count("nivel") + F.sum("id")))
    assert len(re.findall(r"SortMergeJoin\(skew=true\) \[(numero|rua)", plan)) == 2


def test_small_aggregate_of_large_table_is_broadcast(set_conf, monkeypatch, hot_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicate_keys = joins.prepare_for_join(
        hot_rows.groupBy("key").count().filter("count > 1")
    )
    joined = joins.lookup_join(hot_rows, duplicate_keys, ["key"]).filter("id < 9")
    assert "ShuffleQueryStage" not in executed_plan(joined)


def test_anti_join_against_large_table_broadcasts_small_key_set(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    df = make_df(spark, "key long", [(0,), (3,), (3,), (None,)])
    unmatched = joins.null_safe_anti_join(df, hot_rows, ["key"])
    assert re.search("BroadcastHashJoin.*LeftSemi", executed_plan(unmatched))
    assert_same_rows(unmatched, [(3,), (3,), (None,)])


def test_top_per_group_applies_partial_limit_before_shuffle(hot_rows):
    plan = executed_plan(
        top_per_group(hot_rows, ["key"], ["id"], 3).select(F.sum("id"))
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_small_batch_does_not_shuffle_unrelated_stored_persons(
    spark, tmp_path, set_conf, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = UpsertTable(VersionedTable(spark, str(tmp_path)), ["cpf"])
    persons = spark.range(20_000).selectExpr("string(id) as cpf", "id as update_id")
    for changed_at in range(3):
        table.upsert(persons.withColumn("changed_at", lit(changed_at)))
    batch = make_df(
        spark, "cpf string, update_id long, changed_at int", [("7", 1, 3), ("8", 1, 1)]
    )
    stored = table.read(among=batch.select("cpf"))
    newer = select_newer_updates(batch, table, None)
    assert 0 < count_shuffled_rows(stored) < 20 and count_shuffled_rows(newer) < 20
    assert_same_rows(stored, [("7", 7, 2), ("8", 8, 2)])
    assert_same_rows(newer.select("cpf"), [("7",)])


def test_tiled_join_distributes_hot_key_pairs_across_tasks(
    spark, like_large_data, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_TILE_SIDE", 20)
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, 0, nullif(id, 1)) as key")
    left = df.toDF("a", "key")
    right = df.filter("id < 450").toDF("b", "key")
    pairs = joins.tiled_join(left, right, ["key"])
    assert_same_rows(pairs, left.join(right, "key"))
    row_counts = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(row_counts) < 0.1 * sum(row_counts)


def test_high_frequency_features_use_broadcast_join(spark, like_large_data):
    null_cols = [f"string(null) as {name}" for name in ("cep", "bairro", "street")]
    persons = spark.range(3_000).selectExpr(
        "id", "1L as known_muni", "1L as state", *null_cols
    )
    model = materialize(municipality.train(persons))
    plan = executed_plan(municipality.with_prediction(persons, "id", model))
    assert re.search(r"BroadcastHashJoin \[clue", plan) and "skew=true" not in plan
