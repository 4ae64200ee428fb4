"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from doorgrid.analysis import quality as analysis
from doorgrid.analysis import sizing
from doorgrid.functions.geo import EARTH_RADIUS_M
from doorgrid.plans import curation, curation_sql, quality, quality_sql
from doorgrid.registers import ADDRESS
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def index_by_key(result, n_key_columns: int) -> dict[tuple, tuple]:
    rows = collect_sorted_rows(result)
    rows_by_key = {row[:n_key_columns]: row[n_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_distinct_addresses(spark, data_dir):
    exact = index_by_key(run_sql(data_dir, quality_sql.DISTINCT_ADDRESSES), 2)
    approx = index_by_key(quality.approx_distinct_addresses(spark, data_dir), 2)
    assert approx == {
        key: (n_rows, pytest.approx(distinct, 0.05))
        for key, (n_rows, distinct) in exact.items()
    }


def test_cache_reuse(spark, data_dir):
    exact = collect_sorted_rows(run_sql(data_dir, quality_sql.REUSED_ADDRESSES))
    assert collect_sorted_rows(quality.approx_cache_reuse(spark, data_dir)) == [
        (
            ano,
            n_rows,
            pytest.approx(n_distinct, 0.05),
            pytest.approx(n_cumulative, 0.05),
            pytest.approx(n_reused, abs=0.05 * n_cumulative),
        )
        for ano, n_rows, n_distinct, n_reused, n_cumulative in exact
    ]


def test_sketches_stay_accurate_at_high_cardinality(spark):
    n = 400_000
    skewed_df = spark.range(n).withColumn("door", expr("if(id % 3 = 0, id % 270, id)"))
    addresses = skewed_df.withColumns(
        {field: col("id").cast("string") for field in ADDRESS}
    )
    estimates = sizing.count_distinct_addresses(
        addresses.selectExpr("*", "'a' register", "1 ano")
    )
    assert [row.approx_addresses for row in estimates.collect()] == [
        pytest.approx(n, 0.03)
    ] * 3

    fields = skewed_df.selectExpr(
        "door as code_muni", "'RUA A|B' as rua", "'1' as numero"
    )
    expected_count = pytest.approx(n / 270, abs=n / 2000)
    expected = [
        (code_muni, "RUA A|B", "1", expected_count) for code_muni in range(0, 270, 3)
    ]
    assert (
        sorted(collect_sorted_rows(sizing.find_frequent_addresses(fields))) == expected
    )


def test_frequent_addresses(spark, data_dir):
    exact = index_by_key(run_sql(data_dir, quality_sql.PERSONS_PER_DOOR), 3)
    approx = index_by_key(quality.approx_crowded_doors(spark, data_dir), 3)
    total = sum(n for (n,) in exact.values())
    assert {
        address for address, (n,) in exact.items() if n >= total / 1000
    } <= approx.keys()
    for address, (estimate,) in approx.items():
        assert abs(estimate - exact[address][0]) <= total / 2000 <= exact[address][0]


def test_error_quantiles(spark, data_dir):
    errors = defaultdict(list)
    for _, state, nivel, _, error in collect_sorted_rows(
        run_sql(data_dir, quality_sql.POSITION_ERRORS)
    ):
        if nivel:
            errors[state, nivel].append(error)
            errors[None, nivel].append(error)
    approx = index_by_key(quality.approx_error_quantiles(spark, data_dir), 2)
    assert approx.keys() == errors.keys()
    for key, (n, *estimates) in approx.items():
        sorted_errors = sorted(errors[key])
        assert n == len(sorted_errors)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = sorted_errors[max(math.floor((p - 0.005) * n) - 1, 0)]
            high = sorted_errors[min(math.ceil((p + 0.005) * n), n - 1)]
            assert low - 0.001 <= estimate <= high + 0.001


def test_cep_geometric_median_is_no_worse_than_medoid(spark, data_dir):
    points_by_cep = (
        run_sql(data_dir, curation_sql.POINTS_BY_CEP).to_pandas().groupby("cep")
    )
    medians = index_by_key(curation.cep_geometric_median(spark, data_dir), 1)
    assert medians.keys() == {(cep,) for cep in points_by_cep.groups}
    for cep, group in points_by_cep:
        n_addresses, lon, lat, mean_distance = medians[cep,]
        points = project_to_plane(group.lon.to_numpy(), group.lat.to_numpy())
        assert n_addresses == len(points)
        assert mean_distance == pytest.approx(
            abs(points - project_to_plane(lon, lat)).mean(), abs=1e-6
        )
        assert (
            mean_distance
            <= 1.001 * abs(points - points[:, None]).mean(axis=1).min() + 0.5
        )


def project_to_plane(lon, lat):
    """Project lon/lat onto the grid's equal-area plane as the complex number x + iy."""
    scale = math.cos(math.pi / 12)
    return EARTH_RADIUS_M * (
        np.radians(lon) * scale + 1j * np.sin(np.radians(lat)) / scale
    )


def test_stratified_sample_fills_each_stratum_without_position_bias(spark, data_dir):
    strata = defaultdict(list)
    for offset, *stratum in sorted(
        collect_sorted_rows(run_sql(data_dir, quality_sql.PERSON_STRATA))
    ):
        strata[tuple(stratum)].append(offset)
    sampled = collect_sorted_rows(quality.review_sample(spark, data_dir))
    assert Counter(row[1:] for row in sampled) == {
        (*key, len(rows), len(rows) / min(len(rows), 20)): min(len(rows), 20)
        for key, rows in strata.items()
    }
    positions = [(strata[row[1:3]].index(row[0]) + 0.5) / row[3] for row in sampled]
    assert abs(sum(positions) / len(positions) - 0.5) <= 1.2 / math.sqrt(len(positions))


def test_stratified_sample_is_independent_of_row_order(spark):
    input_df = spark.range(500).withColumn("stratum", expr("nullif(id % 3, 0)"))
    orderings = (input_df, input_df.orderBy(desc("id")).repartition(5))
    assert_same_rows(
        *(analysis.stratified_sample(df, "id", ["stratum"]) for df in orderings)
    )
