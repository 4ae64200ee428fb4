"""Test the code paths that salt skewed keys when broadcast joins are unavailable."""

import pytest
from pyspark.sql.functions import col, when

from doorgrid.llm import jobs
from doorgrid.operators import joins
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    executed_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory) -> str:
    """Write a skewed copy of the small sample: a third of the rows share text, source and URL."""
    data_dir = tmp_path_factory.mktemp("hot")
    hot_values = {
        "text": "The very same words.",
        "source": "hot",
        "url": "http://hot.example.com/en/",
    }
    for table_name in ("documents", "labels", "pages"):
        df = jobs.read_table(spark, get_dataset_path("sf0.001"), table_name)
        is_hot = col(df.columns[0]) % 3 == 0
        for column in hot_values.keys() & df.columns:
            df = df.withColumn(
                column, when(is_hot, hot_values[column]).otherwise(col(column))
            )
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_duplicate_groups,
        jobs.near_duplicate_groups,
        jobs.document_quality,
        jobs.url_verdicts,
    ],
)
def test_salting_does_not_affect_results(spark, hot_dir, request, monkeypatch, job):
    expected = collect_sorted_rows(job(spark, hot_dir).drop("site_priors"))
    request.getfixturevalue("nothing_broadcast")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    salted_df = job(spark, hot_dir).drop("site_priors")
    assert "_salt" in executed_plan(salted_df)
    assert_same_rows(salted_df, expected)
