"""Shared document fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_DOCUMENTS, documents
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir) -> dict[int, dict]:
    """Return the sample documents keyed by id."""
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture
def odd_docs(spark):
    """Return edge-case documents with extra columns that collide with operator column names."""
    return documents(spark, EDGE_CASE_DOCUMENTS).withColumns(
        dict.fromkeys(CLASHING_NAMES, lit("own"))
    )


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
