"""Shared fixtures for the Spark session and input directories."""

from contextlib import ExitStack

import pytest

from doorgrid.operators import joins
from doorgrid.session import build_session
from doorgrid.workspace import Workspace
from tests import village
from tests.support import get_dataset_path


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # With tiny inputs, zeroing large buffers takes longer than processing the data.
        "spark.driver.extraJavaOptions": "-Xmn512m",
        "spark.buffer.pageSize": "960k",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark setting for the duration of one test."""
    with ExitStack() as stack:

        def override_conf(name: str, value: str) -> None:
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield override_conf


@pytest.fixture
def many_partitions(set_conf):
    """Disable partition coalescing so small shuffles span several tasks, as large ones do."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "7")


@pytest.fixture
def nothing_broadcast(set_conf, monkeypatch):
    """Disable broadcast joins to exercise the code paths for large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def village_dir(tmp_path_factory) -> str:
    return village.write(tmp_path_factory.mktemp("village"))


@pytest.fixture(scope="module", params=["sample", "village"])
def data_dir(request, village_dir) -> str:
    """Parametrize tests over the realistic sample and the small edge-case dataset."""
    return get_dataset_path("sf0.01") if request.param == "sample" else village_dir


@pytest.fixture(scope="session")
def work(spark, village_dir) -> Workspace:
    return Workspace(spark, village_dir)
