"""Shared Spark session and dataset fixtures."""

import os

import pytest

from flagfall.session import build_session
from flagfall.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset

pytest.register_assert_rewrite("tests.comparison")


def get_dataset_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        # Allow one retry per task to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Dataset directory with about 4,000 typical trips."""
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def typical_dir():
    """Dataset directory with about 40,000 typical trips."""
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Dataset directory with about 400,000 typical trips, enough for sketches to be approximate."""
    return get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Dataset directory with edge-case trips: mostly boundary values, nulls and duplicates."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset directory with zones but no trips."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("empty"), trips=0)


@pytest.fixture(params=["typical_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
