"""Shared Spark session and snapshot fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans.deployment import Deployment
from tallyhouse.session import build_session
from tallyhouse.warehouse.store import Warehouse
from tests.odd_rows import write_edge_case_snapshot
from tests.rows import LARGE_DATA_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A local Spark session in a non-UTC time zone, to catch time-zone-dependent results."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # One test injects more stage failures than a cluster's usual retry limit allows.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest sample snapshot."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a sample snapshot large enough for model evaluation."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to an edge-case snapshot with ties, nulls, duplicates and boundary values."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small inputs to use the query plans intended for large datasets."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """The sample snapshot with default settings, then the edge cases with large-data settings."""
    if request.param == "sample":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def deployment(spark: SparkSession) -> Deployment:
    """An empty deployment."""
    return Deployment.scratch(spark, environment="dev")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
