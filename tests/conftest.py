"""Shared fixtures for the local Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from barlane.plans.context import PlanOutputs
from barlane.session import local_session
from tests.hostile_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def outputs(spark: SparkSession) -> PlanOutputs:
    return PlanOutputs(spark, "test")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(data_dir)
    return str(data_dir)


def _get_sample_data_dir(scale_factor: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(data_root, scale_factor)
