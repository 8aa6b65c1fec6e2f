"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickmill.session import build_session
from clickmill.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session with a non-UTC time zone to expose results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an empty warehouse in the test's temporary directory."""
    return Warehouse.open(spark, f"test_{uuid.uuid4().hex}", f"{tmp_path}/warehouse")


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory of the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Return the directory of a sample dataset large enough for estimation and clustering tests."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of small tables containing edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
