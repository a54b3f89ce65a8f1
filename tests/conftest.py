"""Shared fixtures for the local Spark session and test tables."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

from flowsieve.session import build_session
from tests.brute_force import TrafficDataset
from tests.odd_rows import copy_with_edge_cases

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "flowsieve-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour UTC offset with daylight saving exposes any dependence on local time.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def plain_tables() -> str:
    """Return the path to the traffic tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables(plain_tables, tmp_path_factory) -> str:
    """Return the path to a copy of ``plain_tables`` with edge-case rows and flood traffic added."""
    folder = tmp_path_factory.mktemp("tables")
    copy_with_edge_cases(Path(plain_tables), folder)
    return str(folder)


@pytest.fixture(scope="session")
def traffic(tables) -> TrafficDataset:
    """Load ``tables`` into memory for the brute-force reference implementations."""
    return TrafficDataset(tables)
