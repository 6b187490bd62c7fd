"""Shared fixtures for the Spark session and raw table directories."""

import os
from pathlib import Path

import pytest

from farelane.plans.warehouse import Warehouse
from farelane.session import build_session
from tests import awkward_data


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the tables of {scale_factor}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose any plan that depends on the session time zone.
    session = build_session(
        "farelane-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Path to raw tables with six weeks of realistic data."""
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_source() -> str:
    """Path to raw tables like ``sample_source`` at ten times the scale."""
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    """Path to small raw tables with ties, nulls, boundary values and hot keys."""
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_raw_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    """Path to empty raw tables."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
