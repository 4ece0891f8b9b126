"""Shared fixtures for the local Spark session, sample snapshots and empty warehouses."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from macroloom.session import build_session
from macroloom.sources.tables import Snapshot
from macroloom.sources.warehouse import Warehouse
from tests.support.compare import open_duckdb


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task to mimic cluster behaviour.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--snapshot", "sf0.01")
    )


@pytest.fixture(scope="session")
def snapshot(spark, data_dir) -> Snapshot:
    return Snapshot(spark, data_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with open_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
