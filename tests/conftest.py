"""Shared fixtures: one local Spark session and the folder of test snapshots."""

from __future__ import annotations

import os
import tempfile

import pytest

from haulstar.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="haulstar-tests-", dir="/tmp")
    session = build_session(
        "local[4]", app_name="haulstar-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    """A new folder for one test's stored tables."""
    return tempfile.mkdtemp(prefix="haulstar-test-", dir="/tmp")
