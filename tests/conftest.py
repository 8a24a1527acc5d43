"""Shared fixtures: one local Spark session and the test dataset roots.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from fareway.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "fareway-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g",
              "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="fareway-warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root_small() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def root_tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def root_odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="fareway-test-")
