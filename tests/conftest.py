"""Shared fixtures: one local Spark session for the whole run, scratch folders, table folders.

The folder holding the scaled table sets (sf0.001, sf0.01, sf0.1, odd) comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.session import local_session


def data_dir() -> str:
    try:
        return os.environ["TEST_DATA_DIR"]
    except KeyError:
        pytest.exit("TEST_DATA_DIR must name the folder that holds the table sets", returncode=2)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="quarry-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(
        4,
        app_name="quarry-tests",
        spark__sql__warehouse__dir=f"{scratch}/warehouse",
        spark__checkpoint__dir=f"{scratch}/checkpoints",
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture
def fresh(scratch):
    """A new empty folder path for one test's outputs."""
    return tempfile.mkdtemp(prefix="case-", dir=scratch)
