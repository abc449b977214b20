"""Shared fixtures: one local session for the whole run, and the data folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetlens-tests-")
    session = build_session(
        "local[4]", app_name="fleetlens-tests", shuffle_partitions=4,
        **{"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for one test's written files."""
    return tempfile.mkdtemp(prefix="fleetlens-case-")


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
