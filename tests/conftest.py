"""Shared fixtures: one local Spark session (UTC, small shuffles) with its own checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding the sf0.001 / sf0.01 / sf0.1 table folders (required, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import build_session

    session = build_session(
        "local[4]", app_name="ledgerline-tests",
        **{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")
