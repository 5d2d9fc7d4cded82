"""Shared fixtures: one local session for the whole test run and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from sparktally.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="sparktally-test-")
    session = build_session("local[4]", 4, app="sparktally-tests",
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
