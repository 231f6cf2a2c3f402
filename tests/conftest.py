"""Shared fixtures: one local SparkSession and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test tables", returncode=2)
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from starforge.session import build_session

    checkpoint = tempfile.mkdtemp(prefix="starforge-test-ckpt-")
    session = build_session(
        "starforge-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoint)
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    return data_root()


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's output."""
    return str(tmp_path)
