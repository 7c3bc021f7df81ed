"""Shared fixtures: one local Spark session and the dataset folders."""

from __future__ import annotations

import os
import time

import pytest

import lakes
from orderlake.session import build_session

# Timestamps come back to Python in the process's zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="orderlake-tests",
        conf={"spark.sql.shuffle.partitions": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def filled(spark):
    """A small lake that streams have filled: (lake, message source, its folder)."""
    return lakes.fill(spark)
