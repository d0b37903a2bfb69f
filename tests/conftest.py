"""Shared pytest fixtures for the Spark session and sample datasets."""

import os
from pathlib import Path

import pytest

from cartpulse.session import local_session
from tests.support import Shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone to catch time-zone-dependent results."""
    session = local_session(
        os.cpu_count(),
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "3",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return a small shop dataset covering every kind of dirty data."""
    return Shop(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Return a shop dataset large enough to evaluate estimates and models."""
    return Shop(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_sample():
    """Return a small shop dataset with extra nulls, duplicate rows and duplicate keys."""
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "odd"
    if not data_dir.exists():
        pytest.skip("there is no sample named odd")
    return Shop(data_dir)


@pytest.fixture
def shop(spark, tmp_path):
    """Return a shop dataset with empty tables for the test to populate."""
    return Shop.empty(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    """Return a temporary output path for the test's jobs."""
    return str(tmp_path / "output")
