"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import hypothesis
import pytest

from tests.awkward import write_edge_case_tables
from tests.builders import LARGE_TABLE_SETTINGS, write_tables
from tillwatch.session import build_session

# Disable Hypothesis timing checks: Spark runs on the same machine, so timings are unreliable.
hypothesis.settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force Spark to use large-table query plans for small test tables."""
    configure(LARGE_TABLE_SETTINGS)


def get_sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a sample dataset of about 1,200 merchants."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_sample() -> str:
    """Path to a sample dataset of about 120 merchants."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small dataset with many nulls, ties, duplicates and malformed values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
