"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from chartloom.session import build_session, session_settings
from tests.support import LOW_THRESHOLD_CONF, made_up

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with DST and a half-hour offset exposes jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return made_up.write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    made_up.write_file_table(data_dir, "resource_files", [])
    made_up.write_file_table(data_dir, "patient_files", [])
    return made_up.write_tables(data_dir)


@pytest.fixture
def tiny_groups(spark):
    with session_settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture
def odd_and_hot(odd, tiny_groups):
    return odd


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out put")
