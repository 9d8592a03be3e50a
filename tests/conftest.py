"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from rotorwatch.operators.skew import DEFAULT_MIN_CHUNK_ROWS, MIN_CHUNK_ROWS_SETTING
from rotorwatch.session import build_session
from tests import awkward_data

# The tests run many tiny queries, so the JVM's optimising compiler costs more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session that chunks even tiny series, in a time zone with a March DST gap."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/New_York",
            MIN_CHUNK_ROWS_SETTING: "7",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def uncut(setting):
    """Use the production chunk size so that small tables are not split into chunks."""
    setting(MIN_CHUNK_ROWS_SETTING, DEFAULT_MIN_CHUNK_ROWS)


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a provided dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Provide small tables with ties, nulls, duplicates, boundary values and malformed payloads."""
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Provide a directory in which every table is empty."""
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})
