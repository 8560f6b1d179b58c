"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from orderhouse import Lake, build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a small local session in a time zone with DST, which must never shift order times."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The remaining settings reduce the overhead of running thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:ReservedCodeCacheSize=512m"
            " -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture
def catalog_lake(spark):
    return Lake.scratch(spark, in_catalog=True)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a dataset with five months of realistic orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a dataset with ten times as many orders, for accuracy tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, ties, duplicates and boundary values."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every input table is empty."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})
