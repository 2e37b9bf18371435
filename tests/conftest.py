"""Fixtures for the shared SparkSession and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from rimewatch.partitioning.heavy import GROUP_ROWS_SETTING
from rimewatch.runtime import build_session
from rimewatch.sources.tables import read_table
from tests.odd_fleet import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session whose time zone has a DST transition within the test data (2025-03-30)."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_groups(spark: SparkSession) -> Iterator[int]:
    """Lower the group size limit so that small test series are treated as skewed and split."""
    spark.conf.set(GROUP_ROWS_SETTING, "150")
    yield 150
    spark.conf.unset(GROUP_ROWS_SETTING)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd-fleet")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def odd_readings(spark: SparkSession, odd_dir: str) -> DataFrame:
    return read_table(spark, odd_dir, "readings")
