"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from rainfare.session import build_session
from tests import odd_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time, which must not affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are too short to benefit from the optimizing JIT compiler or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def city_dir() -> str:
    """Synthetic city dataset of about 40,000 trips, with lookup tables and raw feeds."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case dataset with ties, nulls, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_input_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["city_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the city and edge-case datasets."""
    return request.getfixturevalue(request.param)
