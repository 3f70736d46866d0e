"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybook.operators.skew import MIN_SLICE_ROWS_SETTING
from daybook.session import get_local_session
from daybook.storage import SHARED_FOLDER_SETTING
from tests.helpers import settings
from tests.hostile_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the zone."""
    session = get_local_session(
        cores=4,
        settings={
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create a data directory of small, dirty and heavily skewed tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create a data directory of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Treat keys with a few dozen rows as hot keys, so small inputs trigger skew handling."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
        yield
