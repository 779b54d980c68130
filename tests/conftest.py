"""Shared fixtures.

TEST_DATA_DIR points to the directory containing the sample tables at several scale factors.
TEST_DATA_SCALE selects one of its subdirectories.
"""

import os
from pathlib import Path

import pytest

from rulewright.session import build_session
from rulewright.sources.store import Store
from tests.samples import Samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def samples(spark, data_folder):
    return Samples(spark, data_folder / os.environ.get("TEST_DATA_SCALE", "sf0.001"))


@pytest.fixture(scope="session")
def many_samples(spark, data_folder):
    """Provide sample tables with thousands of examples for model quality tests."""
    return Samples(spark, data_folder / "sf0.1")
