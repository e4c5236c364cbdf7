"""Shared fixtures."""

import os
from functools import partial

import pytest

from stationlake.session import build_session
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession.

    The session time zone is deliberately far from UTC, since no result should depend on it.
    """
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("stationlake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def generated_tables_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return generated_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return generated_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a standard table name and a list of rows."""
    return partial(builders.frame, spark)
