"""Shared pytest fixtures for Spark sessions and input tables."""

import os
from pathlib import Path

import pytest

from tests import awkward_tables
from tickstrata.operators.spreading import ROWS_PER_TASK_SETTING
from tickstrata.operators.timeline import MIN_SEGMENT_ROWS_SETTING
from tickstrata.session import start_session
from tickstrata.sinks.files import Location


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="folder of tables inside TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def data_dir(request):
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # On small test data, JIT-optimising the generated code takes longer than running it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-data code paths: key segmentation and no auto-broadcast.

    Its time zone skips midnight when DST starts, exposing unintended time zone conversions.
    """
    session = spark.newSession()
    session.conf.set(MIN_SEGMENT_ROWS_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Havana")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with two shuffle partitions and a target of about 200 rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_TASK_SETTING, "200")
    session.conf.set(MIN_SEGMENT_ROWS_SETTING, "100")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "stored"))
