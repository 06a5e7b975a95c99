"""Fixtures that all tests share. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
import sys
from pathlib import Path

import pytest

from metricboard import Sources, Warehouse, build_session
from tests import samples

# Test inputs are too small to benefit from the optimizing JIT, and Hadoop spawns a process per local file written.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def test_data() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Sources:
    """Sources with random rows sampled from small sets of edge-case values."""
    return Sources(spark, odd_dir)


@pytest.fixture(scope="session")
def week_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("week"), **samples.ONE_WEEK_TABLES
    )


@pytest.fixture(scope="session")
def week(spark, week_dir) -> Sources:
    """Sources with one week of hand-written rows and known leaderboard results."""
    return Sources(spark, week_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
