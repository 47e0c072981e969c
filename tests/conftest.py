"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        # On tiny tables, JIT optimization, plan descriptions and call-site capture would dominate the runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark settings, which are reset to their defaults after the test."""
    overridden_keys = []

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_tasks(configure: Callable[[dict[str, str]], None]) -> None:
    """Simulate large tables by disabling shuffle partition coalescing and automatic broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return a data directory with 1,000 loans."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a data directory with 10,000 loans, enough to train a model."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with a few hundred schema-valid edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
