"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from doorstep.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The tests run too briefly to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose time-zone-dependent behaviour.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample exports with a few thousand orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of exports with a few hundred orders and every kind of data quality issue."""
    return datasets.write(datasets.messy(), tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of exports with no rows."""
    return datasets.write({}, tmp_path_factory.mktemp("empty"))
