"""Shared fixtures for the Spark session and input data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from funnelhouse.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_folder
from tests.nights import connect_after_load


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "3g",
            # Test queries are too short-lived to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf: dict[str, str] = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, str], None]) -> None:
    """Disable auto-broadcast so every DataFrame is treated as large and uses distributed plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def in_many_tasks(as_if_large: None, configure: Callable[[str, str], None]) -> None:
    """Force distributed plans and stop AQE from coalescing small inputs into one partition."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run the test with the query plans for both small and large DataFrames."""
    if request.param == "large":
        request.getfixturevalue("in_many_tasks")


@pytest.fixture(scope="session")
def sample() -> Callable[[str], str]:
    """Return a function that maps a scale factor to its sample data folder."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale}")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def loaded_db(awkward: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection to the edge-case tables with the nightly batch loaded."""
    return connect_after_load(awkward, batch_id=10)
