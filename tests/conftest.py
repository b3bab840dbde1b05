from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from aulario.session import build_local_session
from tests import odd_data, worked_example

# Every example runs Spark jobs, so the tests use few examples with many rows in each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    session = build_local_session(
        4,
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "catalog"),
            # Keep this folder off the workers' sys.path, as real executors don't have the package.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Use a zone with daylight saving time to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a session setting for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Disable auto-broadcast and partition coalescing, so small data is planned like large data."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_data_folder(
        tmp_path_factory.mktemp("odd"), **odd_data.generate_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_data.write_data_folder(
        tmp_path_factory.mktemp("example"), **worked_example.WAREHOUSE
    )


@pytest.fixture
def folder_with(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given datasets to a data folder, leaving the rest empty."""
    return lambda **datasets: odd_data.write_data_folder(
        tmp_path_factory.mktemp("data"), **datasets
    )
