"""Shared fixtures: a small local Spark session and the input data directories."""

import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from martloom.operators.skew import HOT_KEY_ROWS_CONF
from martloom.session import build_session, setting
from martloom.sources.store import Store
from tests.messy import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=400m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.stage.maxConsecutiveAttempts": "50",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force large-table code paths on small inputs: hot keys, shuffle joins and multiple partitions."""
    with (
        setting(spark, HOT_KEY_ROWS_CONF, "8"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "3"),
    ):
        yield


@pytest.fixture
def losing_shuffles(spark) -> Iterator[None]:
    """Repeatedly drop all shuffle map output, with exponential backoff so that every job can finish."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_map_outputs() -> None:
        delay_seconds = 0.3
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.3

    fault_injector = threading.Thread(target=drop_map_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
