import os
import threading
from pathlib import Path

import pytest

from tests.made_up import generate_edge_case_tables, write_tables
from wardbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.crossJoin.enabled": "false",
            # Use a non-UTC zone to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcast(settings):
    """Disable auto-broadcast joins and partition coalescing to exercise large-table code paths."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def failing_executors(spark):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def inject_failures():
        for _ in range(12):
            if not stop_event.wait(0.7):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    failure_thread = threading.Thread(target=inject_failures)
    failure_thread.start()
    yield
    stop_event.set()
    failure_thread.join()
