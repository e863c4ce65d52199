import os
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millwatch.session import (
    MAX_BROADCAST_BYTES,
    MIN_REPLAY_DELIVERIES,
    MIN_SLICE_ROWS,
    SMALL_INPUT_BYTES,
    TASK_INPUT_BYTES,
    build_session,
)
from tests.building import make_asset, reading, stored_alert, write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("millwatch-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="millwatch-tests-")
        )
    yield session


@pytest.fixture(scope="session")
def at_scale(spark: SparkSession) -> SparkSession:
    """A session that forces the large-input code paths and uses a non-UTC time zone.

    It splits hot keys into slices, uses small Arrow batches, and replays streams in three deliveries.
    """
    return _clone_session(
        spark,
        {
            SMALL_INPUT_BYTES.key: -1,
            MIN_SLICE_ROWS.key: 20,
            MIN_REPLAY_DELIVERIES.key: 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )


@pytest.fixture(scope="session")
def beyond_broadcast(spark: SparkSession) -> SparkSession:
    """A session in which every table exceeds the broadcast threshold."""
    settings = {
        SMALL_INPUT_BYTES.key: -1,
        MIN_SLICE_ROWS.key: 20,
        MAX_BROADCAST_BYTES.key: -1,
    }
    return _clone_session(
        spark, settings | {"spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture(scope="session")
def small_tasks(spark: SparkSession) -> SparkSession:
    """A session with tasks sized for about a thousand readings each."""
    return _clone_session(
        spark,
        {
            TASK_INPUT_BYTES.key: 32_000,
            SMALL_INPUT_BYTES.key: -1,
            MIN_SLICE_ROWS.key: 200,
        },
    )


@pytest.fixture(params=["spark", "at_scale"])
def either_scale(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples() -> Callable[[str], str]:
    """A function returning the sample data directory for a size. Without samples, only tests that call it skip."""

    def get_sample_dir(size: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
        return str(Path(os.environ["TEST_DATA_DIR"], size))

    return get_sample_dir


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A registry export with one pump whose calibration constant is 2."""
    return write_tables(
        tmp_path_factory.mktemp("plant"),
        organizations=[{"id": 1, "name": "North"}],
        sites=[{"id": 1, "org_id": 1, "name": "Mill", "location": "Dock 4"}],
        assets=[make_asset(calibration_constant=2.0)],
        alerts_history=[stored_alert(0)],
    )


@pytest.fixture(scope="session")
def busy_day(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory with 12,000 readings from 40 assets, all within one hour."""
    readings = [
        reading(250 * n, n / 7, asset_id=f"machine-{n % 40}") for n in range(12_000)
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), telemetry_raw=readings)


def _clone_session(spark: SparkSession, settings: dict[str, object]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session
