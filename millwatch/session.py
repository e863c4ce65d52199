"""Spark session creation and library-specific configuration."""

import contextlib
import threading
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting read from the session config. These settings never affect results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs up to this size on disk skip hot key detection and are re-read rather than persisted.
SMALL_INPUT_BYTES = IntSetting("spark.millwatch.smallInputBytes", 16 * 1024 * 1024)

# Target on-disk input size for a task that caches, sorts or groups its rows in memory.
TASK_INPUT_BYTES = IntSetting("spark.millwatch.taskInputBytes", 16 * 1024 * 1024)

# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS = IntSetting("spark.millwatch.minSliceRows", 50_000)

# Broadcast threshold for a table's measured in-memory size.
MAX_BROADCAST_BYTES = IntSetting("spark.millwatch.maxBroadcastBytes", 128 * 1024 * 1024)

# Minimum number of batches when replaying an archive through a streaming job.
MIN_REPLAY_DELIVERIES = IntSetting("spark.millwatch.minReplayDeliveries", 2)

# When enabled, each stream recompiles its code and starts its own Python workers.
ARTIFACT_ISOLATION = "spark.sql.artifact.isolation.enabled"

# Maximum open files per task in a partitioned write. A task sorts its rows only if it needs more files.
MAX_OPEN_FILES = IntSetting("spark.sql.maxConcurrentOutputFileWriters", 32)

# Maximum on-disk bytes read by a single scan task.
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    ARTIFACT_ISOLATION: "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps (session ID, config key) to (number of active overrides, value before the first override).
_overrides: dict[tuple[str, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "millwatch",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Results are the same on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session in the same application, copying the config of `spark` and overriding it with `settings`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextlib.contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. If contexts overlap, the last to exit restores the original value."""
    override_key = (spark._jsparkSession.sessionUUID(), key)
    with _overrides_lock:
        ref_count, original_value = _overrides.get(override_key) or (
            0,
            spark.conf.get(key, None),
        )
        spark.conf.set(key, value)
        _overrides[override_key] = (ref_count + 1, original_value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, _ = _overrides.pop(override_key)
            if ref_count > 1:
                _overrides[override_key] = (ref_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def unsorted_writes(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Temporarily enable concurrent file writers so partitioned writes skip the default per-task sort."""
    return overridden(spark, MAX_OPEN_FILES.key, str(MAX_OPEN_FILES.of(spark)))


def small_splits(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Temporarily cap input splits at a size a task can sort. By default, split size grows with the table."""
    return overridden(spark, SPLIT_BYTES, str(TASK_INPUT_BYTES.of(spark)))
