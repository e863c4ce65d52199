"""Trigger and run-mode settings for streaming jobs."""

import contextlib
import enum
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millwatch.constants import COMMIT_INTERVAL
from millwatch.session import ARTIFACT_ISOLATION


class RunUntil(enum.StrEnum):
    """Termination condition of a streaming job.

    `STOPPED` runs in the background until stopped. `CAUGHT_UP` processes the available input and returns; a later
    run can resume from there. `DRAINED` also flushes any state that is waiting for more input. This marks the input
    as complete, so the checkpoint accepts no further data.
    """

    STOPPED = "stopped"
    CAUGHT_UP = "caught-up"
    DRAINED = "drained"


@dataclass(frozen=True)
class Schedule:
    """A job's termination condition, trigger interval for background runs, and micro-batch size.

    Input is expected in arrival order. `arrival_slack_ms` is the tolerance for out-of-order input across batches,
    e.g. when a topic's partitions are consumed unevenly. `max_files` limits the files per batch for a file source.
    """

    until: RunUntil = RunUntil.STOPPED
    interval: str = COMMIT_INTERVAL
    arrival_slack_ms: int = 0
    max_files: int | None = None

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint: str,
        table: str | None = None,
    ) -> StreamingQuery:
        """Start the query, writing to the catalog `table` if given. Block until it ends unless `until` is `STOPPED`."""
        trigger = (
            {"processingTime": self.interval}
            if self.until is RunUntil.STOPPED
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
        with _reuse_workers(spark):
            query = writer.toTable(table) if table else writer.start()
        if self.until is not RunUntil.STOPPED:
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return query


@contextlib.contextmanager
def _reuse_workers(spark: SparkSession) -> Iterator[None]:
    """Disable artifact isolation, unless explicitly configured, so streams reuse compiled code and Python workers.

    A stream copies the session config when it starts, so the setting can be restored on exit.
    """
    if spark.conf.get(ARTIFACT_ISOLATION, None) is not None:
        yield
        return
    spark.conf.set(ARTIFACT_ISOLATION, "false")
    try:
        yield
    finally:
        spark.conf.unset(ARTIFACT_ISOLATION)
