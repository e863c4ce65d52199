"""Helpers for running a streaming job one input batch at a time and reading its output."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from millwatch.schemas import (
    ALERT_MESSAGES,
    BROKER_MESSAGES,
    READINGS,
    REGISTRY_CHANGES,
)
from millwatch.sources.logs import AppendLog
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming.schedule import Schedule, RunUntil
from tests.building import deliver

INPUTS = {
    "readings": READINGS,
    "messages": BROKER_MESSAGES,
    "alerts": ALERT_MESSAGES,
    "changes": REGISTRY_CHANGES,
}


class StreamingJobRunner:
    """Run a streaming job in an isolated directory, restarting it from its checkpoint for each input batch."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, job: Callable, **job_kwargs
    ):
        self.output = f"{base_dir}/output"
        self._spark = spark
        self._folder = base_dir
        self._run = job
        self._arguments = {
            "output": self.output,
            "checkpoint": f"{base_dir}/checkpoint",
            **job_kwargs,
        }

    def deliver(self, **rows: list[dict]) -> None:
        self._arguments |= {
            name: deliver(self._folder / name, INPUTS[name], rows[name])
            for name in rows
        }

    def run(self, until: RunUntil = RunUntil.CAUGHT_UP, **schedule_kwargs):
        return self._run(
            self._spark, **self._arguments, schedule=Schedule(until, **schedule_kwargs)
        )

    def feed(self, **rows: list[dict]) -> None:
        self.deliver(**rows)
        self.run()

    def log(self, name: str) -> DataFrame:
        return AppendLog(self._spark, f"{self.output}/{name}").read()

    def table(self, name: str) -> DataFrame:
        return VersionedTable(self._spark, f"{self.output}/{name}").read()

    def carried(self, name: str) -> DataFrame:
        (state_dir,) = self._folder.glob(f"checkpoint/carried/*/{name}")
        return self._spark.read.parquet(str(state_dir))
