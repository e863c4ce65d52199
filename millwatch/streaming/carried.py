"""State that a streaming job persists between micro-batches: Parquet tables and clocks (high-water marks).

State is stored alongside the stream's checkpoint, in one folder per batch that is published when the batch succeeds::

    <checkpoint>/carried/<batch>/contents.json   manifest of clocks, table schemas and retained parts
    <checkpoint>/carried/<batch>/<name>/         one state table
    <checkpoint>/carried/kept/<name>/<part>/     rows written by one batch, retained until all of them expire
    <checkpoint>/carried/last-step               ID of the batch that drains the job, once chosen
    <checkpoint>/carried/drained                 marker written when that batch completes
"""

import functools
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwatch.constants import MIN_TIMESTAMP_MS
from millwatch.sources.storage import Storage


class AlreadyDrained(RuntimeError):
    def __init__(self, checkpoint: str):
        super().__init__(
            f"the job at {checkpoint} was drained and cannot take further input"
        )


class StatePart(NamedTuple):
    """A folder of retained rows, with its row count and minimum and maximum timestamps."""

    folder: str
    count: int
    first_ms: int
    last_ms: int


def mark_final_batch(spark: SparkSession, checkpoint: str) -> int:
    """Mark the stream's next batch as final, unless an earlier run already marked one. Return the final batch ID."""
    storage = Storage(spark, checkpoint)
    marker = f"{checkpoint}/carried/last-step"
    last_planned_id = max(map(int, storage.names(f"{checkpoint}/offsets")), default=-1)
    storage.create_text(marker, str(last_planned_id + 1))
    return int(storage.read_text(marker))


def mark_drained(spark: SparkSession, checkpoint: str) -> None:
    Storage(spark, checkpoint).create_text(f"{checkpoint}/carried/drained", "")


def raise_if_drained(spark: SparkSession, checkpoint: str) -> None:
    if Storage(spark, checkpoint).exists(f"{checkpoint}/carried/drained"):
        raise AlreadyDrained(checkpoint)


class BatchState:
    """The state that batch `number` reads from the previous batch and writes for the next."""

    def __init__(self, spark: SparkSession, checkpoint: str, number: int):
        self._spark = spark
        self._storage = Storage(spark, checkpoint)
        self.root = f"{checkpoint}/carried"
        self._number = number
        self._staged = self._storage.new_path(self.root, "_staged-")
        self._contents = {"clocks": {}, "schemas": {}, "parts": {}}
        self._new_parts: list[str] = []

        marker = f"{self.root}/last-step"
        final_batch_id = (
            int(self._storage.read_text(marker))
            if self._storage.exists(marker)
            else None
        )
        if final_batch_id is not None and number > final_batch_id:
            raise AlreadyDrained(checkpoint)
        self.is_last = number == final_batch_id

    def inherited_table(self, name: str) -> DataFrame | None:
        schema = self._inherited["schemas"].get(name)
        if schema is None:
            return None
        return self._spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{self._folder(self._number - 1)}/{name}"
        )

    def folder_for(self, name: str, schema: StructType) -> str:
        """Register a state table for the next batch and return its staging path."""
        self._contents["schemas"][name] = schema.jsonValue()
        return f"{self._staged}/{name}"

    def inherited_parts(self, name: str) -> list[StatePart]:
        return [
            StatePart(f"{self.root}/{folder}", *stats)
            for folder, *stats in self._inherited["parts"].get(name, ())
        ]

    def new_part_folder(self, name: str) -> str:
        folder = self._storage.new_path(f"{self.root}/kept/{name}", "part=p")
        self._new_parts.append(folder)
        return folder

    def pass_on_parts(self, name: str, parts: list[StatePart]) -> None:
        self._contents["parts"][name] = [
            (part.folder.removeprefix(f"{self.root}/"), *part[1:]) for part in parts
        ]

    def inherited_clock(self, name: str) -> int:
        return self._inherited["clocks"].get(name, MIN_TIMESTAMP_MS)

    def advance_clock(self, name: str, time_ms: int) -> int:
        """Advance a clock to `time_ms` and return it. It never drops below the previous batch's value."""
        self._contents["clocks"][name] = max(self.inherited_clock(name), time_ms)
        return self._contents["clocks"][name]

    def is_saved(self) -> bool:
        return self._storage.exists(self._folder(self._number))

    def save(self) -> None:
        """Commit the staged state atomically. Stateless jobs create no folders."""
        if self.is_last or any(self._contents.values()):
            self._storage.create_text(
                f"{self._staged}/contents.json", json.dumps(self._contents)
            )
            self._storage.publish(self._staged, self._folder(self._number))
            self._storage.remove_own(self._folder(self._number - 1))

    def discard_unused(self) -> None:
        """Delete folders that the committed state does not reference. Call after every batch, even a failed one."""
        self._storage.remove_own(self._staged)
        if not self._new_parts and not self._contents["parts"]:
            return
        previous_folders, current_folders = map(
            self._part_folders, (self._inherited, self._contents)
        )
        for folder in previous_folders.union(self._new_parts) - (
            current_folders if self.is_saved() else previous_folders
        ):
            self._storage.remove_own(folder)

    def _part_folders(self, manifest: dict) -> set[str]:
        return {
            f"{self.root}/{folder}"
            for parts in manifest["parts"].values()
            for folder, *_ in parts
        }

    @functools.cached_property
    def _inherited(self) -> dict:
        if self._number == 0:
            return {"clocks": {}, "schemas": {}, "parts": {}}
        return json.loads(
            self._storage.read_text(f"{self._folder(self._number - 1)}/contents.json")
        )

    def _folder(self, number: int) -> str:
        return f"{self.root}/{number:010d}"
