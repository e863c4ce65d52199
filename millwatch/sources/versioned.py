"""Versioned Parquet tables with atomic commits.

Spark writes and reads all data. This module only tracks which directories make up each version::

    <table>/data/write=<id>/[<column>=<value>/]*.parquet    one immutable segment
    <table>/versions/<number>.json                          manifest listing the segments of one version
    <table>/expired/<number>                                versions up to this one can no longer be read

A commit creates the next version's manifest, so readers never see a partial commit.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StructType

from millwatch.session import unsorted_writes
from millwatch.sources.scratch import reusable
from millwatch.sources.storage import Storage
from millwatch.sources.tables import empty_frame


class CommitConflict(RuntimeError):
    """A concurrent writer modified the same part of the table. Nothing was committed; retry the job."""


class VersionExpired(LookupError):
    """The version is no longer retained."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents a table with no commits.

    `progress` maps each writer to its highest committed batch ID, which makes batch retries idempotent.
    `notes` holds small metadata values that a job commits atomically with its rows.
    """

    number: int = 0
    operation: str = ""
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    segments: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)

    def includes(self, progress: dict[str, int] | None) -> bool:
        return bool(progress) and all(
            self.progress.get(writer, -1) >= batch for writer, batch in progress.items()
        )

    def segments_in(self, partitions: Collection[str | None]) -> list[str]:
        return [
            segment for segment in self.segments if partition_of(segment) in partitions
        ]


def partition_of(segment: str) -> str | None:
    """Return a segment's partition value as a string, or None for an unpartitioned table."""
    _, separator, partition_dir = segment.partition("/")
    return unquote(partition_dir.partition("=")[2]) if separator else None


class VersionedTable:
    """A versioned Parquet table. `partition_by` must name a non-null column and is ignored after the first commit."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ):
        self.spark = spark
        self.location = location
        self.data_folder = f"{location}/data"
        self.storage = Storage(spark, location)
        self._known = Version(partition_by=partition_by)

    def latest(self) -> Version:
        cached_version = self._known
        if not self.storage.exists(self.record_path(cached_version.number)):
            number = max(self.version_numbers(), default=0)
        else:
            number = cached_version.number
            while self.storage.exists(self.record_path(number + 1)):
                number += 1
        if number != cached_version.number:
            cached_version = self._known = self.record(number)
        return cached_version

    def version(self, number: int) -> Version:
        if number <= self.expired_through():
            raise VersionExpired(f"version {number} of {self.location} has expired")
        return self.record(number)

    def version_numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self.storage.names(f"{self.location}/versions")
        ]

    def record(self, number: int) -> Version:
        """Load a version's manifest, even if the version has expired."""
        return Version(**json.loads(self.storage.read_text(self.record_path(number))))

    def record_path(self, number: int) -> str:
        return f"{self.location}/versions/{number:010d}.json"

    def expired_through(self) -> int:
        return max(map(int, self.storage.names(f"{self.location}/expired")), default=0)

    def mark_expired(self, number: int) -> None:
        self.storage.create_text(f"{self.location}/expired/{number:010d}", "")

    def read(
        self, version: Version | None = None, segments: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default) or only the given segments. Supports partition pruning."""
        version = version or self.latest()
        if not version.number:
            raise FileNotFoundError(f"no table has been committed at {self.location}")
        schema = StructType.fromJson(version.schema)
        segments = version.segments if segments is None else segments
        return (
            self._scan(schema, segments).select(*schema.names)
            if segments
            else empty_frame(self.spark, schema)
        )

    def history(self, numbers: Sequence[int]) -> DataFrame:
        """Read the given manifests as `number`, `operation` and `segment` rows; `segment` is null if there are none."""
        schema = "number int, operation string, segments array<string>"
        paths = list(map(self.record_path, numbers))
        manifests_df = self.spark.read.schema(schema).json(paths, mode="FAILFAST")
        return manifests_df.select(
            "number", "operation", explode_outer("segments").alias("segment")
        )

    def count_by_segment(self, segments: Sequence[str]) -> DataFrame:
        """Return the row `count` of each non-empty `segment`. Paths are parsed once per file, not per row."""
        df = self._scan(StructType.fromJson(self.latest().schema), segments)
        file_counts_df = df.select("_metadata.file_path").groupBy("file_path").count()
        # Keep the segment non-nullable, or a join on it would push a per-row null check down to the scan.
        segment = coalesce(_extract_segment(_url_decode("file_path")), lit("")).alias(
            "segment"
        )
        return file_counts_df.groupBy(segment).agg(F.sum("count").alias("count"))

    def read_by_segment(self, segments: Sequence[str], *columns: str) -> DataFrame:
        """Read `columns` from the given segments, along with each row's source `segment`."""
        df = self._scan(StructType.fromJson(self.latest().schema), segments)
        return df.select(_extract_segment(_url_decode("_metadata.file_path")), *columns)

    def list_files(self, paths: Sequence[str]) -> DataFrame:
        """List the `segment`, `length` and `modificationTime` of the data files under `paths` without opening them."""
        files_df = self.spark.read.format("binaryFile").load(
            list(paths), recursiveFileLookup=True
        )
        return files_df.select(
            _extract_segment(col("path")), "length", "modificationTime"
        )

    def folders(self, segments: Sequence[str]) -> list[str]:
        return [f"{self.data_folder}/{segment}" for segment in segments]

    def append(
        self,
        df: DataFrame,
        progress: dict[str, int] | None = None,
        notes: dict | None = None,
    ) -> Version:
        """Append rows in a single commit, unless `progress` has already been committed."""
        if self.latest().includes(progress):
            return self.latest()
        return self.commit(
            "append", df.schema, self.stage(df), progress=progress, notes=notes
        )

    def replace(self, df: DataFrame, notes: dict | None = None) -> Version:
        """Overwrite the table with `df` in a single commit."""
        old_segments = self.latest().segments
        return self.commit(
            "replace",
            df.schema,
            self.stage(df),
            old_segments,
            notes=notes,
            exclusive=True,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: dict[str, int] | None = None,
        notes: dict | None = None,
        exclusive: bool = True,
    ) -> Version:
        """Rewrite the affected partitions as `merge_fn(existing_df, updates_df)` in a single commit.

        Concurrent appends to those partitions raise `CommitConflict` unless `exclusive` is False.
        """
        base = self.latest()
        if base.includes(progress):
            return base
        affected_segments = base.segments
        if base.partition_by and affected_segments:
            updates_df = reusable(updates_df)
            values_df = (
                updates_df.select(base.partition_by)
                .distinct()
                .select(col(base.partition_by).cast("string"))
            )
            affected_segments = base.segments_in(
                {value for (value,) in values_df.collect()}
            )
        existing_df = (
            self.read(base, affected_segments) if base.number else updates_df.limit(0)
        )
        merged_df = merge_fn(existing_df, updates_df).select(updates_df.columns)
        out_df = (
            merged_df.hint("rebalance", base.partition_by)
            if base.partition_by
            else merged_df
        )
        return self.commit(
            "merge",
            merged_df.schema,
            self.stage(out_df),
            affected_segments,
            progress,
            notes,
            exclusive,
        )

    def stage(self, df: DataFrame) -> list[str]:
        """Write rows as new segments, which are not visible to readers until committed."""
        write_path = self.storage.new_path(self.data_folder, "write=w")
        dir_name = write_path.rpartition("/")[2]
        partition_by = self.latest().partition_by
        if not partition_by:
            df.write.parquet(write_path)
            return [dir_name]
        with unsorted_writes(df.sparkSession):
            df.write.partitionBy(partition_by).parquet(write_path)
        segments = [
            f"{dir_name}/{partition_dir}"
            for partition_dir in self.storage.names(write_path)
        ]
        if not segments:
            self.storage.remove_own(write_path)
        return segments

    def commit(
        self,
        operation: str,
        schema: StructType,
        added: Sequence[str],
        removed: Sequence[str] = (),
        progress: dict[str, int] | None = None,
        notes: dict | None = None,
        exclusive: bool = False,
    ) -> Version:
        """Commit segment additions and removals on top of the latest version, using optimistic concurrency.

        Conflicts if another writer removed a segment in `removed` or, with `exclusive`, added to the same partitions.
        """
        removed_set = set(removed)
        partitions = (
            {partition_of(segment) for segment in (*added, *removed)}
            if exclusive
            else set()
        )
        while True:
            base = self.latest()
            if base.includes(progress):
                return base
            if not removed_set.issubset(base.segments) or not removed_set.issuperset(
                base.segments_in(partitions)
            ):
                raise CommitConflict(f"{self.location} changed during a {operation}")
            if base.number and _get_column_types(
                StructType.fromJson(base.schema)
            ) != _get_column_types(schema):
                raise ValueError(
                    f"{schema.simpleString()} is not the layout of {self.location}"
                )
            version = Version(
                number=base.number + 1,
                operation=operation,
                schema=base.schema or schema.jsonValue(),
                partition_by=base.partition_by,
                segments=[
                    segment for segment in base.segments if segment not in removed_set
                ]
                + list(added),
                progress={**base.progress, **(progress or {})},
                notes={**base.notes, **(notes or {})},
            )
            if self.storage.create_text(
                self.record_path(version.number), json.dumps(asdict(version))
            ):
                self._known = version
                return version

    def _scan(self, schema: StructType, segments: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.data_folder)
            .parquet(*self.folders(segments))
        )


def _url_decode(url_col: str) -> Column:
    return expr(f"url_decode(replace({url_col}, '+', '%2B'))")


def _extract_segment(file_path: Column) -> Column:
    return regexp_extract(file_path, r"/(write=[^/]+(/[^/]+)?)/[^/]+$", 1).alias(
        "segment"
    )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
