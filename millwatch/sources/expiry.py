"""Expire old versions of a versioned table and find files that no retained version references."""

import time
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.types import StructType

from millwatch.constants import DAY_MS, HOUR_MS
from millwatch.sources.logs import AppendLog, format_batch_name, parse_batch_progress
from millwatch.sources.tables import empty_frame
from millwatch.sources.versioned import VersionedTable


@dataclass(frozen=True)
class RetentionPolicy:
    """The number of recent versions to retain, and grace periods for active readers and writers.

    A version is retained until it has been superseded for `reader_grace_ms`. Uncommitted files are treated as
    orphans once they are `writer_grace_ms` old.
    """

    versions: int = 2
    reader_grace_ms: int = HOUR_MS
    writer_grace_ms: int = 3 * DAY_MS

    def __post_init__(self):
        if self.versions < 1:
            raise ValueError("the latest version must be retained")


@dataclass
class CleanupResult:
    """Summary of a cleanup run.

    The library only deletes files written by the current application. `unused_paths` lists the unreferenced paths
    found in this run that other applications wrote. `releasable` lists them across all runs, for external cleanup.
    """

    expired_versions: list[int]
    removed_files: int = 0
    removed_bytes: int = 0
    unused_paths: list[str] = field(default_factory=list)


def expire_versions(
    table: VersionedTable,
    retention: RetentionPolicy = RetentionPolicy(),
    now_ms: int | None = None,
) -> CleanupResult:
    """Expire versions, release their data files and then their version records, and log each path in `cleanups`.

    Rerunning resumes an interrupted cleanup. Paths logged by a completed cleanup are never read or released again.
    """
    storage = table.storage
    cleanup_log = _get_cleanup_log(table)
    now = time.time() * 1000 if now_ms is None else now_ms
    cleanup_batches = cleanup_log.batches()
    prev_expired_through = table.expired_through()
    logged_through = (
        max(parse_batch_progress(cleanup_batches[-1]).values())
        if cleanup_batches
        else 0
    )
    versions = [
        version for version in table.version_numbers() if version > logged_through
    ]
    expirable_versions = (
        version
        for version in reversed(versions[: -retention.versions])
        if storage.modified_ms(table.record_path(version + 1))
        <= now - retention.reader_grace_ms
    )
    expired_through = max(prev_expired_through, next(expirable_versions, 0))
    if expired_through > prev_expired_through:
        table.mark_expired(expired_through)

    unused_folders = _find_unused_folders(
        table, versions, expired_through, now - retention.writer_grace_ms
    )
    data_paths = [
        _ReleasedPath(*folder, storage.remove_own(f"{table.location}/{folder.path}"))
        for folder in unused_folders
    ]
    released_paths = data_paths + _release_version_records(
        table, [version for version in versions if version <= expired_through]
    )
    if released_paths:
        entries_df = table.spark.createDataFrame(
            pa.Table.from_pylist([entry._asdict() for entry in released_paths])
        )
        cleanup_log.append(
            entries_df.coalesce(1),
            format_batch_name(cleanup_log.next_batch(), expired_through),
        )
    return CleanupResult(
        list(range(prev_expired_through + 1, expired_through + 1)),
        sum(entry.files for entry in data_paths if entry.removed),
        sum(entry.bytes for entry in data_paths if entry.removed),
        [
            f"{table.location}/{entry.path}"
            for entry in released_paths
            if not entry.removed
        ],
    )


def releasable(spark: SparkSession, table: str) -> DataFrame:
    """List a table's unreferenced paths that cleanup was not allowed to delete, with file counts and sizes in bytes."""
    remaining_df = _read_cleanup_log(VersionedTable(spark, table)).filter("NOT removed")
    return remaining_df.select(
        concat(lit(f"{table}/"), "path").alias("path"), "files", "bytes"
    )


class _ReleasedPath(NamedTuple):
    path: str
    files: int
    bytes: int
    removed: bool


def _get_cleanup_log(table: VersionedTable) -> AppendLog:
    return AppendLog(table.spark, f"{table.location}/cleanups")


def _read_cleanup_log(table: VersionedTable) -> DataFrame:
    cleanup_log = _get_cleanup_log(table)
    schema_ddl = "path string, files bigint, bytes bigint, removed boolean"
    return (
        cleanup_log.read()
        if cleanup_log.batches()
        else empty_frame(table.spark, StructType.fromDDL(schema_ddl))
    )


def _find_unused_folders(
    table: VersionedTable,
    versions: list[int],
    expired_through: int,
    orphan_cutoff_ms: float,
) -> list[Row]:
    """Return `path`, `files` and `bytes` for each unlogged write or segment that no retained version references."""
    if not table.storage.exists(table.data_folder):
        return []
    committed_df = (
        table.history(versions)
        .groupBy("segment")
        .agg(expr(f"max(number) > {expired_through} AS used"))
    )
    agg_exprs = (
        "count(*) AS files",
        "sum(length) AS bytes",
        "unix_millis(max(modificationTime)) AS written_ms",
    )
    write_window = "OVER (PARTITION BY substring_index(segment, '/', 1))"
    logged_paths_df = _read_cleanup_log(table).select("path")
    return (
        table.list_files([table.data_folder])
        .filter("segment <> ''")
        .groupBy("segment")
        .agg(*map(expr, agg_exprs))
        .join(committed_df, "segment", "left")
        .selectExpr(
            "*",
            "'data/' || segment AS own_path",
            "'data/' || substring_index(segment, '/', 1) AS write_path",
            f"any(used) {write_window} AS write_is_used",
            f"max(written_ms) {write_window} AS write_ms",
        )
        .filter(f"NOT used OR (used IS NULL AND write_ms <= {orphan_cutoff_ms})")
        .join(logged_paths_df.toDF("own_path"), "own_path", "left_anti")
        .join(logged_paths_df.toDF("write_path"), "write_path", "left_anti")
        .groupBy(expr("if(write_is_used, own_path, write_path) AS path"))
        .agg(F.sum("files"), F.sum("bytes"))
        .collect()
    )


def _release_version_records(
    table: VersionedTable, versions: list[int]
) -> list[_ReleasedPath]:
    """Release version records oldest first and without gaps, since writers probe sequentially for the latest one."""
    storage, released_paths = table.storage, []
    for version in versions:
        path = table.record_path(version)
        file_count, size_bytes = storage.usage(path)
        removed = not storage.exists(
            table.record_path(version - 1)
        ) and storage.remove_own(path)
        released_paths.append(
            _ReleasedPath(
                path.removeprefix(f"{table.location}/"), file_count, size_bytes, removed
            )
        )
    return released_paths
