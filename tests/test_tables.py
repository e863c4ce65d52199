"""Tests for atomicity, idempotency and safe cleanup in versioned tables, append logs and scratch folders."""

import shutil
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from millwatch.concurrency import SideBySide
from millwatch.sources.expiry import (
    CleanupResult,
    RetentionPolicy,
    expire_versions,
    releasable,
)
from millwatch.sources.logs import AppendLog
from millwatch.sources.scratch import materialize, create_scratch_folder, scratch_scope
from millwatch.sources.storage import Storage
from millwatch.sources.versioned import CommitConflict, VersionedTable, VersionExpired
from tests.comparing import values
from tests.failing import crash_before_publishing

IMMEDIATE_EXPIRY = RetentionPolicy(versions=1, reader_grace_ms=0, writer_grace_ms=0)

WRITE_THREE_VERSIONS = """
import sys
from millwatch.session import build_session
from millwatch.sources.versioned import VersionedTable
spark = build_session(master="local[1]")
for size in (1, 2, 3):
    VersionedTable(spark, sys.argv[1]).replace(spark.range(size))
"""


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, f"{tmp_path}/table", "tens")


@pytest.fixture
def ids(spark):
    return lambda start, stop: spark.range(start, stop, numPartitions=1).selectExpr(
        "id", "id DIV 10 AS tens"
    )


def test_reads_are_snapshot_isolated_and_exclude_staged_rows(table, ids):
    first_version = table.append(ids(0, 3))
    table.stage(ids(3, 6))
    assert values(table.read(), "id") == [0, 1, 2]
    table.replace(ids(20, 21))
    assert values(table.read(first_version), "id") == [0, 1, 2]
    assert values(table.read(), "id") == [20]


def test_replayed_batch_is_committed_once(table, ids):
    for _ in range(2):
        table.append(ids(0, 2), progress={"stream": 0})
    assert values(table.read(), "id") == [0, 1]


def test_merge_rewrites_only_affected_partitions(table, ids):
    before = table.append(ids(8, 12))
    after = table.merge(
        ids(11, 13),
        lambda existing_df, updates_df: existing_df.union(updates_df).distinct(),
    )
    assert values(table.read(), "id") == [8, 9, 10, 11, 12]
    assert after.segments_in({"0"}) == before.segments_in({"0"})


def test_concurrent_appends_all_commit(spark, table, ids):
    with SideBySide(spark) as writers:
        for i in range(6):
            writers.start(
                VersionedTable(spark, table.location, "tens").append, ids(i, i + 1)
            )
    assert values(table.read(), "id") == list(range(6))


def test_merge_raises_conflict_on_concurrent_append(spark, table, ids):
    def merge_with_concurrent_append(existing_df, updates_df):
        VersionedTable(spark, table.location).append(ids(1, 2))
        return existing_df.union(updates_df)

    table.append(ids(0, 1))
    with pytest.raises(CommitConflict):
        table.merge(ids(2, 3), merge_with_concurrent_append)
    assert values(table.read(), "id") == [0, 1]


def test_append_rejects_schema_mismatch(table, ids):
    table.append(ids(0, 1))
    with pytest.raises(ValueError, match="layout"):
        table.append(ids(1, 2).selectExpr("string(id) AS id", "tens"))


def test_expiry_keeps_only_files_of_retained_versions(table, ids):
    table.append(ids(8, 12))
    table.merge(
        ids(12, 13), lambda existing_df, updates_df: existing_df.union(updates_df)
    )
    table.stage(ids(50, 51))
    assert expire_versions(table, RetentionPolicy(versions=1)) == CleanupResult([])

    cleanup = expire_versions(table, IMMEDIATE_EXPIRY)
    assert (cleanup.expired_versions, cleanup.removed_files, cleanup.unused_paths) == (
        [1],
        2,
        [],
    )
    assert {
        f"file://{path}" for path in Path(table.data_folder).rglob("*.parquet")
    } == set(table.read().inputFiles())
    assert values(table.read(), "id") == [8, 9, 10, 11, 12]
    with pytest.raises(VersionExpired):
        table.version(1)
    assert expire_versions(table, IMMEDIATE_EXPIRY) == CleanupResult([])


def test_expiry_reports_externally_written_files_without_deleting_them(
    spark, table, ids, tmp_path
):
    table.append(ids(0, 1))
    table.replace(ids(1, 2))
    external_path = shutil.copytree(table.location, tmp_path / "foreign")
    cleanup = expire_versions(
        VersionedTable(spark, str(external_path)), IMMEDIATE_EXPIRY
    )
    assert (
        cleanup.expired_versions,
        cleanup.removed_files,
        len(cleanup.unused_paths),
    ) == ([1], 0, 2)
    assert all(Path(path).exists() for path in cleanup.unused_paths)


def test_expiry_records_unused_external_files_and_skips_already_expired_versions(
    spark, ids, tmp_path, monkeypatch
):
    location = f"{tmp_path}/table"
    subprocess.run(
        [sys.executable, "-c", WRITE_THREE_VERSIONS, location],
        check=True,
        cwd=Path(__file__).parents[1],
    )
    table = VersionedTable(spark, location)
    assert expire_versions(table, IMMEDIATE_EXPIRY).expired_versions == [1, 2]
    recorded = {
        row.path: (row.files, row.bytes)
        for row in releasable(spark, location).collect()
    }
    in_use = [Path(file.removeprefix("file://")) for file in table.read().inputFiles()]
    unused = {
        file.parent: file
        for file in Path(location, "data").rglob("*.parquet")
        if file not in in_use
    }
    unused |= {
        Path(table.record_path(version)): Path(table.record_path(version))
        for version in (1, 2)
    }
    assert (
        recorded
        == {str(path): (1, file.stat().st_size) for path, file in unused.items()}
        and len(recorded) == 4
    )

    versions_read = []
    original_history = table.history
    monkeypatch.setattr(
        table,
        "history",
        lambda versions: versions_read.extend(versions) or original_history(versions),
    )
    table.replace(ids(5, 6).drop("tens"))
    assert len(expire_versions(table, IMMEDIATE_EXPIRY).unused_paths) == 2
    assert versions_read == [3, 4] and releasable(spark, location).count() == 6


def test_storage_removes_only_paths_it_owns(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    owned_path = storage.new_path(str(tmp_path), "own-")
    Path(owned_path).mkdir()
    assert not storage.remove_own(str(tmp_path)) and not storage.remove_own(
        f"{owned_path}/.."
    )
    assert storage.remove_own(owned_path) and list(tmp_path.iterdir()) == []


def test_log_append_is_atomic_and_idempotent(spark, ids, tmp_path):
    log = AppendLog(spark, f"{tmp_path}/log")
    log.append(ids(0, 2), "a")
    with crash_before_publishing("batch=b"):
        log.append(ids(2, 4), "b")
    assert values(log.read(), "id") == [0, 1]
    for _ in range(2):
        log.append(ids(2, 4), "b")
    assert values(spark.read.parquet(log.location), "id") == [0, 1, 2, 3]


def test_materialize_writes_to_checkpoint_dir(spark, ids):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    (file,) = materialize(ids(0, 2)).inputFiles()
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_scope_removes_only_its_own_tables(ids):
    unscoped_df = materialize(ids(0, 1))
    with scratch_scope():
        scoped_df = materialize(ids(1, 2))
    dfs = [unscoped_df, scoped_df, materialize(ids(2, 3))]
    assert [
        Path(df.inputFiles()[0].removeprefix("file://")).exists() for df in dfs
    ] == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
