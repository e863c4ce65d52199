"""Tests for compaction, scoring and backfills on a lake table fragmented by frequent commits."""

import pyarrow.parquet as pq
import pytest

from millwatch.constants import DAY_MS, MAX_FILE_BYTES
from millwatch.jobs import backfills, compaction, lake, scoring
from millwatch.jobs.compaction import compact
from millwatch.schemas import READINGS
from millwatch.sources.expiry import RetentionPolicy
from millwatch.sources.versioned import VersionedTable, partition_of
from tests.building import (
    T0,
    make_asset,
    make_change,
    make_df,
    message,
    reading,
    write_tables,
)
from tests.comparing import assert_same_rows, values
from tests.failing import crash_before_publishing
from tests.watching import spy_on_partitioned_writes, spy_on_sorts


def commit(table: VersionedTable, rows: list[dict]) -> None:
    table.append(lake.with_ingest_date(make_df(table.spark, READINGS, rows)))


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    """Create a table with two commits, each adding three readings to each of two daily partitions."""
    table = VersionedTable(spark, f"{tmp_path}/lake", "ingest_date")
    for _ in range(2):
        commit(
            table,
            [
                reading(day * DAY_MS, value)
                for value in (None, 3.0, 5.0)
                for day in range(2)
            ],
        )
    return table


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, table):
    original_rows = table.read().collect()
    report_df = lake.compact_lake(spark, table.location)
    stats_df = report_df.selectExpr(
        "ingest_date",
        "row_count",
        "null_value_count",
        "files_before > 1",
        "files_after",
    )
    assert_same_rows(
        stats_df, [("2025-03-24", 6, 2, True, 1), ("2025-03-25", 6, 2, True, 1)]
    )
    assert_same_rows(table.read(), original_rows)

    compacted = table.latest()
    assert compact(table) == compacted
    commit(table, [reading(DAY_MS)])
    assert compact(table).segments_in({"2025-03-24"}) == compacted.segments_in(
        {"2025-03-24"}
    )


def test_compacted_files_do_not_exceed_size_limit(spark, table):
    commit(table, [reading(offset_ms, offset_ms / 7) for offset_ms in range(8000)])
    first_day = (
        lake.compact_lake(spark, table.location, 50_000)
        .filter("ingest_date = '2025-03-24'")
        .first()
    )
    assert (
        first_day.row_count == 8006
        and first_day.files_after > 2
        and first_day.largest_file_bytes <= 50_000
    )
    compacted = table.latest()
    assert compact(table, 50_000) == compacted


def test_large_partition_is_split_by_asset_id_range(table):
    commit(
        table,
        [
            reading(offset_ms, offset_ms / 7, asset_id=f"machine-{offset_ms % 40}")
            for offset_ms in range(8000)
        ],
    )
    readings_df = table.read(compact(table, 50_000)).filter("asset_id <> 'pump'")
    asset_files_df = readings_df.selectExpr("asset_id", "input_file_name() AS file")
    file_count = len(set(values(asset_files_df, "file")))
    assert file_count > 2 and asset_files_df.distinct().count() < 40 + file_count


@pytest.mark.parametrize(
    "limit, is_one_file", [(MAX_FILE_BYTES, True), (150_000, False)]
)
def test_large_file_is_not_sorted_in_single_task(
    small_tasks, busy_day, tmp_path, monkeypatch, limit, is_one_file
):
    table, scores = (
        VersionedTable(small_tasks, f"{tmp_path}/{name}") for name in ("lake", "scores")
    )
    lake.load_raw(small_tasks, busy_day, table.location)
    commit(table, [reading(0, None, asset_id=None)] * 2)
    original_rows = table.read().collect()
    sorted_row_counts = spy_on_sorts(monkeypatch, small_tasks)
    writes = spy_on_partitioned_writes(monkeypatch)
    scoring.compact_and_score(small_tasks, table.location, scores.location, limit)

    assert max(sorted_row_counts) < 2_000 and writes == {"direct"}
    assert_same_rows(table.read(), original_rows)
    assert_same_rows(scores.read().drop("predictive_wear_score"), original_rows)
    compacted = table.latest()
    files = table.read().inputFiles()
    assert (len(files) == 1) == is_one_file and compact(table, limit) == compacted
    for file in files:
        keys = pq.read_table(
            file, columns=list(compaction.CLUSTERING_COLUMNS)
        ).drop_null()
        assert keys.equals(
            keys.sort_by(
                [(name, "ascending") for name in compaction.CLUSTERING_COLUMNS]
            )
        )


def test_unpartitioned_table_is_compacted_to_one_file(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/plant history")
    for row_count in (0, 2, 3):
        table.append(spark.range(row_count))
    lake.compact_table(spark, table.location)
    assert len(table.read().inputFiles()) == 1
    assert values(table.read(), "id") == [0, 0, 1, 1, 2]


def test_interrupted_compaction_leaves_table_unchanged(table):
    original_version = table.latest()
    with crash_before_publishing("versions"):
        compact(table)
    assert table.latest() == original_version
    assert_same_rows(table.read(compact(table)), table.read(original_version))


def test_rewrite_that_changes_rows_is_not_committed(table, monkeypatch):
    monkeypatch.setattr(
        compaction,
        "_in_files",
        lambda df, *_: df.fillna(0.0).repartition("ingest_date"),
    )
    with pytest.raises(RuntimeError, match="changed rows"):
        compact(table)
    assert table.latest().operation == "append"


def test_compaction_preserves_concurrent_appends(spark, table, monkeypatch):
    def stage_with_concurrent_append(df):
        commit(VersionedTable(spark, table.location), [reading()])
        return VersionedTable.stage(table, df)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_append)
    assert table.read(compact(table)).count() == 13


def test_expiry_reports_every_version(spark, table):
    compact(table)
    report_df = lake.expire_lake(
        spark, table.location, RetentionPolicy(versions=2, reader_grace_ms=0)
    )
    assert_same_rows(
        report_df,
        [(1, "append", 6, False), (2, "append", 12, True), (3, "compact", 12, True)],
    )


def test_readings_are_scored_exactly_once_across_crashes_and_compactions(
    spark, table, tmp_path
):
    scores = VersionedTable(spark, f"{tmp_path}/scores")
    scoring.compact_and_score(spark, table.location, scores.location)
    commit(table, [reading(0, 3.5), reading(2 * DAY_MS, 1.0)])
    with crash_before_publishing("scores/versions"):
        scoring.compact_and_score(spark, table.location, scores.location)
    for _ in range(2):
        scoring.compact_and_score(spark, table.location, scores.location)
    assert_same_rows(
        scores.read(), table.read().selectExpr("*", "if(value > 3, 0.85D, 0.05D)")
    )


def test_scoring_joins_full_rows_only_where_compaction_mixed_scored_and_unscored(
    spark, table, tmp_path, monkeypatch
):
    scores = VersionedTable(spark, f"{tmp_path}/scores")
    scoring.score_wear(spark, table.location, scores.location)
    commit(table, [reading(DAY_MS, 3.5)])
    compact(table)
    commit(table, [reading(0, 3.5)] * 2)
    joined_dates = []
    original_new_scores = scoring._new_scores

    def spy_new_scores(readings_df, scored_df):
        joined_dates.extend(
            [] if scored_df is None else values(readings_df, "string(ingest_date)")
        )
        return original_new_scores(readings_df, scored_df)

    monkeypatch.setattr(scoring, "_new_scores", spy_new_scores)
    scoring.score_wear(spark, table.location, scores.location)
    assert joined_dates == ["2025-03-25"] * 7
    assert_same_rows(
        scores.read(), table.read().selectExpr("*", "if(value > 3, 0.85D, 0.05D)")
    )


def test_hourly_batch_lists_only_partitions_written_since_last_run(
    spark, table, tmp_path, monkeypatch
):
    scoring.compact_and_score(spark, table.location, f"{tmp_path}/scores")
    commit(table, [reading(DAY_MS)])
    listed_segments = []
    original_segment_files = compaction.segment_files
    monkeypatch.setattr(
        compaction,
        "segment_files",
        lambda source, segments: listed_segments.extend(segments)
        or original_segment_files(source, segments),
    )
    scoring.compact_and_score(spark, table.location, f"{tmp_path}/scores")
    assert (
        set(map(partition_of, listed_segments)) == {"2025-03-25"}
        and len(table.latest().segments) == 2
    )


def test_catalog_table_scoring_is_idempotent(spark, table, tmp_path):
    spark.sql(f"CREATE DATABASE plant LOCATION '{tmp_path}/plant'")
    table.read().write.saveAsTable("plant.readings")
    for _ in range(2):
        scoring.compact_and_score_in_catalog(
            spark, "spark_catalog.plant.readings", "spark_catalog.plant.scores"
        )
    assert (
        values(spark.table("plant.scores"), "predictive_wear_score")
        == [0.05] * 8 + [0.85] * 4
    )


def test_backlog_merge_inserts_only_missing_readings(spark, tmp_path):
    ingested, missing = reading(0), reading(1000, 2.0)
    after_reboot = reading(2000, 3.0, event_id=ingested["event_id"])
    queued_messages = [
        *map(message, [ingested, missing, missing | {"value": 9.0}, after_reboot]),
        {"payload": None},
    ]
    queue = [
        entry | {"gateway_id": "north", "id": row_id, "created_at": T0}
        for row_id, entry in enumerate(queued_messages)
    ]
    data_dir = write_tables(
        tmp_path / "data", telemetry_raw=[ingested], gateway_queue=queue * 2
    )
    lake_path = f"{tmp_path}/lake"
    quarantine_path = f"{tmp_path}/quarantine"
    lake.load_raw(spark, data_dir, lake_path)

    assert values(
        backfills.merge_backlog(spark, data_dir, lake_path, quarantine_path), "value"
    ) == [2.0, 3.0]
    assert backfills.merge_backlog(
        spark, data_dir, lake_path, quarantine_path
    ).isEmpty()
    lake_df = VersionedTable(spark, lake_path).read()
    assert values(lake_df, "value") == [1.0, 2.0, 3.0]
    assert values(lake_df, "record_id") == [-2, -1, ingested["record_id"]]
    assert values(VersionedTable(spark, quarantine_path).read(), "reason") == [
        "not_an_object"
    ]


def test_recalibration_corrects_zero_constant_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        telemetry_raw=[
            reading(offset_ms, 10.0) for offset_ms in (0, DAY_MS, DAY_MS + 1)
        ],
        assets=[make_asset(calibration_constant=0.0)],
        registry_changes=[
            make_change(DAY_MS + 1, "u", make_asset(calibration_constant=2.0))
        ],
    )
    table = VersionedTable(spark, f"{tmp_path}/lake")
    lake.load_enriched(spark, data_dir, table.location)
    first_day_segments = table.latest().segments_in({"2025-03-24"})

    assert values(
        backfills.recalibrate(spark, data_dir, table.location), "new_value"
    ) == [20.0]
    assert backfills.recalibrate(spark, data_dir, table.location).isEmpty()
    assert values(table.read(), "value", "event_ts") == [0.0, 0.0, 20.0]
    assert (
        table.latest().number == 2
        and table.latest().segments_in({"2025-03-24"}) == first_day_segments
    )
