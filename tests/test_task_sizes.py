"""Tests that per-task memory usage is bounded by configuration, regardless of table size."""

import math
import re

import pyarrow.parquet as pq
import pytest

from millwatch.constants import DAY_MS
from millwatch.models import outlook
from millwatch.operators import resampling
from millwatch.plans import aggregates, detection, ingestion
from millwatch.plans.index import discover_queries
from millwatch.schemas import READINGS
from millwatch.session import (
    MAX_BROADCAST_BYTES,
    MAX_OPEN_FILES,
    overridden,
    unsorted_writes,
)
from millwatch.sources.tables import table_path
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming import lake_ingest, redeliveries
from millwatch.streaming.schedule import RunUntil
from tests.building import T0, reading, write_tables
from tests.comparing import assert_matches_sql, get_query_plan
from tests.running import StreamingJobRunner
from tests.watching import (
    count_rows_per_task,
    spy_on_batches,
    spy_on_ordered_scans,
    spy_on_partitioned_writes,
    spy_on_partitioned_write_tasks,
)

ORDERING_QUERIES = [
    "ewma_alerts_stream",
    "late_routing_stream",
    "model_serving_job",
    "risk_changes_stream",
    "sequence_warnings_stream",
]
REPLAYING_QUERIES = [
    "anomaly_alerts_job",
    "ewma_alerts_stream",
    "late_routing_stream",
    "model_serving_job",
    "risk_changes_stream",
    "sequence_warnings_stream",
    "shared_watermark_windows_stream",
    "silent_assets_stream",
    "redelivery_filter_stream",
]


def test_background_stream_uses_small_partitions_and_caller_session(
    small_tasks, plant, tmp_path, monkeypatch
):
    task_sizes = spy_on_batches(monkeypatch)
    original_conf = small_tasks.conf.getAll
    job = StreamingJobRunner(small_tasks, tmp_path, lake_ingest.run, registry=plant)
    for _ in range(8):
        job.deliver(readings=[reading(offset_ms) for offset_ms in range(500)])
    stream = job.run(RunUntil.STOPPED, interval="100 milliseconds")
    try:
        stream.processAllAvailable()
        assert [query.id for query in small_tasks.streams.active] == [stream.id]
    finally:
        stream.stop()
    assert task_sizes == [500] * 8 and small_tasks.conf.getAll == original_conf


def test_writes_stay_unsorted_until_last_overlapping_context_exits(spark, tmp_path):
    def plan_has_sort() -> bool:
        return (
            "Sort"
            in spark.sql(
                "EXPLAIN INSERT INTO by_day SELECT id, id % 3 FROM range(9)"
            ).first()[0]
        )

    spark.sql(
        f"CREATE TABLE by_day (id bigint, day bigint) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}'"
    )
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert not plan_has_sort()
    assert plan_has_sort() and spark.conf.get(MAX_OPEN_FILES.key, None) is None


@pytest.mark.parametrize("name", REPLAYING_QUERIES)
def test_replay_partitions_archive_without_sorting(spark, plant, monkeypatch, name):
    write_strategies = spy_on_partitioned_writes(monkeypatch)
    discover_queries()[name](spark, plant)
    assert write_strategies == {"direct"}


@pytest.fixture(scope="module")
def redelivered(tmp_path_factory) -> str:
    """Write unique readings, duplicated readings with null or NaN fields, and one reading repeated 3,000 times."""
    unique_rows = [
        reading(700 * n, n / 7, asset_id=f"machine-{min(n % 10, 5)}")
        for n in range(6_000)
    ]
    edge_cases = [
        reading(1, math.nan),
        reading(2, None),
        reading(3, event_id=None),
        reading(4, event_ts=None),
    ]
    rows = [*unique_rows, *edge_cases * 2, *[reading(5_000)] * 3_000]
    readings = [
        row | {"record_id": n, "ingest_ts": row["ingest_ts"] - n % 9}
        for n, row in enumerate(rows)
    ]
    return write_tables(tmp_path_factory.mktemp("redelivered"), telemetry_raw=readings)


def test_deduplication_bounds_task_size_with_skewed_key(small_tasks, redelivered):
    deduped_df = ingestion.drop_redeliveries(small_tasks, redelivered)
    assert (
        re.search(r"NOT \(?xxhash64", get_query_plan(deduped_df))
        and max(count_rows_per_task(deduped_df)) < 500
    )
    assert (
        assert_matches_sql(deduped_df, ingestion.FIRST_DELIVERIES_SQL, redelivered)
        == 6_005
    )


def test_resampling_scales_partition_count_with_input_size(
    small_tasks, redelivered, monkeypatch
):
    task_sizes, original = [], resampling.reusable
    monkeypatch.setattr(
        resampling,
        "reusable",
        lambda df: task_sizes.extend(count_rows_per_task(df)) or original(df),
    )
    grid_df = aggregates.resampled_readings(small_tasks, redelivered)
    (num_tasks,) = re.findall(
        r"hashpartitioning\(asset_id.*, (\d+)\), REPARTITION_BY_NUM",
        get_query_plan(grid_df),
    )
    assert max(task_sizes) < 500 and int(num_tasks) > 8
    assert assert_matches_sql(grid_df, aggregates.RESAMPLED_READINGS_SQL, redelivered)


def test_count_by_segment_aggregates_by_file_before_parsing_paths(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/a b+c", "day")
    segments = table.append(
        spark.range(0, 10, 1, 3).selectExpr("id", "id % 2 AS day")
    ).segments
    counts = (
        table.history([1])
        .join(table.count_by_segment(segments), "segment", "left")
        .select("segment", "count")
    )
    file_agg_plan = (
        counts._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .rpartition("Aggregate")[2]
    )
    assert "regexp_extract" not in file_agg_plan.partition("\n")[2]
    assert dict(counts.collect()) == dict.fromkeys(segments, 5)


@pytest.mark.parametrize("name", ORDERING_QUERIES)
def test_large_batch_sort_bounds_task_size_regardless_of_shuffle_partitions(
    small_tasks, busy_day, monkeypatch, name
):
    task_sizes = spy_on_ordered_scans(monkeypatch, small_tasks)
    with (
        overridden(small_tasks, "spark.sql.shuffle.partitions", "1"),
        overridden(small_tasks, MAX_BROADCAST_BYTES.key, "-1"),
    ):
        discover_queries()[name](small_tasks, busy_day)
    assert sum(task_sizes) >= 6_000 and max(task_sizes) < 2_500


def test_streaming_deduplication_repartitions_by_batch_size(
    small_tasks, redelivered, monkeypatch
):
    plans, original = [], redeliveries.materialize
    monkeypatch.setattr(
        redeliveries,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or original(df),
    )
    deduped_df = ingestion.redelivery_filter_stream(small_tasks, redelivered)
    assert "REPARTITION_BY_NUM" in plans[0] and not any(
        "ShuffledHashJoin" in plan for plan in plans
    )
    assert assert_matches_sql(deduped_df, ingestion.PASSED_READINGS_SQL, redelivered)


@pytest.fixture(scope="module")
def long_archive(tmp_path_factory) -> str:
    """Write 12,000 readings for 40 machines with a few spikes, using small row groups so scans are splittable."""
    rows = [
        reading(250 * n, n % 7 / 2 if n % 997 else 900.0, asset_id=f"machine-{n % 40}")
        for n in range(12_000)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("archive"), telemetry_raw=rows)
    path = table_path(data_dir, READINGS)
    pq.write_table(pq.read_table(path), path, row_group_size=250)
    return data_dir


def test_replay_bounds_task_size_when_session_forces_sorted_writes(
    small_tasks, long_archive, monkeypatch
):
    task_sizes = spy_on_partitioned_write_tasks(monkeypatch)
    original_conf = small_tasks.conf.getAll
    with overridden(small_tasks, MAX_OPEN_FILES.key, "0"):
        alerts = detection.ewma_alerts_stream(small_tasks, long_archive)
    assert sum(task_sizes) == 12_000 and max(task_sizes) < 2_500
    assert small_tasks.conf.getAll == original_conf
    assert assert_matches_sql(
        alerts, detection.EWMA_ALERTS_BY_ARRIVAL_SQL, long_archive
    )


def test_training_bounds_task_size_when_selecting_latest_readings(
    small_tasks, long_archive, tmp_path, monkeypatch
):
    task_sizes, original = [], outlook.newest_readings
    monkeypatch.setattr(
        outlook,
        "newest_readings",
        lambda df, order: task_sizes.extend(count_rows_per_task(df))
        or original(df, order=order),
    )
    outlook.train(small_tasks, long_archive, f"{tmp_path}/model", T0 + DAY_MS)
    assert sum(task_sizes) == 12_000 and max(task_sizes) < 2_500
    last_values = outlook.OutlookModel.load(
        small_tasks, f"{tmp_path}/model"
    ).last_values
    ingest_ts_by_asset = dict(
        last_values.select("asset_id", "vibration.ingest_ts").collect()
    )
    assert ingest_ts_by_asset == {
        f"machine-{n % 40}": T0 + 250 * n for n in range(11_960, 12_000)
    }
