"""Tests for batch job side outputs, idempotency and crash recovery."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millwatch.constants import DAY_MS, HOUR_MS
from millwatch.jobs import hot_store, lake, predictions, telemetry
from millwatch.jobs.backlog import replay_backlog
from millwatch.jobs.registry import load_registry, restore_registry
from millwatch.plans.aggregates import minute_aggregates
from millwatch.schemas import READINGS, READING_FIELDS
from millwatch.sources.expiry import RetentionPolicy
from millwatch.sources.loads import LoadChangedError
from millwatch.sources.logs import AppendLog, LineProtocolLog
from millwatch.sources.readings import read_readings
from millwatch.sources.versioned import VersionedTable
from tests.building import (
    T0,
    make_asset,
    make_change,
    deliver,
    make_df,
    reading,
    write_tables,
)
from tests.comparing import assert_same_rows, get_query_plan, fetch_sql_rows, values
from tests.failing import crash_before_publishing


def make_metric_readings(offset_ms: int, vibration: float, **overrides) -> list[dict]:
    metric_values = {"vibration": vibration, "temperature": 60.0, "pressure": 5.0}
    return [
        reading(offset_ms, value, metric, **overrides)
        for metric, value in metric_values.items()
    ]


@pytest.mark.parametrize("stop_at", ["/sent/", "/acks/", "queue/versions/0000000002"])
def test_backlog_replay_sends_each_entry_exactly_once_after_crash(
    spark, tmp_path, stop_at
):
    queue = [
        {"gateway_id": "north", "id": queue_id, "created_at": T0 - queue_id}
        for queue_id in range(6)
    ]
    acks = [
        {"gateway_id": "north", "queue_id": queue_id, "acked_at": T0}
        for queue_id in (1, 1, 99)
    ]
    data_dir = write_tables(
        tmp_path / "data", gateway_queue=queue * 2, gateway_acks=acks
    )
    output = f"{tmp_path}/out"
    with crash_before_publishing(stop_at):
        replay_backlog(spark, data_dir, output, batch_size=2)
    for _ in range(2):
        replay_backlog(spark, data_dir, output, batch_size=2)

    sent_df = (
        AppendLog(spark, f"{output}/sent")
        .read()
        .select("id", "batch_no", "batch_position")
    )
    assert_same_rows(sent_df, [(0, 1, 1), (2, 1, 2), (3, 2, 1), (4, 2, 2), (5, 3, 1)])
    assert values(AppendLog(spark, f"{output}/acks").read(), "queue_id") == [
        0,
        2,
        3,
        4,
        5,
    ]
    assert VersionedTable(spark, f"{output}/queue").read().isEmpty()


def test_routed_log_is_partitioned_by_asset_in_arrival_order(
    at_scale, odd_dir, tmp_path
):
    telemetry.route_by_asset(at_scale, odd_dir, str(tmp_path), partitions=5)
    mismatch_query = f"""
        SELECT record_id FROM telemetry_raw FULL JOIN '{tmp_path}/data/*/*/*.parquet' log USING (record_id, ingest_ts)
        QUALIFY (record_key, partition_no, key_position, partition_offset + 1) IS DISTINCT FROM (
            asset_id, min(partition_no) OVER (PARTITION BY asset_id),
            row_number() OVER (PARTITION BY asset_id ORDER BY ingest_ts, record_id),
            row_number() OVER (PARTITION BY partition_no ORDER BY ingest_ts, record_id))"""
    assert fetch_sql_rows(mismatch_query, odd_dir) == []
    for file in tmp_path.rglob("*.parquet"):
        records = pq.ParquetFile(file).read().to_pydict()
        assert records["partition_offset"] == sorted(records["partition_offset"])
        assert list(json.loads(records["payload"][0])) == list(READING_FIELDS)


@pytest.mark.parametrize(
    "load", [lake.load_raw, lake.load_enriched, hot_store.sketch_series]
)
def test_load_is_idempotent_across_equivalent_paths_and_rejects_added_files(
    spark, tmp_path, load
):
    data_dir = write_tables(tmp_path / "data")
    readings_path = Path(data_dir, "telemetry_raw.parquet")
    readings_path.unlink()
    deliver(readings_path, READINGS, [reading()])
    for input_path in (data_dir, f"file://{data_dir}/../data/"):
        load(spark, input_path, f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/**/versions/*.json"))) == 1
    deliver(readings_path, READINGS, [reading()])
    with pytest.raises(LoadChangedError):
        load(spark, data_dir, f"{tmp_path}/out")


@pytest.mark.parametrize("load", [lake.load_raw, lake.load_enriched])
def test_reads_original_readings_by_time_range_from_raw_or_enriched_lake(
    spark, tmp_path, load
):
    in_range = [
        reading(DAY_MS - 300_000, event_ts=2**62),
        reading(2 * DAY_MS + 299_999, event_ts=0),
    ]
    out_of_range = [reading(DAY_MS - 1), reading(2 * DAY_MS), reading(9 * DAY_MS)]
    data_dir = write_tables(
        tmp_path / "data",
        telemetry_raw=in_range + out_of_range,
        assets=[make_asset(calibration_constant=2.0)],
    )
    load(spark, data_dir, f"{tmp_path}/lake")
    result_df = read_readings(spark, f"{tmp_path}/lake", T0 + DAY_MS, T0 + 2 * DAY_MS)
    assert_same_rows(result_df, make_df(spark, READINGS, in_range))
    assert "<= 2025-03-26)]" in get_query_plan(
        result_df
    ) and "GreaterThanOrEqual(ingest_ts," in get_query_plan(result_df)


def test_hot_store_keeps_latest_write_and_purges_expired_points(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first",
        telemetry_raw=[reading(9, 1.0), reading(10, 2.0), reading(-DAY_MS, 3.0)],
    )
    second_dir = write_tables(
        tmp_path / "second",
        telemetry_raw=[reading(10, 4.0, ingest_ts=T0 + 7 * DAY_MS + 10)],
    )
    table_path = f"{tmp_path}/hot"
    for data_dir in (first_dir, second_dir, first_dir):
        hot_store.maintain(
            spark,
            data_dir,
            table_path,
            retention=RetentionPolicy(versions=1, reader_grace_ms=0),
        )
    assert values(
        hot_store.read_series(spark, table_path, "pump", T0 - DAY_MS, T0 + 11), "value"
    ) == [4.0]
    assert hot_store.read_series(spark, table_path, "pump", T0, T0 + 10).isEmpty()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(table_path, "data").rglob("*.parquet")
        )
        == 1
    )


def test_far_future_points_are_retained_in_single_partition(spark, tmp_path):
    timestamps = [10**13, 10**15, 2**62]
    data_dir = write_tables(
        tmp_path / "data",
        telemetry_raw=[reading(event_ts=timestamp) for timestamp in timestamps],
    )
    hot_store.maintain(spark, data_dir, f"{tmp_path}/hot")
    assert len(VersionedTable(spark, f"{tmp_path}/hot").latest().segments) == 1
    assert (
        values(
            hot_store.read_series(spark, f"{tmp_path}/hot", "pump", 10**14, 2**63),
            "event_ts",
        )
        == timestamps[1:]
    )


def test_risk_assessment_upserts_by_asset(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first",
        telemetry_raw=make_metric_readings(0, 1.0)
        + make_metric_readings(0, 1.0, asset_id="fan"),
    )
    second_dir = write_tables(
        tmp_path / "second",
        telemetry_raw=[*make_metric_readings(9, 5.0), reading(asset_id="press")],
    )
    for data_dir in (first_dir, second_dir):
        predictions.assess_risk(spark, data_dir, f"{tmp_path}/out")
    predictions_df = VersionedTable(spark, f"{tmp_path}/out/predictions").read()
    assert_same_rows(
        predictions_df.select("asset_id", "risk_probability"),
        [("fan", 0.02), ("pump", 0.94)],
    )
    assert values(
        VersionedTable(spark, f"{tmp_path}/out/rejects").read(), "asset_id"
    ) == ["press"]


def test_overlapping_and_crashed_runs_publish_each_hour_exactly_once(spark, tmp_path):
    rows = [
        row for hour in range(4) for row in make_metric_readings(hour * HOUR_MS, 5.0)
    ]
    data_dir = write_tables(tmp_path / "data", telemetry_raw=rows)
    output = f"{tmp_path}/out"
    with crash_before_publishing("/lines/"):
        predictions.predict_hours(
            spark, data_dir, output, T0 + 2 * HOUR_MS, T0 + 3 * HOUR_MS
        )
    assert AppendLog(spark, f"{output}/predictions").read().count() == 2
    for _ in range(2):
        predictions.predict_hours(spark, data_dir, output)

    hour_ends = [T0 + hour * HOUR_MS for hour in range(1, 5)]
    records = values(
        AppendLog(spark, f"{output}/predictions").read(), "payload", "hour_end"
    )
    assert [json.loads(record)["hour_end"] for record in records] == hour_ends
    lines = values(LineProtocolLog(spark, f"{output}/lines").read(), "line")
    assert [line.split()[::2] for line in lines] == [
        ["failure_prediction,asset_id=pump", str(end)] for end in hour_ends
    ]


def test_hourly_prediction_waits_for_late_data_until_lake_is_complete(spark, tmp_path):
    batches = [
        make_metric_readings(0, 1.0),
        [reading(HOUR_MS + 299_999, 9.0, event_ts=T0)],
        make_metric_readings(HOUR_MS + 300_000, 1.0),
    ]
    lake_path = f"{tmp_path}/lake"
    log = AppendLog(spark, f"{tmp_path}/out/predictions")
    published = []
    for batch_id, rows in enumerate(batches):
        lake.load_raw(
            spark, write_tables(tmp_path / str(batch_id), telemetry_raw=rows), lake_path
        )
        predictions.predict_hours(spark, lake_path, f"{tmp_path}/out")
        published.append(values(log.read(), "action"))
    assert published == [[], [], ["SCHEDULE_MAINTENANCE"]]
    predictions.predict_hours(
        spark, lake_path, f"{tmp_path}/out", lake_is_complete=True
    )
    assert values(log.read(), "action", "hour_end") == [
        "SCHEDULE_MAINTENANCE",
        "OPERATE_NORMAL",
    ]


def test_restores_registry_to_point_in_time_and_reports_malformed_after_images(
    spark, tmp_path
):
    # The truncated after-image is synthetic test data.
    changes = [
        make_change(5, "u", make_asset(name="New")),
        make_change(6, "d", make_asset()),
        make_change(5, "d", make_asset("fan")),
    ]
    changes += [
        make_change(1, "u", make_asset(), after_image="{"),
        make_change(2, "c", {"id": 7}, "sites", after_image="{"),
    ]
    snapshot = [make_asset(), make_asset("fan"), make_asset("press")]
    data_dir = write_tables(
        tmp_path / "data", assets=snapshot, registry_changes=changes * 2
    )
    assert values(
        restore_registry(spark, data_dir, f"{tmp_path}/out", T0 + 5), "lsn"
    ) == [changes[-1]["lsn"]]
    assets_df, sites_df = (
        VersionedTable(spark, f"{tmp_path}/out/{name}").read()
        for name in ("assets", "sites")
    )
    expected = [("pump", "New", changes[0]["lsn"]), ("press", "Press", None)]
    assert_same_rows(assets_df.select("id", "name", "last_lsn"), expected)
    assert_same_rows(sites_df.select("id", "name"), [(7, None)])


def test_partial_feature_rebuild_preserves_other_hours_and_lookback(spark, tmp_path):
    def make_hourly_readings(*hourly_values: float) -> list[dict]:
        return [
            reading(hour * HOUR_MS, value) for hour, value in enumerate(hourly_values)
        ]

    table_path = f"{tmp_path}/features"
    predictions.build_features(
        spark,
        write_tables(
            tmp_path / "first", telemetry_raw=make_hourly_readings(1.0, 3.0, 5.0)
        ),
        table_path,
    )
    corrected_dir = write_tables(
        tmp_path / "second", telemetry_raw=make_hourly_readings(1.0, 3.0, 8.0)
    )
    predictions.build_features(
        spark, corrected_dir, table_path, first_hour_end=T0 + 3 * HOUR_MS
    )
    features_df = (
        VersionedTable(spark, table_path)
        .read()
        .select("vibration_mean", "vibration_mean_prior_day")
    )
    assert_same_rows(features_df, [(1.0, None), (3.0, 1.0), (8.0, 2.0)])


def test_load_registry_applies_defaults(spark, tmp_path):
    load_registry(
        spark,
        write_tables(tmp_path / "data", assets=[make_asset(calibration_constant=0.0)]),
        f"{tmp_path}/out",
    )
    assets_df = VersionedTable(spark, f"{tmp_path}/out/assets").read()
    assert_same_rows(
        assets_df.select(
            "temp_threshold", "vibration_threshold", "calibration_constant"
        ),
        [(85.0, 4.5, 0.0)],
    )


@pytest.mark.parametrize(
    "rows, problem",
    [
        ([make_asset(), make_asset()], "repeated_key"),
        ([make_asset(name=None)], "missing_value"),
    ],
)
def test_load_registry_rejects_constraint_violations(spark, tmp_path, rows, problem):
    with pytest.raises(ValueError, match=problem):
        load_registry(
            spark, write_tables(tmp_path / "data", assets=rows), f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_load_registry_rejects_missing_column(spark, tmp_path):
    sites_path = Path(write_tables(tmp_path)) / "sites.parquet"
    pq.write_table(pq.read_table(sites_path).drop_columns("timezone"), sites_path)
    with pytest.raises(ValueError, match="sites lacks the columns timezone"):
        load_registry(spark, str(tmp_path), f"{tmp_path}/out")
