"""Tests for streaming jobs: output timing, state retention and crash recovery.

Final results are compared with reference SQL in `test_queries`.
"""

import itertools
import json

import pytest

from millwatch.constants import HOUR_MS
from millwatch.jobs.telemetry import bootstrap_detector
from millwatch.schemas import ASSETS, READINGS
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming import (
    alert_history,
    lake_ingest,
    paging,
    redeliveries,
    registry,
    replay,
    silences,
)
from millwatch.streaming.schedule import RunUntil
from tests.building import (
    T0,
    make_alert_message,
    make_asset,
    make_change,
    reading,
    write_tables,
)
from tests.comparing import assert_same_rows, values
from tests.failing import crash_before_publishing
from tests.loops import reference_ewma
from tests.running import StreamingJobRunner


@pytest.mark.parametrize(
    "stop_at", ["output/pages/", "output/suppressed_counts/", "carried/0000000001"]
)
def test_crash_recovery_does_not_duplicate_pages_or_counts(spark, tmp_path, stop_at):
    job = StreamingJobRunner(spark, tmp_path, paging.run)
    job.feed(
        alerts=[
            make_alert_message(0),
            make_alert_message(1),
            make_alert_message(2, assetId=7),
        ]
    )
    with crash_before_publishing(stop_at):
        job.feed(alerts=[make_alert_message(299_999), make_alert_message(300_000)])
    job.run()
    assert values(job.log("pages"), f"ingest_ts - {T0}") == [0, 300_000]
    assert_same_rows(job.table("suppressed_counts"), [("pump", "HEAT", 2)])
    assert values(job.log("quarantine"), "reason") == ["no_asset"]


def test_alert_history_deduplicates_alerts_replayed_by_new_stream(
    spark, tmp_path, plant
):
    alerts = [
        make_alert_message(0),
        make_alert_message(5),
        make_alert_message(6, timestamp=T0 + 5),
        make_alert_message(7, assetId="fan"),
    ]
    for attempt in ("first", "replayed"):
        job = StreamingJobRunner(
            spark,
            tmp_path / attempt,
            alert_history.run,
            registry=plant,
            output=f"{tmp_path}/output",
        )
        job.feed(alerts=[*alerts, make_alert_message(9, ruleId=attempt)])
    history_df = VersionedTable(spark, f"{tmp_path}/output/history").read()
    assert values(history_df, "severity", "id") == [
        None,
        "CRITICAL",
        "CRITICAL",
        "CRITICAL",
    ]
    assert len(set(values(history_df, "id"))) == 4


def test_replayed_change_does_not_restore_deleted_row(spark, tmp_path, plant):
    create_event = make_change(1, "c", make_asset("fan"))
    delete_event = make_change(2, "d", make_asset("fan"))
    job = StreamingJobRunner(spark, tmp_path, registry.run_sync, registry=plant)
    job.feed(
        changes=[
            delete_event,
            make_change(3, "u", {"id": 1}, "crews"),
            make_change(4, "u", make_asset(), after_image="[]"),
        ]
    )
    job.feed(changes=[create_event])
    assert_same_rows(
        registry.read_replica(spark, job.output, ASSETS).select("row_key", "name"),
        [("pump", None)],
    )
    assert values(job.log("suspect_changes"), "reason") == [
        "unknown_table",
        "unreadable_after_image",
    ]


def test_organization_update_propagates_to_assets(spark, tmp_path, plant):
    job = StreamingJobRunner(spark, tmp_path, registry.run_records, registry=plant)
    job.feed(
        changes=[
            make_change(1, "c", make_asset("fan", site_id=2)),
            make_change(1, "c", make_asset("press")),
        ]
    )
    job.feed(
        changes=[
            make_change(2, "u", {"id": 1, "name": "West"}, "organizations"),
            make_change(2, "d", make_asset("press")),
        ]
    )
    assert_same_rows(
        job.table("records").select("asset_id", "org_name"),
        [("pump", "West"), ("fan", None)],
    )


def test_deduplication_state_expires_after_ttl(spark, tmp_path):
    duplicate_fields = {"event_id": "pump_vibration_1", "event_ts": T0}
    job = StreamingJobRunner(spark, tmp_path, redeliveries.run)
    job.feed(readings=[reading(0, **duplicate_fields)])
    job.feed(
        readings=[
            reading(599_999, **duplicate_fields),
            reading(600_000, **duplicate_fields),
            reading(1_200_000, event_id="newer"),
        ]
    )
    assert values(job.log("passed"), f"ingest_ts - {T0}") == [0, 600_000, 1_200_000]
    assert values(job.carried("recent"), "event_id") == ["newer"]


@pytest.mark.parametrize("slack_ms, pages, warned", [(0, 3, True), (100_000, 2, False)])
def test_out_of_order_input_logs_warning_unless_within_arrival_slack(
    spark, tmp_path, caplog, slack_ms, pages, warned
):
    job = StreamingJobRunner(spark, tmp_path, paging.run)
    job.deliver(
        alerts=[make_alert_message(0), make_alert_message(350_000, assetId="fan")]
    )
    job.deliver(alerts=[make_alert_message(250_000)])
    job.run(max_files=1, arrival_slack_ms=slack_ms)
    assert job.log("pages").count() == pages
    assert ("goes back 100000 ms" in caplog.text) == warned


def test_ongoing_silence_is_stored_and_closed_when_readings_resume(spark, tmp_path):
    job = StreamingJobRunner(spark, tmp_path, silences.run)
    job.feed(readings=[reading(0), reading(HOUR_MS, asset_id=None)])
    assert job.table("silences").isEmpty()
    job.feed(readings=[reading(HOUR_MS + 1, asset_id=None)])
    assert values(job.table("silences"), "resumed_ts") == [None]
    job.feed(readings=[reading(2 * HOUR_MS)])
    assert values(job.table("silences"), "resumed_ts") == [T0 + 2 * HOUR_MS]


def test_running_stream_commits_each_micro_batch(spark, tmp_path, plant):
    job = StreamingJobRunner(spark, tmp_path, lake_ingest.run, registry=plant)
    job.deliver(readings=[reading(0, 1.0)])
    stream = job.run(RunUntil.STOPPED, interval="100 milliseconds")
    try:
        stream.processAllAvailable()
        job.deliver(readings=[reading(1, 2.0), reading(2, metric=None)])
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert values(job.table("lake"), "value") == [2.0, 4.0]
    assert values(job.log("quarantine"), "reason") == ["no_metric"]


def test_large_archive_is_replayed_in_more_batches_in_arrival_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "ROWS_PER_DELIVERY", 11)
    data_dir = write_tables(
        tmp_path / "data",
        telemetry_raw=[reading(offset_ms) for offset_ms in reversed(range(100))],
    )
    input_dir = f"{tmp_path}/inbox"
    progress = [
        (
            is_last,
            *spark.read.parquet(input_dir)
            .selectExpr("count(*)", f"max(ingest_ts) - {T0}")
            .first(),
        )
        for is_last in replay.replay_tables(spark, data_dir, {input_dir: READINGS})
    ]
    assert progress == [
        (count == 100, count, count - 1) for count in range(10, 101, 10)
    ]
