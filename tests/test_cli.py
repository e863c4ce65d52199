"""Tests for the command-line interface."""

import pytest

from millwatch.cli import COMMANDS, main
from millwatch.schemas import ALERT_MESSAGES, READINGS
from millwatch.sources.logs import AppendLog
from tests.building import make_alert_message, deliver, reading, write_tables
from tests.comparing import values


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])
        assert f"usage: millwatch {command}" in capsys.readouterr().out


def test_query_writes_result_and_rejects_unknown_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", telemetry_raw=[reading(0, 1.0), reading(1, 3.0)]
    )
    main(
        [
            "query",
            "--name",
            "minute_aggregates",
            "--data-dir",
            data_dir,
            "--output",
            f"{tmp_path}/minutes",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/minutes"), "mean_value") == [2.0]
    with pytest.raises(ValueError, match="choose from"):
        main(["query", "--name", "unknown", "--data-dir", data_dir])


def test_streaming_command_accepts_job_and_schedule_options(spark, tmp_path):
    alerts_path = deliver(
        tmp_path / "alerts",
        ALERT_MESSAGES,
        [make_alert_message(offset_ms) for offset_ms in (0, 5, 10)],
    )
    path_args = [
        "--alerts",
        alerts_path,
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(["page", *path_args, "--quiet-ms", "10", "--until", "caught-up"])
    assert AppendLog(spark, f"{tmp_path}/out/pages").read().count() == 2


def test_detector_accepts_tuning_options(spark, tmp_path):
    metric_values = [10.0, 11.0] * 20 + [20.0]
    readings_path = deliver(
        tmp_path / "readings",
        READINGS,
        [reading(offset_ms, value) for offset_ms, value in enumerate(metric_values)],
    )
    path_args = [
        "--readings",
        readings_path,
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(
        [
            "detect-on-arrival",
            *path_args,
            "--prior-baseline",
            "--warmup",
            "10",
            "--until",
            "caught-up",
        ]
    )
    alerts_df = AppendLog(spark, f"{tmp_path}/out/alerts").read()
    assert values(alerts_df, "get_json_object(payload, '$.triggeredValue')") == ["20.0"]


def test_batch_job_prints_report(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", telemetry_raw=[reading()])
    main(["load-raw-lake", "--data-dir", data_dir, "--lake", f"{tmp_path}/lake"])
    main(["compact", "--lake", f"{tmp_path}/lake"])
    assert "2025-03-24" in capsys.readouterr().out
