"""Tests that streams write buffered rows exactly once and resume on a change log heartbeat."""

import pyarrow.parquet as pq
import pytest

from millwatch.constants import HOUR_MS
from millwatch.schemas import HEARTBEAT_TABLE
from millwatch.streaming import paging
from tests.building import make_alert_message, make_change
from tests.comparing import values
from tests.running import StreamingJobRunner

BATCHES = 20
ROWS_PER_BATCH = 50


def make_heartbeat(offset_ms: int) -> dict:
    return make_change(
        offset_ms, "u", {"id": ""}, HEARTBEAT_TABLE, before_image=None, after_image=None
    )


def test_long_wait_is_logged_and_heartbeat_releases_buffered_rows(
    spark, tmp_path, plant, caplog
):
    job = StreamingJobRunner(spark, tmp_path, paging.run_with_outages, registry=plant)
    job.feed(alerts=[make_alert_message(0), make_alert_message(HOUR_MS)], changes=[])
    assert job.log("pages").isEmpty()
    assert f"up to 2 rows have waited up to {HOUR_MS} ms" in caplog.text
    job.feed(changes=[make_heartbeat(1)])
    assert job.log("pages").count() == 1
    job.feed(changes=[make_heartbeat(HOUR_MS + 1)])
    assert values(job.log("decisions"), "outcome") == ["paged", "paged"]
    assert not list(tmp_path.glob("checkpoint/carried/kept/*/*"))
