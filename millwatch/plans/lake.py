"""Data lake query that runs all writers and readers concurrently."""

import time

from pyspark.sql import DataFrame, SparkSession

from millwatch.concurrency import SideBySide
from millwatch.jobs import scoring
from millwatch.jobs.compaction import compact
from millwatch.plans import sql
from millwatch.plans.reports import format_date_columns
from millwatch.schemas import READINGS
from millwatch.sources.expiry import RetentionPolicy, expire_versions
from millwatch.sources.scratch import create_scratch_folder
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming import lake_ingest
from millwatch.streaming.replay import replay_tables
from millwatch.streaming.schedule import Schedule

_FAST_SCHEDULE = Schedule(interval="100 milliseconds")


def compaction_under_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts and scoring coverage after concurrent ingestion, compaction, expiry and scoring.

    The stream stays active and ingests each batch while the other jobs process the data it has already committed.
    """
    base_dir = create_scratch_folder(spark, "live")
    input_dir = f"{base_dir}/inbox"
    lake = f"{base_dir}/lake"
    scores = f"{base_dir}/scores"
    batches = replay_tables(spark, data_dir, {input_dir: READINGS})
    next(batches)
    stream = lake_ingest.run(
        spark, input_dir, data_dir, base_dir, f"{base_dir}/checkpoint", _FAST_SCHEDULE
    )
    try:
        stream.processAllAvailable()
        for _ in batches:
            _run_maintenance(spark, lake, scores)
            stream.processAllAvailable()
        _run_maintenance(spark, lake, scores)
    finally:
        stream.stop()
    return format_date_columns(scoring.scoring_coverage(spark, lake, scores))


SCORED_DAYS_SQL = f"""
    SELECT {sql.utc_date("t")} AS event_date, count(*) AS row_count, count(*) AS scored_count,
           avg(if(metric_name = 'vibration' AND x > 3.0, 0.85, 0.05)) AS mean_wear_score
    FROM {sql.with_calibration()} GROUP BY ALL"""


def _run_maintenance(spark: SparkSession, lake: str, scores: str) -> None:
    """Run scoring concurrently with compaction and version expiry.

    Only versions superseded before this scoring run started are expired, since it may be reading any later one.
    """
    start_time = time.time()
    table = VersionedTable(spark, lake)
    with SideBySide(spark) as jobs:
        jobs.start(scoring.score_wear, spark, lake, scores)
        compact(table)
        expire_versions(
            table,
            RetentionPolicy(versions=1, reader_grace_ms=0),
            now_ms=int(1000 * start_time) - 1,
        )
