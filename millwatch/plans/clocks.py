"""Queries for device clock drift and late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import clocks
from millwatch.plans import sql
from millwatch.plans.reports import format_date_columns
from millwatch.schemas import READINGS
from millwatch.sources.tables import read_table
from millwatch.streaming import late_routing
from millwatch.streaming.replay import replay


def clamp_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each event time to within five minutes of its ingestion time, and report the shift and outcome."""
    clamped = clocks.clamp_verdicts(read_table(spark, data_dir, READINGS))
    return clamped.select("record_id", "safe_ts", "shift_ms", "verdict")


CLAMPED_TIMES_SQL = f"""
    SELECT record_id, if(event_ts IS NULL, NULL, {sql.SAFE_TS}) AS safe_ts, safe_ts - event_ts AS shift_ms,
           CASE sign(shift_ms) WHEN 1 THEN 'too_old' WHEN -1 THEN 'too_new' WHEN 0 THEN 'kept' ELSE 'missing' END
               AS verdict
    FROM telemetry_raw"""


def clock_drift_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clock offset statistics per asset to identify devices whose event times are frequently clamped."""
    return clocks.clock_offsets(read_table(spark, data_dir, READINGS))


CLOCK_DRIFT_SQL = f"""
    SELECT asset_id, count(*) AS reading_count, min(drift) AS min_offset_ms,
           list(drift ORDER BY drift)[(count(*) + 1) // 2] AS median_offset_ms, max(drift) AS max_offset_ms,
           count(*) FILTER (drift < -300000) AS too_old_count, count(*) FILTER (drift > 300000) AS too_new_count
    FROM (SELECT asset_id, event_ts - ingest_ts AS drift FROM {sql.TIMED_READINGS}) GROUP BY asset_id"""


def late_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and lag of readings that arrived behind each device's watermark."""
    return format_date_columns(
        clocks.lateness_by_day(read_table(spark, data_dir, READINGS))
    )


LATE_READINGS_SQL = f"""
    SELECT asset_id, {sql.utc_date("ingest_ts")} AS ingest_date, count(*) AS reading_count,
           count(*) FILTER (behind > 5000) AS late_count, max(behind) FILTER (behind > 5000) AS max_lag_ms,
           avg(behind) FILTER (behind > 5000) AS mean_lag_ms
    FROM (SELECT *, {sql.MAX_PRIOR_EVENT_TIME} - t AS behind FROM {sql.TIMED_READINGS}) GROUP BY ALL"""


def watermark_delay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the watermark delays per device class that would keep 95, 99 and 99.9 percent of readings on time."""
    return clocks.lag_quantiles(read_table(spark, data_dir, READINGS))


def late_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the late-data routing stream and return each reading's route and the watermark applied to it."""
    routes = late_routing.read_routes(
        spark, replay(late_routing.run, spark, data_dir, readings=READINGS)
    )
    return routes.select("record_id", "asset_id", "route", "watermark_ts")


LATE_ROUTES_SQL = f"""
    SELECT record_id, asset_id, if(t < watermark_ts, 'late', 'on_time') AS route, watermark_ts
    FROM (SELECT *, {sql.MAX_PRIOR_EVENT_TIME} - 5000 AS watermark_ts FROM {sql.TIMED_READINGS})
    UNION ALL
    SELECT record_id, asset_id, 'rejected', NULL FROM telemetry_raw WHERE asset_id IS NULL OR event_ts IS NULL"""
