"""Aggregates of readings by minute, hour and day."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs import rollups
from millwatch.operators.aggregates import (
    daily_quantiles,
    finish,
    site_days,
    window_partials,
)
from millwatch.operators.readings import SERIES_KEYS, filter_usable
from millwatch.operators.resampling import GRID_METRICS, resample
from millwatch.plans import sql
from millwatch.plans.reports import format_date_columns
from millwatch.schemas import ASSETS, BROKER_MESSAGES, READINGS, SITES
from millwatch.sources.arrivals import split_into_loads
from millwatch.sources.logs import AppendLog
from millwatch.sources.scratch import create_scratch_folder
from millwatch.sources.tables import read_table, read_tables
from millwatch.streaming import minute_windows
from millwatch.streaming.replay import replay

_VALUE_COLUMNS = ("mean_value", "min_value", "max_value")


def minute_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute aggregates per asset and metric, including late readings."""
    return finish(window_partials(filter_usable(read_table(spark, data_dir, READINGS))))


MINUTE_AGGREGATES_SQL = sql.minute_windows(sql.USABLE_READINGS)


def asset_minute_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute aggregates per asset across all metrics, for fleets of single-metric devices."""
    return finish(
        window_partials(
            filter_usable(read_table(spark, data_dir, READINGS)), keys=["asset_id"]
        )
    )


ASSET_MINUTES_SQL = sql.minute_windows(sql.USABLE_READINGS, keys="asset_id")


def minute_aggregates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay broker messages through the main stream and return its one-minute aggregates of on-time readings."""
    output_dir = replay(minute_windows.run, spark, data_dir, messages=BROKER_MESSAGES)
    return rollups.read_minutes(spark, output_dir).drop("window_date", "late_count")


ON_TIME_MINUTES_SQL = sql.minute_windows(
    f"(SELECT * FROM {sql.with_lateness(sql.BROKER_READINGS)} WHERE NOT late)"
)


def shared_watermark_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute aggregates using a global watermark, excluding the late readings it drops."""
    output_dir = replay(
        minute_windows.run_with_shared_watermark, spark, data_dir, readings=READINGS
    )
    return AppendLog(spark, f"{output_dir}/aggregates").read()


SHARED_WATERMARK_MINUTES_SQL = sql.minute_windows(
    f"""(
    SELECT * FROM {sql.USABLE_READINGS}
    QUALIFY ({sql.period_end("t", 60000)} + 5000 <= max(t) OVER (
        ORDER BY ingest_ts // 60000 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE)"""
)


def late_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late readings into the stored on-time aggregates and return the affected one-minute windows."""
    output_dir = create_scratch_folder(spark, "recovery")
    rollups.split_by_lateness(spark, data_dir, output_dir)
    rollups.recover_late(spark, output_dir)
    recovered = rollups.read_minutes(spark, output_dir).filter("late_count > 0")
    on_time_count = "reading_count - late_count AS on_time_count"
    return recovered.selectExpr(
        *SERIES_KEYS, "window_end", on_time_count, "late_count", *_VALUE_COLUMNS
    )


RECOVERED_MINUTES_SQL = f"""
    SELECT asset_id, metric_name, {sql.period_end("t", 60000)} AS window_end,
           count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM {sql.with_lateness()} GROUP BY ALL HAVING late_count > 0"""


def incremental_rollups(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Build hourly and daily rollups by merging the readings in incremental loads."""
    table_dir = create_scratch_folder(spark, "rollups")
    for load_index, load in enumerate(
        split_into_loads(read_table(spark, data_dir, READINGS), loads)
    ):
        rollups.merge_load(load, f"load-{load_index}", table_dir)
    return rollups.read_rollups(spark, table_dir).select(
        "grain", *SERIES_KEYS, "period_end", *_VALUE_COLUMNS, "reading_count"
    )


ROLLUPS_SQL = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, asset_id, metric_name, {sql.period_end("t", period_ms)} AS period_end,
               avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count
        FROM {sql.USABLE_READINGS} GROUP BY ALL"""
    for grain, period_ms in {"hour": 3600000, "day": 86400000}.items()
)


def site_local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calibrated readings by site, metric and date in the site's time zone."""
    return format_date_columns(
        site_days(*read_tables(spark, data_dir, READINGS, ASSETS, SITES))
    )


SITE_DAYS_SQL = f"""
    SELECT site_id, strftime(timezone(coalesce(z.name, 'UTC'), to_timestamp(t // 1000)), '%Y-%m-%d') AS local_date,
           metric_name, s.name AS site_name, count(DISTINCT asset_id) AS asset_count, count(*) AS reading_count,
           avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
    FROM {sql.with_calibration()} JOIN sites s ON s.id = site_id LEFT JOIN pg_timezone_names() z ON z.name = s.timezone
    GROUP BY ALL"""


def value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles per device class and metric, for setting alert thresholds."""
    return format_date_columns(daily_quantiles(read_table(spark, data_dir, READINGS)))


def resampled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each asset's four metrics to a one-second grid, interpolating gaps of up to 30 seconds."""
    return resample(read_table(spark, data_dir, READINGS))


RESAMPLED_READINGS_SQL = f"""
    WITH points AS MATERIALIZED (
        SELECT asset_id, metric_name, event_ts, value FROM {sql.USABLE_READINGS}
        WHERE quality_flag = 1 AND metric_name IN {GRID_METRICS}
        QUALIFY row_number() OVER (
            PARTITION BY asset_id, metric_name, event_ts ORDER BY ingest_ts DESC, record_id DESC) = 1
    ), grid AS (
        SELECT DISTINCT asset_id, metric_name, (event_ts // 1000 + step) * 1000 AS grid_ts
        FROM points, range(31) s(step)
    ), levels AS (
        SELECT g.*, a.event_ts <> b.event_ts AS interpolated, if(interpolated,
            a.value + (b.value - a.value) * (grid_ts - a.event_ts) / (b.event_ts - a.event_ts), a.value) AS level
        FROM grid g
        ASOF JOIN points a ON a.asset_id = g.asset_id AND a.metric_name = g.metric_name AND a.event_ts <= grid_ts
        ASOF JOIN points b ON b.asset_id = g.asset_id AND b.metric_name = g.metric_name AND b.event_ts >= grid_ts
        WHERE b.event_ts - a.event_ts <= 30000)
    SELECT asset_id, grid_ts,
           {", ".join(f"max(level) FILTER (metric_name = '{name}') AS {name}" for name in GRID_METRICS)},
           (count(*) FILTER (interpolated))::INTEGER AS interpolated_count
    FROM levels GROUP BY ALL"""
