"""Planned outages, during which an asset's alerts are muted. Outages are half-open intervals: [start, end)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms.intervals import (
    find_ids_within_intervals,
    merge_intervals,
    with_covering_period,
)
from millwatch.constants import DAY_MS, MAX_TIMESTAMP_MS, HOUR_MS
from millwatch.operators.registry import build_validity_periods
from millwatch.sources.scratch import reusable

OUTAGE_STATE_COLUMNS = ("asset_id", "start_time", "end_time")

# Range join bin sizes. Each outage is assigned one based on its duration.
OUTAGE_BIN_SIZES_MS = (HOUR_MS, DAY_MS, 32 * DAY_MS)


def merge_outage_intervals(
    outages: DataFrame, epoch_fn: str = "unix_micros"
) -> DataFrame:
    """Merge each asset's outages into disjoint intervals, with integer bounds from the SQL function `epoch_fn`."""
    intervals = outages.selectExpr(
        "id",
        "asset_id",
        f"{epoch_fn}(start_time) AS start",
        f"{epoch_fn}(end_time) AS end",
    )
    return merge_intervals(
        intervals.filter("asset_id IS NOT NULL AND start < end"), "asset_id", "id"
    )


def filter_unmuted_alerts(
    alerts: DataFrame, outages: DataFrame, time_expr: str, id_col: str
) -> DataFrame:
    """Return the alerts outside their asset's outages. `time_expr` is SQL for the alert time in epoch microseconds."""
    with_periods = with_covering_period(
        alerts, merge_outage_intervals(outages), "asset_id", time_expr, id_col
    )
    return with_periods.filter("period_start IS NULL").drop("period_start")


def build_downtime_report(outages: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each downtime period with its outage count and muted alert count, matching alerts on `event_ms`."""
    periods = reusable(merge_outage_intervals(outages, "unix_millis"))
    muted_counts = (
        with_covering_period(alerts, periods, "asset_id", "event_ms", "id")
        .groupBy("asset_id", expr("period_start AS start"))
        .agg(expr("count(*) AS muted"))
    )
    return periods.join(muted_counts, ["asset_id", "start"], "left").selectExpr(
        "asset_id",
        "start AS start_ms",
        "end AS end_ms",
        "interval_count AS outage_count",
        "coalesce(muted, 0L) AS muted_alert_count",
    )


def build_outage_versions(outage_states: DataFrame) -> DataFrame:
    """Return each outage version with its mute interval (`start` to `end`) and validity period, in milliseconds."""

    def ceil_to_millis(time_col: str) -> str:
        return f"unix_millis({time_col}) + int(unix_micros({time_col}) % 1000 <> 0)"

    versions = build_validity_periods(outage_states, OUTAGE_STATE_COLUMNS).selectExpr(
        "xxhash64(row_key, version_no) AS plan_id",
        "asset_id",
        "valid_from_ms",
        "valid_to_ms",
        f"{ceil_to_millis('start_time')} AS start",
        f"{ceil_to_millis('end_time')} AS end",
    )
    return versions.filter("asset_id IS NOT NULL AND start < end")


def with_muted_as_planned(
    alerts: DataFrame, outage_versions: DataFrame, since_ms: int
) -> DataFrame:
    """Add `muted`: whether `alert_ts` falls in one of the asset's outages as planned at the alert's ingest time.

    All alerts must have been ingested at or after `since_ms`. Outage versions unchanged since then apply to every
    alert, so their intervals are merged. Only the remaining versions are matched individually.
    """
    is_unchanged = f"valid_from_ms <= {since_ms} AND valid_to_ms = {MAX_TIMESTAMP_MS}"
    valid_at_ingest = "ingest_ts >= valid_from_ms AND ingest_ts < valid_to_ms"
    changed = outage_versions.filter(f"NOT ({is_unchanged})")
    matched = find_ids_within_intervals(
        alerts,
        changed,
        "asset_id",
        "alert_ts",
        "message_id",
        valid_at_ingest,
        OUTAGE_BIN_SIZES_MS,
    )
    periods = merge_intervals(
        outage_versions.filter(is_unchanged), "asset_id", "plan_id"
    )
    return (
        with_covering_period(alerts, periods, "asset_id", "alert_ts", "message_id")
        .join(matched.selectExpr("*", "true AS matched"), "message_id", "left")
        .selectExpr(
            *alerts.columns, "period_start IS NOT NULL OR matched IS TRUE AS muted"
        )
    )
