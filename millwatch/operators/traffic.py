"""Ingestion traffic: health metrics, heavy hitters, activity gaps and log partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, when

from millwatch.algorithms.ordering import Ordering
from millwatch.constants import HOUR_MS, MAX_CLOCK_DRIFT_MS, SECOND_MS
from millwatch.functions.times import period_end, period_number
from millwatch.operators.readings import ARRIVAL_ORDER, IS_USABLE
from millwatch.sources.scratch import reusable

LOG_PARTITIONS = 64
HEAVY_HITTER_MIN_SHARE = 0.002


def compute_hourly_health(
    readings: DataFrame, max_drift_ms: int = MAX_CLOCK_DRIFT_MS
) -> DataFrame:
    """Compute volume, distinct assets, peak rate and incomplete, bad-quality and clamped counts per ingestion hour."""
    hour = period_end("ingest_ts", HOUR_MS).alias("hour_end")
    checks = {
        "incomplete_count": f"NOT ({IS_USABLE})",
        "bad_quality_count": "NOT quality_flag <=> 1",
        "clamped_count": f"event_ts < ingest_ts - {max_drift_ms} OR event_ts > ingest_ts + {max_drift_ms}",
    }
    per_second_counts = readings.groupBy(
        hour, period_end("ingest_ts", SECOND_MS).alias("second_end")
    ).agg(
        expr("count(*) AS row_count"),
        *[expr(f"count_if({check}) AS {name}") for name, check in checks.items()],
    )
    hourly_assets = readings.select(hour, "asset_id").distinct()
    return (
        per_second_counts.unionByName(hourly_assets, allowMissingColumns=True)
        .groupBy("hour_end")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("count(asset_id) AS asset_count"),
            expr("max(row_count) AS peak_per_second"),
            *[expr(f"sum({name}) AS {name}") for name in checks],
        )
    )


def find_heavy_hitters(
    readings: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return assets with at least `min_share` of all rows that have an asset id, with `row_count` and `total_rows`.

    Counts are exact. Partial aggregation already yields one count per asset per task, so a sketch would not help.
    """
    counts = (
        readings.filter("asset_id IS NOT NULL")
        .groupBy("asset_id")
        .agg(expr("count(*) AS row_count"))
    )
    total = counts.agg(F.sum("row_count")).scalar()
    return counts.withColumn("total_rows", total).filter(
        f"row_count >= {min_share} * total_rows"
    )


def compute_active_spans(readings: DataFrame, max_gap_ms: int) -> DataFrame:
    """Return each asset's `first_seen_ts` and `last_seen_ts` per ingestion-time bucket.

    Buckets are sized so that none can contain a gap longer than `max_gap_ms`.
    """
    return (
        readings.filter("asset_id IS NOT NULL")
        .groupBy("asset_id", period_number("ingest_ts", max_gap_ms + 1).alias("period"))
        .agg(
            expr("min(ingest_ts) AS first_seen_ts"),
            expr("max(ingest_ts) AS last_seen_ts"),
        )
        .drop("period")
    )


def with_resumed_ts(spans: DataFrame, as_of_ts: int) -> DataFrame:
    """Add `resumed_ts`, the start of the asset's next span, or null if none has started by `as_of_ts`.

    `last_seen_ts` becomes a running maximum, so a span contained in an earlier one inherits that span's end.
    """
    window = Window.partitionBy("asset_id").orderBy("first_seen_ts", "last_seen_ts")
    next_start = lead("first_seen_ts").over(window)
    max_end = F.max("last_seen_ts").over(window)
    return spans.withColumns(
        {
            "last_seen_ts": max_end,
            "resumed_ts": when(next_start <= as_of_ts, next_start),
        }
    )


def with_log_positions(
    readings: DataFrame, num_partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """Assign each reading a position in a log that is hash-partitioned by asset.

    Adds `partition_no`, plus a contiguous 0-based `partition_offset` and a 1-based `key_position` in arrival order.
    Each task holds whole log partitions, or offset ranges of a skewed one.
    """
    partition = expr(f"int(pmod(xxhash64(asset_id), {num_partitions}))")
    numbered = Ordering.of(readings, ["asset_id"], ARRIVAL_ORDER).numbered(
        readings, "key_position", first=1
    )
    with_partition = reusable(numbered.withColumn("partition_no", partition))
    return Ordering.of(with_partition, ["partition_no"], ARRIVAL_ORDER).numbered(
        with_partition, "partition_offset"
    )
