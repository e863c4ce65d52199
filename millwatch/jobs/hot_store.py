"""The hot table: recent points, with last-write-wins semantics per series and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from millwatch.algorithms.picking import last_per_key
from millwatch.constants import (
    MIN_TIMESTAMP_MS,
    DAY_MS,
    MAX_TIMESTAMP_MS,
    HOT_RETENTION_DAYS,
)
from millwatch.functions.times import period_number
from millwatch.operators.points import daily_series_sketches
from millwatch.operators.readings import ARRIVAL_ORDER, IS_USABLE
from millwatch.schemas import READINGS
from millwatch.sources.expiry import CleanupResult, RetentionPolicy, expire_versions
from millwatch.sources.loads import get_load_name
from millwatch.sources.tables import read_table
from millwatch.sources.versioned import VersionedTable, partition_of

POINT_KEY_COLUMNS = ("asset_id", "metric_name", "device_class", "event_ts")

# Points dated 2100 or later share one partition, so faulty device clocks cannot create unbounded partitions.
MAX_EPOCH_DAY = 47_482


def maintain(
    spark: SparkSession,
    data_dir: str,
    hot_table: str,
    days: int = HOT_RETENTION_DAYS,
    retention: RetentionPolicy = RetentionPolicy(),
) -> CleanupResult:
    """Upsert the readings from a data directory into the hot table and expire points older than `days`."""
    upsert(read_table(spark, data_dir, READINGS), hot_table, days)
    return expire_points(spark, hot_table, days, retention)


def upsert(readings: DataFrame, hot_table: str, days: int = HOT_RETENTION_DAYS) -> None:
    """Merge a batch into the affected day partitions and advance the table's watermark to the latest ingest time."""
    table = VersionedTable(readings.sparkSession, hot_table, "event_day")
    previous_watermark = table.latest().notes.get("now", MIN_TIMESTAMP_MS)
    watermark = readings.agg(
        greatest(F.max("ingest_ts"), lit(previous_watermark))
    ).first()[0]
    table.merge(
        to_hot_points(readings, watermark - days * DAY_MS),
        _last_write_wins,
        notes={"now": watermark},
    )


def to_hot_points(readings: DataFrame, cutoff: int, *extra_columns: str) -> DataFrame:
    """Convert usable readings at or after `cutoff` to hot table rows, including any `extra_columns`.

    Uses epoch days instead of dates because a device timestamp may be outside the valid date range.
    """
    event_day = least(period_number("event_ts", DAY_MS), lit(MAX_EPOCH_DAY))
    return (
        readings.filter(f"{IS_USABLE} AND event_ts >= {cutoff}")
        .fillna({"device_class": ""})
        .select(
            *POINT_KEY_COLUMNS,
            "value",
            "quality_flag",
            *extra_columns,
            *ARRIVAL_ORDER,
            event_day.alias("event_day"),
        )
    )


def expire_points(
    spark: SparkSession,
    hot_table: str,
    days: int = HOT_RETENTION_DAYS,
    retention: RetentionPolicy = RetentionPolicy(),
) -> CleanupResult:
    """Drop the partitions before the cutoff, rewrite only the partition containing it, and expire old versions."""
    table = VersionedTable(spark, hot_table)
    base_version = table.latest()
    cutoff = base_version.notes["now"] - days * DAY_MS
    affected = [
        segment
        for segment in base_version.segments
        if int(partition_of(segment)) <= cutoff // DAY_MS
    ]
    if affected and cutoff != base_version.notes.get("cutoff"):
        retained = table.read(base_version, affected).filter(
            f"event_day = {cutoff // DAY_MS} AND event_ts >= {cutoff}"
        )
        table.commit(
            "expire",
            retained.schema,
            table.stage(retained),
            affected,
            notes={"cutoff": cutoff},
        )
    return expire_versions(table, retention)


def read_series(
    spark: SparkSession, hot_table: str, asset_id: str, start_ms: int, stop_ms: int
) -> DataFrame:
    """Return one asset's points in `[start_ms, stop_ms)`. Only the matching day partitions are scanned."""
    points = _read_points(
        VersionedTable(spark, hot_table).read(), asset_id, start_ms, stop_ms
    )
    return points.select(*POINT_KEY_COLUMNS, "value", "quality_flag")


def dashboard(
    spark: SparkSession,
    hot_table: str,
    asset_id: str | None = None,
    start_ms: int = MIN_TIMESTAMP_MS,
    stop_ms: int = MAX_TIMESTAMP_MS,
    days: int = HOT_RETENTION_DAYS,
) -> DataFrame:
    """Return the points in a time range for one or all assets, limited to the `days` before the latest ingest time.

    The points and that watermark come from the same snapshot, even if a stream commits concurrently.
    """
    table = VersionedTable(spark, hot_table)
    version = table.latest()
    watermark = version.notes["now"]
    points = _read_points(
        table.read(version),
        asset_id,
        max(start_ms, watermark - days * DAY_MS),
        min(stop_ms, watermark),
    )
    return points.drop("ingest_ts", "event_day")


def sketch_series(spark: SparkSession, data_dir: str, sketches: str) -> None:
    """Idempotently merge a data directory's series into a table with one HyperLogLog sketch per day."""

    def merge_sketches(stored: DataFrame, newer: DataFrame) -> DataFrame:
        by_date = stored.unionByName(newer).groupBy("ingest_date")
        return by_date.agg(
            expr("sum(row_count) AS row_count"), expr("hll_union_agg(sketch) AS sketch")
        )

    daily_sketches = daily_series_sketches(read_table(spark, data_dir, READINGS))
    table = VersionedTable(spark, sketches)
    table.merge(
        daily_sketches, merge_sketches, progress={get_load_name(data_dir, table): 0}
    )


def _read_points(
    stored: DataFrame, asset_id: str | None, start_ms: int, stop_ms: int
) -> DataFrame:
    """Filter by time range and asset, then deduplicate, since append-only streams leave superseded rows behind."""
    pruned = stored.filter(
        col("event_day").between(
            min(start_ms // DAY_MS, MAX_EPOCH_DAY), (stop_ms - 1) // DAY_MS
        )
    )
    in_range = pruned.filter(col("event_ts").between(start_ms, stop_ms - 1))
    filtered = (
        in_range if asset_id is None else in_range.filter(col("asset_id") == asset_id)
    )
    return _last_write_wins(filtered, all_assets=asset_id is None)


def _last_write_wins(
    stored: DataFrame, newer: DataFrame | None = None, all_assets: bool = True
) -> DataFrame:
    writes = stored if newer is None else stored.unionByName(newer)
    return last_per_key(
        writes,
        ["event_ts", *POINT_KEY_COLUMNS[:-1], "event_day"],
        ARRIVAL_ORDER,
        sparse=all_assets,
    )
