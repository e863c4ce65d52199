"""Load readings as originally sent by their devices, from a data directory or a raw or enriched lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millwatch.constants import MAX_CLOCK_DRIFT_MS
from millwatch.functions.times import clamp_device_time, utc_date
from millwatch.schemas import READINGS
from millwatch.sources.tables import read_table
from millwatch.sources.versioned import VersionedTable, partition_of


def read_readings(
    spark: SparkSession,
    source: str,
    start_ms: int | None = None,
    stop_ms: int | None = None,
) -> DataFrame:
    """Load readings, optionally filtered to a clamped event time in `[start_ms, stop_ms)`.

    Clamping keeps event time close to ingestion time, so the range also prunes partitions and row groups.
    """
    lake = VersionedTable(spark, source)
    version = lake.latest()
    df = lake.read(version) if version.number else read_table(spark, source, READINGS)
    if "sent_value" in df.columns:
        df = df.withColumns({"value": col("sent_value"), "event_ts": col("sent_ts")})

    clamped_ts = clamp_device_time("event_ts", "ingest_ts")
    ingest_ts = col("ingest_ts")
    date = col(version.partition_by) if version.partition_by else utc_date("ingest_ts")
    if start_ms is not None:
        earliest_ms = start_ms - MAX_CLOCK_DRIFT_MS
        df = df.filter(
            (clamped_ts >= start_ms)
            & (ingest_ts >= earliest_ms)
            & (date >= utc_date(f"{earliest_ms}L"))
        )
    if stop_ms is not None:
        latest_ms = stop_ms + MAX_CLOCK_DRIFT_MS
        df = df.filter(
            (clamped_ts < stop_ms)
            & (ingest_ts < latest_ms)
            & (date <= utc_date(f"{latest_ms}L"))
        )
    return df.select(*READINGS.columns)


def get_completeness_watermark(spark: SparkSession, source: str) -> int | None:
    """Return the clamped event time before which a lake is complete, or None for an always-complete data directory."""
    lake = VersionedTable(spark, source)
    version = lake.latest()
    if not version.number:
        return None
    latest_partitions = sorted(set(map(partition_of, version.segments)))[-2:]
    max_ingest_ts = (
        lake.read(version, version.segments_in(latest_partitions))
        .agg(F.max("ingest_ts"))
        .first()[0]
    )
    return (max_ingest_ts or 0) - MAX_CLOCK_DRIFT_MS
