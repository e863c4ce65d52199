"""Broker-to-raw-log ingestion queries: decoding, partitioning, deduplication, gateway backlogs and health metrics."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.constants import BACKLOG_BATCH_SIZE, HOUR_MS
from millwatch.jobs import telemetry
from millwatch.jobs.backlog import replay_backlog
from millwatch.operators import decoding, traffic
from millwatch.operators.backlog import (
    summarize_backlog,
    get_next_batches,
    get_pending_entries,
)
from millwatch.operators.readings import (
    deduplicate_readings,
    find_missing_counter_ranges,
)
from millwatch.plans import sql
from millwatch.schemas import (
    ALERT_FIELDS,
    ALERT_MESSAGES,
    BROKER_MESSAGES,
    GATEWAY_ACKS,
    GATEWAY_QUEUE,
    READINGS,
    READING_FIELDS,
)
from millwatch.sources.logs import AppendLog
from millwatch.sources.scratch import create_scratch_folder
from millwatch.sources.sizes import repartition_if_small
from millwatch.sources.tables import read_table, read_tables
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming import bridge, redeliveries, silences
from millwatch.streaming.replay import replay


def broker_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay broker messages through the bridge and decode the raw telemetry log it writes."""
    return bridge.read_telemetry(
        spark, replay(bridge.run, spark, data_dir, messages=BROKER_MESSAGES)
    )


BROKER_BRIDGE_SQL = f"""
    SELECT message_id, asset_id AS record_key, {", ".join(sql.READING_FIELDS)} FROM {sql.BROKER_MESSAGES}
    WHERE {sql.SENSOR_TOPIC} AND doc IS NOT NULL AND {sql.well_typed(sql.READING_FIELDS)}"""


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each broker message into a typed reading, with `status` giving the reason for any failure."""
    decoded_path = create_scratch_folder(spark, "decoded")
    telemetry.decode_archive(spark, data_dir, decoded_path)
    return (
        VersionedTable(spark, decoded_path)
        .read()
        .select("message_id", "status", *READING_FIELDS)
    )


DECODED_TELEMETRY_SQL = f"""
    SELECT message_id, status, {", ".join(f"if(status = 'ok', {name}, NULL) AS {name}" for name in sql.READING_FIELDS)}
    FROM (SELECT *, CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'malformed'
                         WHEN {sql.well_typed(sql.READING_FIELDS)} THEN 'ok' ELSE 'wrong_type' END AS status
          FROM {sql.BROKER_MESSAGES})"""


def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each alert log message into a typed alert, or flag it as invalid."""
    decoded = decoding.decode_alerts(
        repartition_if_small(read_table(spark, data_dir, ALERT_MESSAGES), "message_id")
    )
    return decoded.selectExpr("message_id", "status = 'ok' AS is_valid", *ALERT_FIELDS)


DECODED_ALERTS_SQL = f"""
    SELECT message_id, is_valid,
           {", ".join(f'if(is_valid, "{key}", NULL) AS {name}' for key, name in zip(sql.ALERT_FIELDS, ALERT_FIELDS))}
    FROM (SELECT *, doc IS NOT NULL AND {sql.well_typed(sql.ALERT_FIELDS)} AS is_valid FROM {sql.ALERT_MESSAGES})"""


def route_by_asset(
    spark: SparkSession, data_dir: str, partitions: int = traffic.LOG_PARTITIONS
) -> DataFrame:
    """Return each reading's partition and offset in a log partitioned by asset and ordered by arrival."""
    log_path = create_scratch_folder(spark, "routed")
    telemetry.route_by_asset(spark, data_dir, log_path, partitions)
    records = VersionedTable(spark, log_path).read()
    return records.select(
        "record_id", "record_key", "key_position", "partition_no", "partition_offset"
    )


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first arrival of each along with its delivery count."""
    deduplicated = deduplicate_readings(read_table(spark, data_dir, READINGS))
    return deduplicated.select(
        "record_id",
        "event_id",
        "asset_id",
        "ingest_ts",
        "delivery_count",
        "last_ingest_ts",
    )


FIRST_DELIVERIES_SQL = f"""
    SELECT first(record_id ORDER BY ingest_ts, record_id) AS record_id, event_id, asset_id,
           min(ingest_ts) AS ingest_ts, count(*) AS delivery_count, max(ingest_ts) AS last_ingest_ts
    FROM telemetry_raw GROUP BY {", ".join(sql.READING_FIELDS)}"""


def redelivery_filter_stream(
    spark: SparkSession, data_dir: str, memory_ms: int = redeliveries.DEDUP_WINDOW_MS
) -> DataFrame:
    """Deduplicate the readings stream within a window of `memory_ms` (ten minutes by default)."""
    output = replay(
        redeliveries.run, spark, data_dir, readings=READINGS, memory_ms=memory_ms
    )
    deduplicated = AppendLog(spark, f"{output}/passed").read()
    return deduplicated.select(
        "record_id", "event_id", "asset_id", "event_ts", "ingest_ts"
    )


_READINGS_WITH_EVENT_KEY = (
    "(SELECT * FROM telemetry_raw WHERE event_id IS NOT NULL AND event_ts IS NOT NULL)"
)
PASSED_READINGS_SQL = f"""
    SELECT record_id, event_id, asset_id, event_ts, ingest_ts FROM telemetry_raw
    WHERE record_id NOT IN (
        SELECT record_id FROM {sql.throttle(_READINGS_WITH_EVENT_KEY, "event_id, event_ts", "ingest_ts", "record_id", 600000)}
        WHERE NOT paged)"""


def lost_reading_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing readings from gaps in the event ID counters."""
    return find_missing_counter_ranges(read_table(spark, data_dir, READINGS))


LOST_READING_RANGES_SQL = r"""
    WITH counters AS (
        SELECT DISTINCT regexp_replace(event_id, '_[0-9]+\z', '') AS series,
               regexp_extract(event_id, '[0-9]+\z')::BIGINT AS counter
        FROM telemetry_raw WHERE regexp_matches(event_id, '_[0-9]{1,18}\z'))
    SELECT series, lag(counter) OVER (PARTITION BY series ORDER BY counter) + 1 AS first_missing,
           counter - 1 AS last_missing, counter - first_missing AS missing_count
    FROM counters QUALIFY missing_count > 0"""


def ingest_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, peak rate and data quality counts for each ingestion hour."""
    return traffic.compute_hourly_health(read_table(spark, data_dir, READINGS))


INGEST_HEALTH_SQL = f"""
    SELECT {sql.period_end("ingest_ts", 3600000)} AS hour_end, count(*) AS row_count,
           count(DISTINCT asset_id) AS asset_count, max(in_second) AS peak_per_second,
           count(*) FILTER (asset_id IS NULL OR metric_name IS NULL OR event_ts IS NULL
                            OR isfinite(value) IS NOT TRUE) AS incomplete_count,
           count(*) FILTER (quality_flag IS DISTINCT FROM 1) AS bad_quality_count,
           count(*) FILTER (abs(event_ts - ingest_ts) > 300000) AS clamped_count
    FROM (SELECT *, count(*) OVER (PARTITION BY ingest_ts // 1000) AS in_second FROM telemetry_raw) GROUP BY ALL"""


def heavy_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: assets that account for at least 0.2% of readings."""
    heavy_hitters = traffic.find_heavy_hitters(read_table(spark, data_dir, READINGS))
    return heavy_hitters.withColumnRenamed("row_count", "estimated_rows")


HEAVY_ASSETS_SQL = """
    SELECT asset_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM telemetry_raw WHERE asset_id IS NOT NULL GROUP BY asset_id QUALIFY 500 * estimated_rows >= total_rows"""


def silent_assets_stream(
    spark: SparkSession, data_dir: str, limit_ms: int = HOUR_MS
) -> DataFrame:
    """Return each period of asset inactivity longer than `limit_ms` (one hour by default), and when readings resumed."""
    output = replay(silences.run, spark, data_dir, readings=READINGS, limit_ms=limit_ms)
    return (
        VersionedTable(spark, f"{output}/silences")
        .read()
        .select(*silences.SILENCE_COLUMNS)
    )


SILENT_ASSETS_SQL = """
    SELECT asset_id, ingest_ts AS last_seen_ts,
           lead(ingest_ts) OVER (PARTITION BY asset_id ORDER BY ingest_ts) AS resumed_ts
    FROM (SELECT DISTINCT asset_id, ingest_ts FROM telemetry_raw WHERE asset_id IS NOT NULL)
    QUALIFY coalesce(resumed_ts, (SELECT max(ingest_ts) FROM telemetry_raw)) - ingest_ts > 3600000"""


def backlog_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each gateway's unacknowledged backlog: its size, its age and the next batch to send."""
    return summarize_backlog(*read_tables(spark, data_dir, GATEWAY_QUEUE, GATEWAY_ACKS))


_PENDING = """(
    SELECT *, row_number() OVER (PARTITION BY gateway_id ORDER BY id) AS place
    FROM (SELECT DISTINCT * FROM gateway_queue) q
    WHERE NOT EXISTS (SELECT 1 FROM gateway_acks a WHERE a.gateway_id = q.gateway_id AND a.queue_id = q.id))"""

BACKLOG_REMAINING_SQL = f"""
    SELECT gateway_id, count(*) AS queued_count, count(place) AS pending_count, min(created_at) AS oldest_pending_ts,
           min(id) FILTER (place <= 100) AS next_first_id, max(id) FILTER (place <= 100) AS next_last_id
    FROM (SELECT DISTINCT gateway_id, id FROM gateway_queue) LEFT JOIN {_PENDING} USING (gateway_id, id) GROUP BY ALL"""


def backlog_next_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BACKLOG_BATCH_SIZE
) -> DataFrame:
    """Return the first batch of messages that each gateway will send when it reconnects."""
    next_batches = get_next_batches(
        get_pending_entries(*read_tables(spark, data_dir, GATEWAY_QUEUE, GATEWAY_ACKS)),
        batch_size,
    )
    return next_batches.select("gateway_id", "id", "batch_position", "topic", "payload")


NEXT_BATCHES_SQL = f"""
    SELECT gateway_id, id, place::INTEGER AS batch_position, topic, payload FROM {_PENDING} WHERE place <= 100"""


def backlog_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the gateway backlogs and return the log of messages sent after reconnecting."""
    output = create_scratch_folder(spark, "backlog")
    replay_backlog(spark, data_dir, output)
    sent_messages = AppendLog(spark, f"{output}/sent").read()
    return sent_messages.select(
        "gateway_id", "id", "batch_no", "batch_position", "topic", "payload"
    )


SENT_BACKLOG_SQL = f"""
    SELECT gateway_id, id, (place - 1) // 100 + 1 AS batch_no, ((place - 1) % 100 + 1)::INTEGER AS batch_position,
           topic, payload
    FROM {_PENDING}"""
