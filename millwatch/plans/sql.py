"""DuckDB SQL fragments shared by multiple queries."""

SAFE_TS = "greatest(ingest_ts - 300000, least(event_ts, ingest_ts + 300000))"

# Readings with a non-null asset ID and event time, plus the clamped event time t.
TIMED_READINGS = f"(SELECT *, {SAFE_TS} AS t FROM telemetry_raw WHERE asset_id IS NOT NULL AND event_ts IS NOT NULL)"
USABLE_READINGS = f"(SELECT * FROM {TIMED_READINGS} WHERE metric_name IS NOT NULL AND isfinite(value))"

# Stored alerts with their event time t in epoch milliseconds.
ALERTS = "(SELECT *, epoch_us(event_timestamp) // 1000 AS t FROM alerts_history)"

# Window expression over readings: the maximum t previously ingested for the same asset.
MAX_PRIOR_EVENT_TIME = """max(t) OVER (PARTITION BY asset_id ORDER BY ingest_ts, record_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

ASSET_FIELDS = {
    "site_id": "BIGINT",
    "name": "VARCHAR",
    "device_class": "VARCHAR",
    "temp_threshold": "DOUBLE",
    "vibration_threshold": "DOUBLE",
    "calibration_constant": "DOUBLE",
}
SITE_FIELDS = {"org_id": "BIGINT", "name": "VARCHAR", "location": "VARCHAR"}

# Asset settings with defaults applied. The assets table must be aliased as `a`.
SETTINGS = """coalesce(a.temp_threshold, 85.0) AS temp_threshold,
              coalesce(a.vibration_threshold, 4.5) AS vibration_threshold,
              coalesce(a.calibration_constant, 1.0) AS calibration_constant"""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def period_end(ms_expr: str, period_ms: int) -> str:
    return f"({ms_expr} // {period_ms} + 1) * {period_ms}"


def utc_date(ms_expr: str) -> str:
    return f"strftime(epoch_ms({ms_expr}), '%Y-%m-%d')"


def json_object(json_expr: str) -> str:
    """Build an expression that returns its input if it is a JSON object, otherwise null."""
    return f"CASE WHEN json_valid({json_expr}) THEN CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {json_expr} END END"


def json_field(json_expr: str, key: str, dtype: str) -> str:
    type_check = f"json_type({json_expr}, '$.{key}') IN ({_JSON_TYPES[dtype]})"
    return f"CASE WHEN {type_check} THEN try_cast(json_extract_string({json_expr}, '$.{key}') AS {dtype}) END"


def json_fields(json_expr: str, fields: dict[str, str]) -> str:
    return ", ".join(
        f'{json_field(json_expr, key, dtype)} AS "{key}"'
        for key, dtype in fields.items()
    )


def decode_json_column(
    table: str, fields: dict[str, str], json_col: str = "payload"
) -> str:
    """Build a subquery that parses a JSON column, adding the object as `doc` and one column per field."""
    return f"(SELECT *, {json_fields('doc', fields)} FROM (SELECT *, {json_object(json_col)} AS doc FROM {table}))"


def well_typed(fields: dict[str, str]) -> str:
    predicate_template = """("{key}" IS NOT NULL OR coalesce(json_type(doc, '$.{key}'), 'NULL') = 'NULL')"""
    return " AND ".join(predicate_template.format(key=key) for key in fields)


READING_FIELDS = {
    "event_id": "VARCHAR",
    "asset_id": "VARCHAR",
    "device_class": "VARCHAR",
    "metric_name": "VARCHAR",
    "value": "DOUBLE",
    "event_ts": "BIGINT",
    "quality_flag": "INTEGER",
}
ALERT_FIELDS = {
    "eventId": "VARCHAR",
    "assetId": "VARCHAR",
    "ruleId": "VARCHAR",
    "metricName": "VARCHAR",
    "triggeredValue": "DOUBLE",
    "thresholdValue": "DOUBLE",
    "severity": "VARCHAR",
    "timestamp": "BIGINT",
}
BROKER_MESSAGES = decode_json_column("broker_messages", READING_FIELDS)
ALERT_MESSAGES = decode_json_column("alert_messages", ALERT_FIELDS)
SENSOR_TOPIC = "regexp_full_match(topic, 'site/[^/]*/asset/[^/]*/[^/]*')"

# Readings parsed from broker messages, with the columns of USABLE_READINGS.
BROKER_READINGS = f"""(
    SELECT *, message_id AS record_id, {SAFE_TS} AS t FROM {BROKER_MESSAGES}
    WHERE asset_id IS NOT NULL AND metric_name IS NOT NULL AND value IS NOT NULL AND event_ts IS NOT NULL)"""


def with_calibration(readings_sql: str = USABLE_READINGS) -> str:
    """Join readings to the exported asset settings and add the calibrated value `x` and its threshold."""
    return f"""(
        SELECT *, value * calibration_constant AS x,
               CASE metric_name WHEN 'vibration' THEN vibration_threshold WHEN 'temperature' THEN temp_threshold END
                   AS threshold_value
        FROM (SELECT r.*, a.site_id, {SETTINGS} FROM {readings_sql} r LEFT JOIN assets a ON a.id = r.asset_id))"""


def with_lateness(readings_sql: str = USABLE_READINGS) -> str:
    return f"(SELECT *, coalesce({MAX_PRIOR_EVENT_TIME} - t > 5000, false) AS late FROM {readings_sql})"


def minute_windows(
    readings_sql: str, value_expr: str = "value", keys: str = "asset_id, metric_name"
) -> str:
    return f"""
        SELECT {keys}, {period_end("t", 60000)} AS window_end, avg({value_expr}) AS mean_value,
               min({value_expr}) AS min_value, max({value_expr}) AS max_value, count(*) AS reading_count
        FROM {readings_sql} GROUP BY ALL"""


def versions(table: str, fields: dict[str, str], exported: str | None = None) -> str:
    """Select every row version that took effect in a registry table: row_key, ts_ms, lsn, present and `fields`."""
    changes_sql = "(SELECT *, CASE WHEN op <> 'd' THEN after_image END AS image FROM registry_changes)"
    column_list = ", ".join(fields)
    return f"""(
        SELECT id::VARCHAR AS row_key, -(1::BIGINT << 62) AS ts_ms, NULL::BIGINT AS lsn, true AS present,
               {exported or column_list} FROM {table}
        UNION ALL
        SELECT row_key, ts_ms, lsn, op <> 'd', {column_list} FROM {decode_json_column(changes_sql, fields, "image")}
        WHERE source_table = '{table}'
        QUALIFY row_number() OVER (PARTITION BY row_key, ts_ms ORDER BY lsn DESC) = 1)"""


def current(history_sql: str) -> str:
    is_latest = "row_number() OVER (PARTITION BY row_key ORDER BY ts_ms DESC) = 1"
    return f"(SELECT * FROM {history_sql} QUALIFY {is_latest} AND present)"


ASSET_VERSIONS = versions("assets", ASSET_FIELDS)
SITE_VERSIONS = versions("sites", SITE_FIELDS)
ORGANIZATION_VERSIONS = versions("organizations", {"name": "VARCHAR"})
OUTAGE_VERSIONS = versions(
    "planned_outages",
    {
        "asset_id": "VARCHAR",
        "description": "VARCHAR",
        "start_time": "BIGINT",
        "end_time": "BIGINT",
    },
    exported="asset_id, description, epoch_us(start_time) AS start_time, epoch_us(end_time) AS end_time",
)


def with_moving_averages(
    readings_sql: str,
    value_expr: str,
    order_by: str,
    alpha: float = 0.05,
    beta: float = 0.1,
) -> str:
    """Add each reading's series position (n) and the EWMA mean and variance before (m0, v0) and after it (m, v)."""
    alpha_sql = f"{alpha}::DOUBLE"
    beta_sql = f"{beta}::DOUBLE"
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT record_id, event_id, asset_id, metric_name, event_ts, t, {value_expr} AS x,
                   dense_rank() OVER (ORDER BY asset_id, metric_name) AS series,
                   row_number() OVER (PARTITION BY asset_id, metric_name ORDER BY {order_by}, record_id) AS n
            FROM {readings_sql}
        ), walk AS (
            SELECT series, n, x AS m, 0::DOUBLE AS v, x AS m0, 0::DOUBLE AS v0 FROM numbered WHERE n = 1
            UNION ALL
            SELECT r.series, r.n, {alpha_sql} * r.x + (1 - {alpha_sql}) * w.m, (1 - {beta_sql}) * w.v + {beta_sql} * (r.x - w.m) ^ 2, w.m, w.v
            FROM walk w JOIN numbered r ON r.series = w.series AND r.n = w.n + 1
        )
        SELECT *, sqrt(v) > 0.01 AND abs(x - m) > 3 * sqrt(v) AS alerted FROM numbered JOIN walk USING (series, n))"""


def throttle(
    source_sql: str, keys: str, time_col: str, id_col: str, cooldown_ms: int = 300000
) -> str:
    """Add `page_id`, the ID of the latest unthrottled row with the same key, which may be the row itself."""
    return f"""(
        WITH RECURSIVE queued AS MATERIALIZED (
            SELECT *, dense_rank() OVER (ORDER BY {keys}) AS line,
                   row_number() OVER (PARTITION BY {keys} ORDER BY {time_col}, {id_col}) AS turn
            FROM {source_sql}
        ), pages AS (
            SELECT line, turn, {time_col} AS page_ts, {id_col} AS page_id FROM queued WHERE turn = 1
            UNION ALL
            SELECT q.line, q.turn, if({time_col} - page_ts >= {cooldown_ms}, {time_col}, page_ts),
                   if({time_col} - page_ts >= {cooldown_ms}, {id_col}, page_id)
            FROM pages p JOIN queued q ON q.line = p.line AND q.turn = p.turn + 1
        )
        SELECT *, page_id = {id_col} AS paged FROM queued JOIN pages USING (line, turn))"""


def heat_after_vibration(readings_sql: str) -> str:
    """Select temperature breaches that occur 1 to 29999 ms after a vibration breach on the same asset."""
    return f"""(
        WITH breaches AS (SELECT * FROM {with_calibration(readings_sql)} WHERE x > threshold_value)
        SELECT * FROM breaches h
        WHERE metric_name = 'temperature' AND EXISTS (
            SELECT 1 FROM breaches v
            WHERE v.metric_name = 'vibration' AND v.asset_id = h.asset_id AND h.t - v.t BETWEEN 1 AND 29999))"""
