"""Explicit schemas for the input tables and JSON messages. Schemas are never inferred."""

from dataclasses import dataclass, field

from millwatch.constants import DEFAULT_SETTINGS, DEFAULT_SEVERITY, DEFAULT_TIMEZONE


@dataclass(frozen=True)
class Table:
    """Schema and constraints for an input table.

    `required` lists the non-nullable columns, `defaults` gives replacement values for nulls, and `parents` maps
    each foreign key to its referenced table. `arrival` is the epoch-millisecond column that orders the table as a
    stream. If `has_replays` is set, earlier rows may be redelivered out of order.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)
    parents: dict[str, str] = field(default_factory=dict)
    arrival: str | None = None
    has_replays: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


# The seven fields that a device sends.
READING_FIELDS = {
    "event_id": "string",
    "asset_id": "string",
    "device_class": "string",
    "metric_name": "string",
    "value": "double",
    "event_ts": "bigint",
    "quality_flag": "int",
}

# The eight alert fields and their JSON keys.
ALERT_FIELDS = {
    "event_id": "string",
    "asset_id": "string",
    "rule_id": "string",
    "metric_name": "string",
    "triggered_value": "double",
    "threshold_value": "double",
    "severity": "string",
    "alert_ts": "bigint",
}
ALERT_KEYS = {
    "event_id": "eventId",
    "asset_id": "assetId",
    "rule_id": "ruleId",
    "metric_name": "metricName",
    "triggered_value": "triggeredValue",
    "threshold_value": "thresholdValue",
    "severity": "severity",
    "alert_ts": "timestamp",
}

READINGS = Table(
    "telemetry_raw",
    {"record_id": "bigint", **READING_FIELDS, "ingest_ts": "bigint"},
    required=("record_id", "ingest_ts"),
    arrival="ingest_ts",
)
BROKER_MESSAGES = Table(
    "broker_messages",
    {
        "message_id": "bigint",
        "topic": "string",
        "payload": "string",
        "ingest_ts": "bigint",
    },
    required=("message_id", "topic", "ingest_ts"),
    arrival="ingest_ts",
)
ALERT_MESSAGES = Table(
    "alert_messages",
    {"message_id": "bigint", "payload": "string", "ingest_ts": "bigint"},
    required=("message_id", "ingest_ts"),
    arrival="ingest_ts",
)
REGISTRY_CHANGES = Table(
    "registry_changes",
    {
        "lsn": "bigint",
        "source_table": "string",
        "row_key": "string",
        "op": "string",
        "ts_ms": "bigint",
        "before_image": "string",
        "after_image": "string",
    },
    required=("lsn", "source_table", "row_key", "op", "ts_ms"),
    arrival="ts_ms",
    has_replays=True,
)
GATEWAY_QUEUE = Table(
    "gateway_queue",
    {
        "gateway_id": "string",
        "id": "bigint",
        "topic": "string",
        "payload": "string",
        "created_at": "bigint",
    },
    required=("gateway_id", "id", "created_at"),
)
GATEWAY_ACKS = Table(
    "gateway_acks",
    {"gateway_id": "string", "queue_id": "bigint", "acked_at": "bigint"},
    required=("gateway_id", "queue_id", "acked_at"),
)
FAILURE_REPORTS = Table(
    "failure_reports",
    {
        "report_id": "bigint",
        "asset_id": "string",
        "failed_at": "timestamp",
        "cause": "string",
    },
    required=("report_id",),
)

ORGANIZATIONS = Table(
    "organizations",
    {"id": "bigint", "name": "string", "created_at": "timestamp"},
    required=("id", "name"),
)
SITES = Table(
    "sites",
    {
        "id": "bigint",
        "org_id": "bigint",
        "name": "string",
        "location": "string",
        "timezone": "string",
        "created_at": "timestamp",
    },
    required=("id", "name"),
    defaults={"timezone": DEFAULT_TIMEZONE},
    parents={"org_id": "organizations"},
)
ASSETS = Table(
    "assets",
    {
        "id": "string",
        "site_id": "bigint",
        "name": "string",
        "device_class": "string",
        "temp_threshold": "double",
        "vibration_threshold": "double",
        "calibration_constant": "double",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    required=("id", "name", "device_class"),
    defaults=DEFAULT_SETTINGS,
    parents={"site_id": "sites"},
)
PLANNED_OUTAGES = Table(
    "planned_outages",
    {
        "id": "bigint",
        "asset_id": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "description": "string",
        "created_at": "timestamp",
    },
    required=("id", "start_time", "end_time"),
    parents={"asset_id": "assets"},
)
ALERTS_HISTORY = Table(
    "alerts_history",
    {
        "id": "bigint",
        "asset_id": "string",
        "rule_id": "string",
        "metric_name": "string",
        "triggered_value": "double",
        "threshold_value": "double",
        "severity": "string",
        "event_timestamp": "timestamp",
        "created_at": "timestamp",
    },
    required=("id", "rule_id", "event_timestamp"),
    defaults={"severity": DEFAULT_SEVERITY},
    parents={"asset_id": "assets"},
)

# Registry tables tracked by change data capture (CDC).
CAPTURED_TABLES = (ORGANIZATIONS, SITES, ASSETS, PLANNED_OUTAGES)

# Heartbeat events carry no row data. They only indicate that the changelog is complete up to their timestamp.
HEARTBEAT_TABLE = "heartbeat"
