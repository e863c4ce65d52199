"""Platform-wide constants. Operators use the tunable ones as parameter defaults."""

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Sentinel timestamps for unbounded ranges. They can be negated and offset without overflow.
MIN_TIMESTAMP_MS = -(2**62)
MAX_TIMESTAMP_MS = 2**62

# Event time: maximum device clock drift from arrival time, and the tolerance for out-of-order events.
MAX_CLOCK_DRIFT_MS = 300_000
WATERMARK_DELAY_MS = 5_000

# Defaults for assets that are missing from the registry or have null settings.
DEFAULT_SETTINGS = {
    "temp_threshold": 85.0,
    "vibration_threshold": 4.5,
    "calibration_constant": 1.0,
}
DEFAULT_TIMEZONE = "UTC"

# Alerts: rule names, severity, the time window of a vibration-then-heat sequence and the cooldown after a page.
EWMA_RULE = "EWMA_3SIGMA_BREACH"
SEQUENCE_RULE = "VIBRATION_THEN_HEAT"
DEFAULT_SEVERITY = "CRITICAL"
SEQUENCE_SPAN_MS = 30_000
COOLDOWN_MS = 300_000

# Hot store: measurement name, allowlist of indexed tags, points per write request and retention.
MEASUREMENT = "device_telemetry"
ALLOWED_TAGS = ("site_id", "asset_id", "metric_name", "device_class")
POINTS_PER_BATCH = 1_000
HOT_RETENTION_DAYS = 7

# Fallback location for points whose site is missing from the registry.
UNKNOWN_LOCATION = "UNKNOWN"

# A bulk loader batches its own write requests, so its input files hold far more points.
POINTS_PER_BULK_FILE = 1_000_000

# Gateways send their backlog in batches of this many entries.
BACKLOG_BATCH_SIZE = 100

# Lake: streaming commit interval and maximum file size written by compaction.
COMMIT_INTERVAL = "60 seconds"
MAX_FILE_BYTES = 536_870_912
