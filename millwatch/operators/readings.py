"""Validation, event-time clamping, deduplication and gap detection for sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms.grouping import aggregate_sparse
from millwatch.algorithms.ordering import Ordering
from millwatch.constants import MAX_CLOCK_DRIFT_MS
from millwatch.functions.times import clamp_device_time
from millwatch.schemas import READING_FIELDS
from millwatch.sources.scratch import reusable

SERIES_KEYS = ("asset_id", "metric_name")

# Sort keys for ordering readings by ingestion time, raw device time and clamped device time.
ARRIVAL_ORDER = ("ingest_ts", "record_id")
DEVICE_ORDER = ("event_ts", "record_id")
EVENT_ORDER = ("safe_ts", "record_id")

# Spark orders NaN above infinity, so this excludes both.
IS_FINITE = "abs(value) < double('infinity')"

# Validation rules for a usable reading, keyed by rejection reason.
REQUIREMENTS = {
    "no_asset": "asset_id IS NOT NULL",
    "no_metric": "metric_name IS NOT NULL",
    "no_time": "event_ts IS NOT NULL",
    "no_finite_value": f"value IS NOT NULL AND {IS_FINITE}",
}
IS_USABLE = " AND ".join(REQUIREMENTS.values())


def with_clamped_time(
    readings: DataFrame, max_drift_ms: int = MAX_CLOCK_DRIFT_MS
) -> DataFrame:
    """Add `safe_ts`, the device time clamped around the ingestion time to limit the effect of clock drift."""
    return readings.withColumn(
        "safe_ts", clamp_device_time("event_ts", "ingest_ts", max_drift_ms)
    )


def filter_usable(readings: DataFrame) -> DataFrame:
    """Keep readings that have an asset, a metric, an event time and a finite value, and add `safe_ts`."""
    return with_clamped_time(readings.filter(IS_USABLE))


def filter_trusted(readings: DataFrame) -> DataFrame:
    """Keep usable readings that the device flagged as good quality."""
    return filter_usable(readings.filter("quality_flag = 1"))


def first_failed_requirement(requirements: dict[str, str]) -> Column:
    """Return a column with the name of the first requirement a row fails, or null if it meets them all."""
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in requirements.items()
    )
    return expr(f"CASE {cases} END")


def get_rejected_rows(
    df: DataFrame, requirements: dict[str, str] = REQUIREMENTS
) -> DataFrame:
    """Return rows that fail a requirement, with the `reason`. By default, these are the unusable readings."""
    return df.withColumn("reason", first_failed_requirement(requirements)).filter(
        "reason IS NOT NULL"
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first delivery of each reading and add `delivery_count` and `last_ingest_ts`.

    Duplicates match on all seven payload fields. The event id alone is not unique because counters reset on reboot.
    """
    # Sort-based aggregation is fastest when the first key's eight-byte prefix distinguishes most rows.
    return aggregate_sparse(
        readings,
        ["event_ts", *[name for name in READING_FIELDS if name != "event_ts"]],
        expr("min(struct(ingest_ts, record_id)) AS first"),
        expr("count(*) AS delivery_count"),
        expr("max(ingest_ts) AS last_ingest_ts"),
    ).select(
        "first.record_id",
        *READING_FIELDS,
        "first.ingest_ts",
        "delivery_count",
        "last_ingest_ts",
    )


def find_missing_counter_ranges(readings: DataFrame) -> DataFrame:
    """Return the missing counter ranges per `series`, using event ids of the form `<series>_<counter>`.

    Counters are packed into 64-bit bitmaps before the shuffle, and only runs of consecutive counters are sorted.
    """
    counters = (
        readings.selectExpr("event_id", "substring_index(event_id, '_', -1) AS digits")
        .filter(r"digits <> event_id AND digits RLIKE r'\A[0-9]{1,18}\z'")
        .selectExpr(
            "left(event_id, length(event_id) - length(digits) - 1) AS series",
            "bigint(digits) AS counter",
        )
    )
    bitmaps = counters.groupBy("series", expr("counter - counter % 64 AS base")).agg(
        expr("bit_or(shiftleft(1L, int(counter % 64))) AS seen")
    )
    run_starts = (
        "filter(sequence(0, 63), bit -> bit_get(seen & ~shiftleft(seen, 1), bit) = 1)"
    )
    run_ends = "filter(sequence(0, 63), bit -> bit_get(seen & ~shiftrightunsigned(seen, 1), bit) = 1)"
    runs = reusable(
        bitmaps.selectExpr(
            "series",
            "base",
            f"inline(arrays_zip({run_starts}, {run_ends})) AS (first_bit, last_bit)",
        ).selectExpr(
            "series", "base + first_bit AS first_seen", "base + last_bit AS last_seen"
        )
    )
    return (
        Ordering.of(runs, ["series"], ["first_seen"])
        .preceding(runs, maxima={"seen_before": "last_seen"})
        .filter("first_seen - seen_before > 1")
        .selectExpr(
            "series",
            "seen_before + 1 AS first_missing",
            "first_seen - 1 AS last_missing",
            "first_seen - seen_before - 1 AS missing_count",
        )
    )
