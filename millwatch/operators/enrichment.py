"""Enrich readings with asset settings and site attributes, and calibrate their values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms.joins import Materializer, join_as_of, join_dimension
from millwatch.functions.times import utc_date
from millwatch.operators.readings import IS_FINITE
from millwatch.operators.registry import (
    ASSET_STATE_COLUMNS,
    SETTING_COLUMNS,
    with_defaults,
)


def enrich(
    readings: DataFrame, assets: DataFrame, materializer: Materializer | None = None
) -> DataFrame:
    """Add `registered`, `site_id`, the three settings and `calibrated_value` from `assets` (one row per `id`).

    Unknown assets and null settings fall back to the defaults. No readings are dropped or duplicated.
    `materializer` is passed to `join_dimension`.
    """
    asset_dim = assets.selectExpr(
        "id AS asset_id", "true AS registered", *ASSET_STATE_COLUMNS
    )
    return _calibrate(
        join_dimension(readings, asset_dim, ["asset_id"], store=materializer)
    )


def enrich_aggregates(aggregates: DataFrame, assets: DataFrame) -> DataFrame:
    """Add `site_id` and the three settings to rows that are already aggregated by asset and so have no hot keys.

    Calibration is multiplicative, so sums and means can be calibrated afterwards without joining the raw readings.
    """
    return with_defaults(
        aggregates.join(
            assets.selectExpr("id AS asset_id", *ASSET_STATE_COLUMNS),
            "asset_id",
            "left",
        )
    )


def enrich_as_of(
    readings: DataFrame,
    asset_states: DataFrame,
    time_col: str = "safe_ts",
    materializer: Materializer | None = None,
) -> DataFrame:
    """Like `enrich`, but use an as-of join to get the asset state in effect at each reading's `time_col`.

    `change_lsn` identifies the change that produced the state, and is null if the state comes from the initial export.
    `materializer` is passed to `join_as_of`.
    """
    versions = asset_states.selectExpr(
        "row_key AS asset_id",
        "ts_ms",
        "lsn AS change_lsn",
        "present AS registered",
        *ASSET_STATE_COLUMNS,
    )
    return _calibrate(
        join_as_of(
            readings, versions, "asset_id", time_col, "ts_ms", "record_id", materializer
        ).drop("ts_ms")
    )


def with_site_as_of(
    enriched: DataFrame,
    site_states: DataFrame,
    time_col: str = "safe_ts",
    materializer: Materializer | None = None,
) -> DataFrame:
    """Add `site_name` and `site_location` as of each reading's `time_col`."""
    versions = site_states.selectExpr(
        "row_key AS site_key", "ts_ms", "name AS site_name", "location AS site_location"
    )
    keyed = enriched.withColumn("site_key", expr("string(site_id)"))
    return join_as_of(
        keyed, versions, "site_key", time_col, "ts_ms", "record_id", materializer
    ).drop("site_key", "ts_ms")


def to_lake_rows(enriched: DataFrame) -> DataFrame:
    """Project enriched readings to the lake schema, with `value` calibrated and `event_ts` clamped.

    The raw device values are preserved in `sent_value` and `sent_ts` so that either correction can be recomputed later.
    """
    return enriched.withColumn("event_date", utc_date("safe_ts")).selectExpr(
        "record_id",
        "event_id",
        "asset_id",
        "device_class",
        "metric_name",
        "calibrated_value AS value",
        "safe_ts AS event_ts",
        "quality_flag",
        "event_date",
        "site_name",
        "site_location",
        *SETTING_COLUMNS,
        "value AS sent_value",
        "event_ts AS sent_ts",
        "ingest_ts",
    )


def _calibrate(joined: DataFrame) -> DataFrame:
    return with_defaults(joined).withColumns(
        {
            "registered": expr("registered IS TRUE"),
            "calibrated_value": expr(
                f"if({IS_FINITE}, value * calibration_constant, NULL)"
            ),
        }
    )
