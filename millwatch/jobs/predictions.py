"""Batch jobs that apply the failure-risk rule and maintain the hourly feature table.

`source` is a data directory or a lake. Hour ranges are specified by hour-end timestamps, with both bounds inclusive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millwatch.concurrency import SideBySide
from millwatch.constants import DAY_MS, HOUR_MS
from millwatch.functions.records import keyed_record
from millwatch.functions.scores import build_risk_columns
from millwatch.functions.times import utc_date
from millwatch.operators import condition
from millwatch.operators.points import with_line
from millwatch.operators.readings import filter_trusted, filter_usable
from millwatch.sources.logs import AppendLog, LineProtocolLog
from millwatch.sources.readings import get_completeness_watermark, read_readings
from millwatch.sources.scratch import materialize
from millwatch.sources.versioned import VersionedTable

PREDICTION_MEASUREMENT = "failure_prediction"

ASSET_HOUR_KEYS = ["asset_id", "hour_end"]


def assess_risk(spark: SparkSession, source: str, output: str) -> None:
    """Predict time to failure, risk and a recommended action for each asset from its latest readings.

    Results are upserted into the `predictions` table by asset. Assets missing a metric are written to `rejects`.
    """
    features = materialize(
        condition.get_latest_values(
            filter_usable(read_readings(spark, source)), "asset_id"
        )
    )
    predictions = features.filter(condition.HAS_ALL_RISK_METRICS).withColumns(
        build_risk_columns()
    )
    with SideBySide(spark) as writes:
        writes.start(
            VersionedTable(spark, f"{output}/rejects").replace,
            features.filter(f"NOT ({condition.HAS_ALL_RISK_METRICS})"),
        )
        writes.start(
            VersionedTable(spark, f"{output}/predictions").merge,
            predictions,
            _make_replace_by_key("asset_id"),
        )


def predict_hours(
    spark: SparkSession,
    source: str,
    output: str,
    first_hour_end: int | None = None,
    last_hour_end: int | None = None,
    lake_is_complete: bool = False,
) -> None:
    """Idempotently publish a risk prediction per asset and hour to the `predictions` and `lines` logs.

    Published predictions are immutable, so for a lake source an hour is published only once the latest ingest time is
    five minutes past its end, when timestamp clamping rules out late data. Set `lake_is_complete` to skip this wait
    if no more readings will arrive.
    """
    if (
        not lake_is_complete
        and (watermark := get_completeness_watermark(spark, source)) is not None
    ):
        last_hour_end = (
            watermark if last_hour_end is None else min(last_hour_end, watermark)
        )
    predictions = condition.predict_hourly_risk(
        filter_usable(_read_hours(spark, source, first_hour_end, last_hour_end))
    )
    log = AppendLog(spark, f"{output}/predictions")
    line_log = LineProtocolLog(spark, f"{output}/lines")
    publish_new_predictions(predictions, log)
    attributes = [name for name in predictions.columns if name != "hour_end"]
    for batch_id in sorted(set(log.batches()).difference(line_log.batches())):
        line_log.append(
            with_line(
                log.read(batch_id), PREDICTION_MEASUREMENT, attributes, "hour_end"
            ),
            batch_id,
        )


def build_features(
    spark: SparkSession,
    source: str,
    features: str,
    first_hour_end: int | None = None,
    last_hour_end: int | None = None,
) -> None:
    """Compute hourly features with a one-day lookback and overwrite the matching hours in the feature table."""
    lookback_start = None if first_hour_end is None else first_hour_end - DAY_MS
    hourly_df = condition.build_hourly_features(
        filter_trusted(_read_hours(spark, source, lookback_start, last_hour_end))
    )
    replace_hours(
        (
            hourly_df
            if first_hour_end is None
            else hourly_df.filter(f"hour_end >= {first_hour_end}")
        ),
        features,
    )


def replace_hours(hourly_df: DataFrame, table_path: str) -> None:
    """Write rows to a date-partitioned table, replacing all existing rows with the same `hour_end`."""
    with_date = materialize(hourly_df.withColumn("hour_date", utc_date("hour_end - 1")))
    VersionedTable(hourly_df.sparkSession, table_path, "hour_date").merge(
        with_date, _make_replace_by_key("hour_end")
    )


def publish_new_predictions(predictions: DataFrame, log: AppendLog) -> None:
    """Append predictions whose asset and hour are not yet in the log, as both columns and keyed JSON records."""
    if log.batches():
        predictions = materialize(predictions)
        first_hour_end, last_hour_end = predictions.agg(
            F.min("hour_end"), F.max("hour_end")
        ).first()
        published = log.read().filter(
            col("hour_end").between(first_hour_end, last_hour_end)
        )
        predictions = predictions.join(published, ASSET_HOUR_KEYS, "left_anti")
        if predictions.isEmpty():
            return
    log.append(
        predictions.select("*", *keyed_record(predictions.columns)), log.next_batch()
    )


def _read_hours(
    spark: SparkSession,
    source: str,
    first_hour_end: int | None,
    last_hour_end: int | None,
) -> DataFrame:
    """Read whole hours of readings, aligning both bounds to hour boundaries."""
    start_ms = (
        None if first_hour_end is None else (first_hour_end - 1) // HOUR_MS * HOUR_MS
    )
    stop_ms = None if last_hour_end is None else last_hour_end // HOUR_MS * HOUR_MS
    return read_readings(spark, source, start_ms, stop_ms)


def _make_replace_by_key(key: str):
    return lambda existing, updates: existing.join(
        updates.select(key).distinct(), key, "left_anti"
    ).unionByName(updates)
