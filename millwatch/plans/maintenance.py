"""Predictive maintenance queries: wear, failure risk, features and the models trained on them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.times import epoch_ms
from millwatch.jobs import predictions
from millwatch.models import failure_probability, outlook, remaining_life
from millwatch.models.operating_modes import learn_modes
from millwatch.operators import condition
from millwatch.operators.drift import compute_daily_drift
from millwatch.operators.failures import compute_rule_confusion_matrix
from millwatch.operators.readings import filter_usable
from millwatch.plans import sql
from millwatch.plans.reports import format_date_columns
from millwatch.schemas import ASSETS, FAILURE_REPORTS, READINGS
from millwatch.sources.logs import AppendLog
from millwatch.sources.scratch import create_scratch_folder
from millwatch.sources.tables import read_table, read_tables
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming import risk
from millwatch.streaming.replay import replay

_LATEST_VALUES = ", ".join(
    f"last(value ORDER BY t, record_id) FILTER (metric_name = '{metric}') AS {metric}"
    for metric in ("vibration", "temperature", "pressure")
)
_HAS_ALL_RISK_METRICS = (
    "vibration IS NOT NULL AND temperature IS NOT NULL AND pressure IS NOT NULL"
)
_AT_RISK = "(vibration > 4.0 OR temperature > 85.0)"
_PREDICTION_COLUMNS = f"""if({_AT_RISK}, 8.5, 240.0)::DOUBLE AS time_to_failure_hours,
               if({_AT_RISK}, 0.94, 0.02)::DOUBLE AS risk_probability,
               if({_AT_RISK}, 'SCHEDULE_MAINTENANCE', 'OPERATE_NORMAL') AS action"""
_HOUR_END = f"{sql.period_end('t', 3600000)} AS hour_end"


def failure_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each asset's time to failure, risk and action from its latest vibration, temperature and pressure."""
    output = create_scratch_folder(spark, "risk")
    predictions.assess_risk(spark, data_dir, output)
    return VersionedTable(spark, f"{output}/predictions").read()


FAILURE_RISK_SQL = f"SELECT asset_id, {_LATEST_VALUES}, {_PREDICTION_COLUMNS} FROM {sql.USABLE_READINGS} GROUP BY asset_id HAVING {_HAS_ALL_RISK_METRICS}"


def hourly_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the risk rule to every asset and hour and return the prediction log."""
    output = create_scratch_folder(spark, "predictions")
    predictions.predict_hours(spark, data_dir, output)
    return _read_prediction_log(spark, output)


HOURLY_PREDICTIONS_SQL = f"""
    SELECT asset_id, {_HOUR_END}, {_LATEST_VALUES}, {_PREDICTION_COLUMNS} FROM {sql.USABLE_READINGS} GROUP BY 1, 2 HAVING {_HAS_ALL_RISK_METRICS}"""


def risk_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's initial recommended action from the stream and every subsequent change."""
    return _read_prediction_log(
        spark, replay(risk.run, spark, data_dir, readings=READINGS)
    )


_RUNNING_LATEST_VALUES = ", ".join(
    f"(max({{'t': t, 'id': record_id, 'x': value}}) FILTER (metric_name = '{metric}') OVER arrivals).x AS {metric}"
    for metric in ("vibration", "temperature", "pressure")
)
_ARRIVAL_WINDOW = (
    "WINDOW arrivals AS (PARTITION BY asset_id ORDER BY ingest_ts, record_id)"
)
RISK_CHANGES_SQL = f"""
    SELECT record_id, asset_id, ingest_ts, vibration, temperature, {_PREDICTION_COLUMNS}
    FROM (SELECT *, {_RUNNING_LATEST_VALUES} FROM {sql.USABLE_READINGS} {_ARRIVAL_WINDOW}) WHERE {_HAS_ALL_RISK_METRICS}
    {_ARRIVAL_WINDOW} QUALIFY {_AT_RISK} IS DISTINCT FROM lag({_AT_RISK}) OVER arrivals"""


def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the risk rule against failure reports, counting how often assets failed within the predicted time."""
    readings, reports, assets = read_tables(
        spark, data_dir, READINGS, FAILURE_REPORTS, ASSETS
    )
    return compute_rule_confusion_matrix(
        condition.predict_hourly_risk(filter_usable(readings)), reports, assets
    )


RISK_BACKTEST_SQL = f"""
    WITH cases AS (
        SELECT asset_id, {_AT_RISK} AS flagged, EXISTS (
            SELECT 1 FROM failure_reports f
            WHERE f.asset_id = p.asset_id AND epoch_us(failed_at) - 1000 * hour_end BETWEEN 0 AND 30600000000) AS failed
        FROM ({HOURLY_PREDICTIONS_SQL}) p)
    SELECT coalesce(a.device_class, 'UNKNOWN') AS device_class,
           count(*) FILTER (flagged AND failed) AS true_positives,
           count(*) FILTER (flagged AND NOT failed) AS false_positives,
           count(*) FILTER (NOT flagged AND failed) AS false_negatives,
           count(*) FILTER (NOT flagged AND NOT failed) AS true_negatives,
           true_positives / nullif(true_positives + false_positives, 0) AS precision_share,
           true_positives / nullif(true_positives + false_negatives, 0) AS recall_share
    FROM cases LEFT JOIN assets a ON a.id = asset_id GROUP BY 1"""


def wear_levels_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vibration readings as normal, worn or severe and aggregate them per asset and day."""
    return format_date_columns(
        condition.score_daily_wear(read_table(spark, data_dir, READINGS))
    )


WEAR_LEVELS_SQL = f"""
    SELECT asset_id, {sql.utc_date("t")} AS event_date, count(*) AS reading_count,
           count(*) FILTER (score = 0.85) AS worn_count, count(*) FILTER (score = 0.98) AS severe_count,
           max(score)::DOUBLE AS max_score, avg(score) AS mean_score
    FROM (SELECT *, CASE WHEN value > 4.2 THEN 0.98 WHEN value > 3.0 THEN 0.85 ELSE 0.05 END AS score
          FROM {sql.USABLE_READINGS} WHERE metric_name = 'vibration')
    GROUP BY ALL"""


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for maintenance models, with one wide row per asset and hour."""
    features_path = create_scratch_folder(spark, "features")
    predictions.build_features(spark, data_dir, features_path)
    return VersionedTable(spark, features_path).read().drop("hour_date")


HOURLY_FEATURES_SQL = f"""
    WITH good AS (
        SELECT *, {_HOUR_END} FROM {sql.USABLE_READINGS}
        WHERE quality_flag = 1 AND metric_name IN ('vibration', 'temperature', 'pressure', 'rpm'))
    SELECT asset_id, hour_end, count(*) AS reading_count,
           avg(value) FILTER (metric_name = 'vibration') AS vibration_mean,
           max(value) FILTER (metric_name = 'vibration') AS vibration_max,
           sqrt(avg(value * value) FILTER (metric_name = 'vibration')) AS vibration_rms,
           avg(value) FILTER (metric_name = 'temperature') AS temperature_mean,
           max(value) FILTER (metric_name = 'temperature') AS temperature_max,
           avg(value) FILTER (metric_name = 'pressure') AS pressure_mean,
           avg(value) FILTER (metric_name = 'rpm') AS rpm_mean,
           (SELECT avg(value) FROM good p WHERE p.asset_id = g.asset_id AND p.metric_name = 'vibration'
              AND g.hour_end - p.hour_end BETWEEN 3600000 AND 86400000) AS vibration_mean_prior_day
    FROM good g GROUP BY asset_id, hour_end"""


def vibration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each asset's vibration trend and estimate when it will reach the asset's threshold."""
    return condition.fit_vibration_trends(
        *read_tables(spark, data_dir, READINGS, ASSETS)
    )


VIBRATION_TREND_SQL = f"""
    WITH points AS (
        SELECT asset_id, threshold_value, t // 3600000 AS h, avg(x) AS y FROM {sql.with_calibration()}
        WHERE quality_flag = 1 AND metric_name = 'vibration' GROUP BY ALL)
    SELECT asset_id, count(*) AS hour_count,
           if(abs(regr_slope(y, ago)) < 1e-9, 0, regr_slope(y, ago)) AS slope_per_hour,
           regr_intercept(y, ago) AS fitted_value,
           CASE WHEN fitted_value >= threshold_value THEN 0
                WHEN slope_per_hour > 0 THEN (threshold_value - fitted_value) / slope_per_hour END AS hours_to_limit
    FROM (SELECT *, h - max(h) OVER (PARTITION BY asset_id) AS ago FROM points)
    GROUP BY asset_id, threshold_value HAVING hour_count >= 3"""


def remaining_life_job(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Train a model on data up to `train_until` and predict the hours to failure for each later hour."""
    output = create_scratch_folder(spark, "life")
    remaining_life.prepare(spark, data_dir, output)
    remaining_life.train(spark, data_dir, output, epoch_ms(train_until))
    remaining_life.score(spark, data_dir, output)
    return _read_prediction_log(spark, output)


def failure_probability_model(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2025, 3, 29, tzinfo=UTC),
) -> DataFrame:
    """Train a model of the probability of failure within 48 hours and score each hour from two days after `train_until`."""
    output = create_scratch_folder(spark, "probability")
    failure_probability.train_and_score(spark, data_dir, output, epoch_ms(train_until))
    return VersionedTable(spark, f"{output}/predictions").read()


def model_serving_job(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Train and save a model on data up to `train_until`, then return its prediction for each later streaming request."""
    model_path = create_scratch_folder(spark, "outlook")
    outlook.train(spark, data_dir, model_path, epoch_ms(train_until))
    output = replay(risk.serve, spark, data_dir, readings=READINGS, model=model_path)
    outlook.evaluate(spark, data_dir, model_path, output)
    return _read_prediction_log(spark, output).drop("ingest_ts")


def model_input_drift(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Measure daily drift in vibration, temperature and pressure per device class, against data before `train_until`."""
    return format_date_columns(
        compute_daily_drift(
            read_table(spark, data_dir, READINGS), epoch_ms(train_until)
        )
    )


INPUT_DRIFT_SQL = f"""
    WITH samples AS (
        SELECT device_class, metric_name, list(value) AS levels, avg(value) AS mean,
               if(ingest_ts < epoch_ms(TIMESTAMP '2025-03-31'), NULL, {sql.utc_date("ingest_ts")}) AS ingest_date
        FROM telemetry_raw
        WHERE quality_flag = 1 AND device_class IS NOT NULL AND isfinite(value)
          AND metric_name IN ('vibration', 'temperature', 'pressure')
        GROUP BY ALL
    ), pairs AS (
        SELECT device_class, metric_name, d.ingest_date, coalesce(len(b.levels), 0) AS baseline_count,
               len(d.levels) AS day_count, b.mean AS baseline_mean, d.mean AS day_mean,
               unnest(list_concat(d.levels, b.levels)) AS v, unnest(d.levels) IS NOT NULL AS of_day
        FROM samples d LEFT JOIN (FROM samples WHERE ingest_date IS NULL) b USING (device_class, metric_name)
        WHERE d.ingest_date IS NOT NULL)
    SELECT * EXCLUDE (v, of_day, gap), max(abs(gap)) AS drift
    FROM (SELECT *, count(*) FILTER (NOT of_day) OVER up_to / nullif(baseline_count, 0)
                    - count(*) FILTER (of_day) OVER up_to / day_count AS gap
          FROM pairs WINDOW up_to AS (PARTITION BY device_class, metric_name, ingest_date ORDER BY v))
    GROUP BY ALL"""


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an operating mode to every asset and minute, so that readings can be compared under similar load."""
    return learn_modes(spark, data_dir, create_scratch_folder(spark, "modes"))


def _read_prediction_log(spark: SparkSession, output: str) -> DataFrame:
    return (
        AppendLog(spark, f"{output}/predictions").read().drop("record_key", "payload")
    )
