"""Anomaly detection queries: threshold breaches, EWMA outliers and vibration-then-temperature sequences."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.algorithms.clipping import SigmaClipConfig, clip_outliers
from millwatch.algorithms.ewma import Ewma
from millwatch.jobs.telemetry import bootstrap_detector
from millwatch.operators import anomalies
from millwatch.operators.alerts import logged_alerts
from millwatch.operators.breaches import (
    MAX_EPISODE_GAP_MS,
    breach_rollup,
    breaches,
    breaches_of_any_metric,
    episodes,
    heat_sequences,
)
from millwatch.operators.enrichment import enrich
from millwatch.operators.readings import (
    DEVICE_ORDER,
    IS_FINITE,
    SERIES_KEYS,
    filter_usable,
)
from millwatch.plans import sql
from millwatch.schemas import ASSETS, READINGS, SITES
from millwatch.sources.logs import AppendLog
from millwatch.sources.scratch import create_scratch_folder
from millwatch.sources.tables import read_table, read_tables
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming import detectors
from millwatch.streaming.replay import replay

_FINITE_READINGS = (
    "(SELECT * FROM telemetry_raw WHERE asset_id IS NOT NULL AND isfinite(value))"
)


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibrated vibration and temperature readings that exceed their asset's threshold."""
    readings, assets = read_tables(spark, data_dir, READINGS, ASSETS)
    breaches_df = breaches(enrich(readings.filter("asset_id IS NOT NULL"), assets))
    triggered_expr = "calibrated_value AS triggered_value"
    return breaches_df.selectExpr(
        "record_id", *SERIES_KEYS, "event_ts", triggered_expr, "threshold_value"
    )


THRESHOLD_BREACHES_SQL = f"""
    SELECT record_id, asset_id, metric_name, event_ts, x AS triggered_value, threshold_value
    FROM {sql.with_calibration(_FINITE_READINGS)} WHERE x > threshold_value"""


def breach_episodes(
    spark: SparkSession, data_dir: str, max_gap_ms: int = MAX_EPISODE_GAP_MS
) -> DataFrame:
    """Group consecutive breaches into episodes with a duration and peak, to separate sustained faults from spikes."""
    return episodes(_read_calibrated_readings(spark, data_dir), max_gap_ms)


BREACH_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *, (lag(x > threshold_value) OVER series AND t - lag(t) OVER series <= 300000) IS NOT TRUE AS opens
        FROM {sql.with_calibration()} WINDOW series AS (PARTITION BY asset_id, metric_name ORDER BY t, record_id)
    ), numbered AS (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY asset_id, metric_name ORDER BY t, record_id) AS episode
        FROM marked WHERE x > threshold_value)
    SELECT min(record_id) FILTER (opens) AS first_record_id, asset_id, metric_name, min(t) AS start_ts,
           max(t) AS end_ts, count(*) AS reading_count, max(x) AS peak_value
    FROM numbered GROUP BY asset_id, metric_name, episode"""


def fleet_breach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up threshold breach rates at site, organization and fleet level."""
    readings, assets, sites = read_tables(spark, data_dir, READINGS, ASSETS, SITES)
    return breach_rollup(enrich(readings.filter("asset_id IS NOT NULL"), assets), sites)


BREACH_ROLLUP_SQL = f"""
    SELECT CASE grouping(org_id, s.id) WHEN 0 THEN 'site' WHEN 1 THEN 'organization' ELSE 'fleet' END AS scope,
           org_id, s.id AS site_id, count(*) AS reading_count, count(*) FILTER (x > threshold_value) AS breach_count,
           breach_count / reading_count AS breach_share, count(DISTINCT asset_id) AS asset_count,
           count(DISTINCT asset_id) FILTER (x > threshold_value) AS breaching_asset_count
    FROM {sql.with_calibration(_FINITE_READINGS)} r LEFT JOIN sites s ON s.id = r.site_id
    WHERE threshold_value IS NOT NULL GROUP BY ROLLUP (org_id, s.id) HAVING count(*) > 0"""


def vibration_heat_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vibration breaches followed within 30 seconds by a temperature breach on the same asset."""
    return heat_sequences(breaches(_read_calibrated_readings(spark, data_dir)))


def _first_heat_join_sql(
    time_col: str, calibrated_sql: str = sql.with_calibration()
) -> str:
    """Build the SQL clauses that left-join each vibration breach v to the next temperature breach h within 30 s."""
    breaches_sql = f"(SELECT * FROM {calibrated_sql} WHERE x > threshold_value)"
    return f"""
        FROM {breaches_sql} v LEFT JOIN {breaches_sql} h
          ON h.asset_id = v.asset_id AND h.metric_name = 'temperature' AND h.{time_col} - v.{time_col} BETWEEN 1 AND 29999
        WHERE v.metric_name = 'vibration'
        QUALIFY row_number() OVER (PARTITION BY v.record_id ORDER BY h.{time_col}, h.record_id) = 1"""


_SEQUENCE_COLUMNS = """v.record_id AS vibration_record_id, h.record_id AS temperature_record_id, v.asset_id,
               v.event_ts AS vibration_ts, h.event_ts - v.event_ts AS gap_ms, v.x AS vibration_value,
               h.x AS temperature_value"""

VIBRATION_HEAT_SQL = f"SELECT {_SEQUENCE_COLUMNS} {_first_heat_join_sql('event_ts')} AND h.record_id IS NOT NULL"


def any_metric_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sequences regardless of metric: a value above the vibration threshold, then one above the temperature threshold."""
    return heat_sequences(
        breaches_of_any_metric(_read_calibrated_readings(spark, data_dir))
    )


ANY_METRIC_SEQUENCES_SQL = f"""
    WITH heats AS (
        SELECT * FROM {sql.with_calibration()} WHERE x > temp_threshold
        QUALIFY row_number() OVER (PARTITION BY asset_id, event_ts ORDER BY record_id) = 1)
    SELECT {_SEQUENCE_COLUMNS}
    FROM {sql.with_calibration()} v ASOF JOIN heats h ON h.asset_id = v.asset_id AND h.event_ts > v.event_ts
    WHERE v.x > v.vibration_threshold AND h.event_ts - v.event_ts < 30000"""


def sequence_warnings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streaming vibration warning with its outcome: an alarm if a temperature breach follows, else expired."""
    output = replay(
        detectors.run_warnings, spark, data_dir, readings=READINGS, registry=data_dir
    )
    return AppendLog(spark, f"{output}/warnings").read()


SEQUENCE_WARNINGS_SQL = f"""
    SELECT v.record_id, v.asset_id, v.t AS warning_ts, if(h.t IS NULL, 'expired', 'alarm') AS outcome,
           h.record_id AS temperature_record_id, coalesce(h.t, v.t + 30000) AS resolved_ts
    {_first_heat_join_sql("t")}"""


def ewma_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the EWMA detector over the calibrated history in device timestamp order and return its alerts."""
    detector = Ewma(value="calibrated_value")
    readings = _read_calibrated_readings(spark, data_dir).select(
        *SERIES_KEYS, *DEVICE_ORDER, "event_id", "ingest_ts", "calibrated_value"
    )
    alerts = anomalies.alerts_of(
        anomalies.track(readings, DEVICE_ORDER, detector), "event_ts", detector
    )
    return alerts.drop("ingest_ts").withColumnRenamed("event_id", "alert_id")


_EWMA_ALERT_COLUMNS = """record_id, event_id || '_ewma_alert' AS alert_id, asset_id, 'EWMA_3SIGMA_BREACH' AS rule_id,
                 metric_name, x AS triggered_value, m + 3 * sqrt(v) AS threshold_value, 'CRITICAL' AS severity"""

EWMA_ALERTS_SQL = f"""
    SELECT {_EWMA_ALERT_COLUMNS}, event_ts AS alert_ts FROM {sql.with_moving_averages(sql.with_calibration(), "x", "event_ts")}
    WHERE alerted"""


def ewma_alerts_prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three-sigma deviations from the EWMA before each reading, so an outlier cannot skew its own baseline."""
    readings = filter_usable(read_table(spark, data_dir, READINGS)).select(
        *SERIES_KEYS, *DEVICE_ORDER, "value"
    )
    return (
        anomalies.track(readings, DEVICE_ORDER, Ewma(prior_baseline=True))
        .filter("alerted")
        .selectExpr(
            "record_id",
            *SERIES_KEYS,
            "event_ts",
            "value AS triggered_value",
            "baseline_mean",
            "baseline_sd",
            "if(value > baseline_mean, 'above', 'below') AS direction",
        )
    )


PRIOR_BASELINE_ALERTS_SQL = f"""
    SELECT record_id, asset_id, metric_name, event_ts, x AS triggered_value, m0 AS baseline_mean,
           sqrt(v0) AS baseline_sd, if(x > m0, 'above', 'below') AS direction
    FROM {sql.with_moving_averages(sql.USABLE_READINGS, "value", "event_ts")} WHERE sqrt(v0) > 0.01 AND abs(x - m0) > 3 * sqrt(v0)"""


def ewma_state_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' EWMA and variance after the full history. Variance within rounding error is reported as 0."""
    state_path = create_scratch_folder(spark, "detector")
    bootstrap_detector(spark, data_dir, state_path)
    variance_expr = "if(variance < 1e-12, 0.0D, variance) AS variance"
    return (
        VersionedTable(spark, state_path)
        .read()
        .selectExpr("* EXCEPT (variance)", variance_expr)
    )


EWMA_STATE_SQL = f"""
    SELECT asset_id, metric_name, n AS reading_count, record_id AS last_record_id, m AS ewma,
           if(v < 1e-12, 0, v) AS variance
    FROM {sql.with_moving_averages(sql.USABLE_READINGS, "value", "ingest_ts")} QUALIFY n = max(n) OVER (PARTITION BY series)"""


def ewma_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of nine smoothing factor pairs would have raised over the full history."""
    return anomalies.parameter_sweep(
        filter_usable(read_table(spark, data_dir, READINGS))
    )


EWMA_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT {alpha} AS alpha_percent, {beta} AS beta_percent, metric_name, count(*) AS reading_count,
               count(*) FILTER (alerted) AS alert_count,
               count(DISTINCT asset_id) FILTER (alerted) AS alerting_asset_count
        FROM {sql.with_moving_averages(sql.USABLE_READINGS, "value", "event_ts", alpha / 100, beta / 100)} GROUP BY metric_name"""
    for alpha in (2, 5, 10)
    for beta in (2, 5, 10)
)


def ewma_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from the streaming EWMA detector, which evaluates raw values in arrival order."""
    output = replay(detectors.run_moving_average, spark, data_dir, readings=READINGS)
    return logged_alerts(AppendLog(spark, f"{output}/alerts").read()).withColumnRenamed(
        "event_id", "alert_id"
    )


EWMA_ALERTS_BY_ARRIVAL_SQL = f"""
    SELECT {_EWMA_ALERT_COLUMNS}, event_ts AS alert_ts FROM {sql.with_moving_averages(sql.USABLE_READINGS, "value", "ingest_ts")}
    WHERE alerted"""


def anomaly_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the EWMA and sequence detectors on the calibrated stream in event-time order and return the alert log."""
    output = replay(
        detectors.run, spark, data_dir, readings=READINGS, registry=data_dir
    )
    alerts = logged_alerts(AppendLog(spark, f"{output}/alerts").read())
    return alerts.select(
        "record_id",
        "rule_id",
        *SERIES_KEYS,
        "triggered_value",
        "threshold_value",
        "severity",
        "alert_ts",
    )


ANOMALY_ALERTS_SQL = f"""
    SELECT record_id, 'EWMA_3SIGMA_BREACH' AS rule_id, asset_id, metric_name, x AS triggered_value,
           m + 3 * sqrt(v) AS threshold_value, 'CRITICAL' AS severity, t AS alert_ts
    FROM {sql.with_moving_averages(sql.with_calibration(), "x", "t")} WHERE alerted
    UNION ALL
    SELECT record_id, 'VIBRATION_THEN_HEAT', asset_id, metric_name, x, threshold_value, 'CRITICAL', t
    FROM {sql.heat_after_vibration(sql.USABLE_READINGS)}"""


def stuck_sensors(
    spark: SparkSession, data_dir: str, min_readings: int = anomalies.MIN_STUCK_READINGS
) -> DataFrame:
    """Find periods in which a sensor reported a constant value, when neither detector can identify a fault."""
    return anomalies.flat_stretches(
        filter_usable(read_table(spark, data_dir, READINGS)), min_readings
    )


STUCK_SENSORS_SQL = f"""
    WITH instants AS (SELECT asset_id, metric_name, event_ts, max(value) AS value FROM {sql.USABLE_READINGS} GROUP BY ALL),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY asset_id, metric_name ORDER BY event_ts)
                  - row_number() OVER (PARTITION BY asset_id, metric_name, value ORDER BY event_ts) AS stretch
        FROM instants)
    SELECT asset_id, metric_name, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS reading_count,
           value AS stuck_value
    FROM numbered GROUP BY asset_id, metric_name, value, stretch HAVING count(*) >= 5"""


def clipped_baselines(
    spark: SparkSession, data_dir: str, rule: SigmaClipConfig = SigmaClipConfig()
) -> DataFrame:
    """Compute each sensor's baseline and a suggested threshold by iterative sigma clipping (three sigma by default)."""
    readings = (
        read_table(spark, data_dir, READINGS)
        .dropna(subset=list(SERIES_KEYS))
        .filter(IS_FINITE)
    )
    return clip_outliers(readings, SERIES_KEYS, rule).selectExpr(
        *SERIES_KEYS,
        "total_count AS reading_count",
        "kept_count",
        "passes AS rounds",
        "mean AS baseline_mean",
        "sd AS baseline_sd",
        f"mean + {rule.sigmas}D * sd AS suggested_limit",
    )


_MOMENTS = (
    "avg(value) OVER series AS m, greatest(stddev_pop(value) OVER series, 0.01) AS s"
)
_CLIPPING_PASSES = ", ".join(
    f"""kept_{iteration} AS (
        SELECT asset_id, metric_name, value, total, {_MOMENTS}, count(*) OVER series AS n,
               passes + (count(*) OVER series < k.n)::INTEGER AS passes
        FROM kept_{iteration - 1} k WHERE abs(value - k.m) <= 3 * k.s + 0.000001
        WINDOW series AS (PARTITION BY asset_id, metric_name))"""
    for iteration in range(1, 11)
)
CLIPPED_BASELINES_SQL = f"""
    WITH kept_0 AS (
        SELECT asset_id, metric_name, value, count(*) OVER series AS total, {_MOMENTS}, total AS n, 0 AS passes
        FROM {_FINITE_READINGS} WHERE metric_name IS NOT NULL WINDOW series AS (PARTITION BY asset_id, metric_name)
    ), {_CLIPPING_PASSES}
    SELECT asset_id, metric_name, total AS reading_count, n AS kept_count, passes AS rounds, max(m) AS baseline_mean,
           max(s) AS baseline_sd, max(m + 3 * s) AS suggested_limit
    FROM kept_10 GROUP BY ALL"""


def _read_calibrated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, assets = read_tables(spark, data_dir, READINGS, ASSETS)
    return enrich(filter_usable(readings), assets)
