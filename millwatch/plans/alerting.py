"""Queries for alert paging, muting, persistence and analysis."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import alerts, outages
from millwatch.operators.failures import WARNING_HORIZON_HOURS, compute_rule_lead_times
from millwatch.operators.paging import ASSET_RULE_KEYS, AlertThrottler
from millwatch.plans import sql
from millwatch.schemas import (
    ALERTS_HISTORY,
    ALERT_MESSAGES,
    ASSETS,
    BROKER_MESSAGES,
    FAILURE_REPORTS,
    PLANNED_OUTAGES,
    READINGS,
    REGISTRY_CHANGES,
)
from millwatch.sources.logs import AppendLog
from millwatch.sources.tables import read_table
from millwatch.sources.versioned import VersionedTable
from millwatch.streaming import alert_history, paging
from millwatch.streaming.replay import replay

_HISTORY_THROTTLER = AlertThrottler("event_ms", "id")

_ALERTS_WITH_ASSET = f"(SELECT * FROM {sql.ALERTS} WHERE asset_id IS NOT NULL)"
_PAGED_HISTORY = sql.throttle(_ALERTS_WITH_ASSET, "asset_id, rule_id", "t", "id")
_LIVE_ALERTS = f"""(
    SELECT *, assetId AS asset_id, ruleId AS rule_id FROM {sql.ALERT_MESSAGES}
    WHERE assetId IS NOT NULL AND ruleId IS NOT NULL)"""


def alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle historical alerts, flagging those that page and linking each suppressed alert to its page."""
    history = _read_alert_history(spark, data_dir).filter("asset_id IS NOT NULL")
    return _HISTORY_THROTTLER.decide(history.select("id", *ASSET_RULE_KEYS, "event_ms"))


PAGED_HISTORY_SQL = (
    f"SELECT id, asset_id, rule_id, t AS event_ms, paged, page_id FROM {_PAGED_HISTORY}"
)


def suppressed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and suppressed alerts per asset and rule over the full history."""
    return _HISTORY_THROTTLER.tally(alert_dedup(spark, data_dir))


SUPPRESSED_COUNTS_SQL = f"""
    SELECT asset_id, rule_id, count(*) FILTER (paged) AS page_count, count(*) FILTER (NOT paged) AS suppressed_count,
           max(page_ts) AS last_page_ms
    FROM {_PAGED_HISTORY} GROUP BY ALL"""


def outage_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical alerts that were not raised during a planned outage of their asset."""
    planned_outages = read_table(spark, data_dir, PLANNED_OUTAGES)
    unmuted = outages.filter_unmuted_alerts(
        _read_alert_history(spark, data_dir),
        planned_outages,
        "unix_micros(event_timestamp)",
        "id",
    )
    return unmuted.select("id", *ASSET_RULE_KEYS, "severity", "event_ms")


UNMUTED_ALERTS_SQL = f"""
    SELECT id, asset_id, rule_id, severity, t AS event_ms FROM {sql.ALERTS} a
    WHERE NOT EXISTS (SELECT 1 FROM planned_outages o
                      WHERE o.asset_id = a.asset_id AND start_time <= event_timestamp AND event_timestamp < end_time)"""


def planned_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each asset's overlapping outages into downtime periods and count the muted alerts in each."""
    return outages.build_downtime_report(
        read_table(spark, data_dir, PLANNED_OUTAGES),
        _read_alert_history(spark, data_dir),
    )


PLANNED_DOWNTIME_SQL = f"""
    WITH spans AS (
        SELECT asset_id, epoch_us(start_time) // 1000 AS since, epoch_us(end_time) // 1000 AS till
        FROM planned_outages WHERE asset_id IS NOT NULL AND since < till
    ), openers AS (
        SELECT DISTINCT asset_id, since AS start_ms FROM spans s
        WHERE NOT EXISTS (
            SELECT 1 FROM spans e WHERE e.asset_id = s.asset_id AND e.since < s.since AND e.till >= s.since)
    ), periods AS (
        SELECT s.asset_id, start_ms, max(till) AS end_ms, count(*) AS outage_count
        FROM spans s ASOF JOIN openers o ON o.asset_id = s.asset_id AND o.start_ms <= s.since GROUP BY ALL)
    SELECT *, (SELECT count(*) FROM {sql.ALERTS} a WHERE a.asset_id = p.asset_id AND t >= start_ms AND t < end_ms)
              AS muted_alert_count
    FROM periods p"""


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each asset's alerts into storms using a five-minute gap, and report the first rule to fire in each."""
    return alerts.storms(_read_alert_history(spark, data_dir))


ALERT_STORMS_SQL = f"""
    WITH marked AS (
        SELECT *, coalesce(t - lag(t) OVER (PARTITION BY asset_id ORDER BY t, id) >= 300000, true) AS opens
        FROM {_ALERTS_WITH_ASSET})
    SELECT asset_id, min(t) AS start_ms, max(t) AS end_ms, count(*) AS alert_count,
           count(DISTINCT rule_id) AS rule_count, min(rule_id) FILTER (opens) AS first_rule_id
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY asset_id ORDER BY t, id) AS storm FROM marked)
    GROUP BY asset_id, storm"""


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each historical alert with statistics of its sensor's readings over the preceding five minutes."""
    history = _read_alert_history(spark, data_dir).select(
        "id", "asset_id", "metric_name", "event_ms"
    )
    return alerts.with_context(history, read_table(spark, data_dir, READINGS))


ALERT_CONTEXT_SQL = f"""
    SELECT id, a.asset_id, a.metric_name, a.t AS event_ms, count(value) AS reading_count, avg(value) AS mean_value,
           min(value) AS min_value, max(value) AS max_value, last(value ORDER BY event_ts, record_id) AS latest_value
    FROM {sql.ALERTS} a LEFT JOIN {sql.USABLE_READINGS} r
      ON r.asset_id = a.asset_id AND r.metric_name = a.metric_name AND event_ts BETWEEN a.t - 300000 AND a.t
    GROUP BY ALL"""


def noisiest_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten assets per site by alert count, for prioritizing maintenance."""
    return alerts.noisiest_per_site(
        _read_alert_history(spark, data_dir), read_table(spark, data_dir, ASSETS)
    )


_ALERTS_WITH_SITE = f"(SELECT h.*, site_id FROM {sql.ALERTS} h JOIN assets a ON a.id = asset_id WHERE site_id IS NOT NULL)"
NOISIEST_ASSETS_SQL = f"""
    WITH totals AS (
        SELECT site_id, asset_id, sum(n)::BIGINT AS alert_count, first(rule_id ORDER BY n DESC, rule_id) AS top_rule_id
        FROM (SELECT site_id, asset_id, rule_id, count(*) AS n FROM {_ALERTS_WITH_SITE} GROUP BY ALL) GROUP BY ALL)
    SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY alert_count DESC, asset_id))::INTEGER AS place,
           asset_id, alert_count, alert_count / sum(alert_count) OVER (PARTITION BY site_id) AS site_share, top_rule_id
    FROM totals QUALIFY place <= 10"""


def co_alerting_groups(
    spark: SparkSession, data_dir: str, min_minutes: int = alerts.MIN_SHARED_MINUTES
) -> DataFrame:
    """Find groups of assets at the same site that repeatedly alert together, suggesting a common root cause."""
    return alerts.co_alerting(
        _read_alert_history(spark, data_dir),
        read_table(spark, data_dir, ASSETS),
        min_minutes,
    )


CO_ALERTING_GROUPS_SQL = f"""
    WITH RECURSIVE alerting AS (SELECT DISTINCT site_id, asset_id, t // 60000 AS minute_no FROM {_ALERTS_WITH_SITE}),
    links AS (
        SELECT a.asset_id, b.asset_id AS partner FROM alerting a JOIN alerting b USING (site_id, minute_no)
        WHERE a.asset_id <> b.asset_id GROUP BY ALL HAVING count(*) >= 3
    ), reach AS (
        SELECT DISTINCT site_id, asset_id, asset_id AS reached FROM alerting
        UNION
        SELECT site_id, r.asset_id, partner FROM reach r JOIN links l ON l.asset_id = reached)
    SELECT asset_id, site_id, (SELECT count(*) FROM links l WHERE l.asset_id = r.asset_id) AS link_count,
           min(reached) AS group_id, count(*) AS group_size
    FROM reach r GROUP BY asset_id, site_id"""


def alert_rule_lead_times(
    spark: SparkSession, data_dir: str, horizon_hours: int = WARNING_HORIZON_HOURS
) -> DataFrame:
    """Evaluate each alert rule by the number of failures it predicted and its mean lead time."""
    return compute_rule_lead_times(
        _read_alert_history(spark, data_dir),
        read_table(spark, data_dir, FAILURE_REPORTS),
        horizon_hours,
    )


RULE_LEAD_TIMES_SQL = f"""
    WITH announced AS (
        SELECT a.id, a.rule_id, a.asset_id, a.t, failed_ms FROM {_ALERTS_WITH_ASSET} a
        LEFT JOIN (SELECT DISTINCT asset_id, epoch_us(failed_at) // 1000 AS failed_ms FROM failure_reports) f
          ON f.asset_id = a.asset_id AND failed_ms - t BETWEEN 1 AND 48 * 3600000
    ), notices AS (
        SELECT rule_id, (failed_ms - min(t)) / 3600000 AS hours_ahead FROM announced WHERE failed_ms IS NOT NULL
        GROUP BY rule_id, asset_id, failed_ms)
    SELECT rule_id, count(DISTINCT id) AS alert_count,
           count(DISTINCT id) FILTER (failed_ms IS NOT NULL) AS useful_alert_count,
           (SELECT count(*) FROM notices n WHERE n.rule_id = a.rule_id) AS announced_failure_count,
           (SELECT avg(hours_ahead) FROM notices n WHERE n.rule_id = a.rule_id) AS mean_lead_hours
    FROM announced a GROUP BY rule_id"""


def alert_paging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paging stream's decision for each alert in the log, with a running count of suppressed alerts."""
    decisions = AppendLog(
        spark, f"{replay(paging.run, spark, data_dir, alerts=ALERT_MESSAGES)}/decisions"
    ).read()
    return decisions.select(
        "message_id", *ASSET_RULE_KEYS, "triggered_value", "paged", "suppressed_count"
    )


_ALERTS_WITH_VALUE = (
    f"(SELECT * FROM {_LIVE_ALERTS} WHERE json_exists(doc, '$.triggeredValue'))"
)
PAGING_DECISIONS_SQL = f"""
    SELECT message_id, asset_id, rule_id, triggeredValue AS triggered_value, paged,
           count(*) FILTER (NOT paged) OVER (PARTITION BY line ORDER BY turn) AS suppressed_count
    FROM {sql.throttle(_ALERTS_WITH_VALUE, "asset_id, rule_id", "ingest_ts", "message_id")}"""


def outage_aware_paging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each streamed alert as muted, paged or suppressed as outages are created, rescheduled and cancelled."""
    streams = {"alerts": ALERT_MESSAGES, "changes": REGISTRY_CHANGES}
    output_dir = replay(
        paging.run_with_outages, spark, data_dir, **streams, registry=data_dir
    )
    return (
        AppendLog(spark, f"{output_dir}/decisions")
        .read()
        .select("message_id", *ASSET_RULE_KEYS, "outcome")
    )


PAGING_OUTCOMES_SQL = f"""
    WITH plans AS (
        SELECT *, lead(ts_ms) OVER (PARTITION BY row_key ORDER BY ts_ms) AS replaced_ms FROM {sql.OUTAGE_VERSIONS}
    ), judged AS (
        SELECT *, EXISTS (
            SELECT 1 FROM plans p
            WHERE p.asset_id = a.asset_id AND ts_ms <= ingest_ts AND coalesce(replaced_ms > ingest_ts, true)
              AND start_time <= 1000::HUGEINT * "timestamp" AND 1000::HUGEINT * "timestamp" < end_time) AS muted
        FROM {_LIVE_ALERTS} a WHERE "timestamp" IS NOT NULL)
    SELECT message_id, asset_id, rule_id, 'muted' AS outcome FROM judged WHERE muted
    UNION ALL
    SELECT message_id, asset_id, rule_id, if(paged, 'paged', 'suppressed')
    FROM {sql.throttle("(SELECT * FROM judged WHERE NOT muted)", "asset_id, rule_id", "ingest_ts", "message_id")}"""


def sensor_to_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay broker messages end to end and return the pages triggered by the heat-after-vibration rule."""
    output_dir = replay(
        paging.run_from_sensors,
        spark,
        data_dir,
        messages=BROKER_MESSAGES,
        registry=data_dir,
    )
    pages = AppendLog(spark, f"{output_dir}/pages").read()
    return pages.selectExpr(
        "record_id AS message_id", "asset_id", "alert_ts AS page_ts", "triggered_value"
    )


_UNMUTED_HEAT_ALERTS = f"""(
    SELECT * FROM {sql.heat_after_vibration(f"(SELECT * FROM {sql.BROKER_READINGS} WHERE {sql.SENSOR_TOPIC})")} h
    WHERE NOT EXISTS (
        SELECT 1 FROM planned_outages o
        WHERE o.asset_id = h.asset_id AND epoch_us(start_time) <= 1000 * t AND 1000 * t < epoch_us(end_time)))"""
SENSOR_PAGES_SQL = f"""
    SELECT message_id, asset_id, page_ts, x AS triggered_value
    FROM {sql.throttle(_UNMUTED_HEAT_ALERTS, "asset_id", "t", "message_id")} WHERE paged"""


def alerts_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert log into the alert history and return the merged table with each row's origin."""
    output_dir = replay(
        alert_history.run, spark, data_dir, alerts=ALERT_MESSAGES, registry=data_dir
    )
    history = VersionedTable(spark, f"{output_dir}/history").read()
    return history.selectExpr(
        "if(message_id IS NULL, 'history', 'message') AS origin",
        "coalesce(message_id, id) AS source_id",
        *ASSET_RULE_KEYS,
        "metric_name",
        "triggered_value",
        "threshold_value",
        "severity",
        "event_ms",
    )


MERGED_HISTORY_SQL = f"""
    SELECT 'history' AS origin, id AS source_id, asset_id, rule_id, metric_name, triggered_value, threshold_value,
           severity, t AS event_ms
    FROM {sql.ALERTS}
    UNION ALL
    SELECT 'message', message_id, asset_id, rule_id, metricName, triggeredValue, thresholdValue,
           coalesce(severity, 'CRITICAL'), "timestamp"
    FROM {_LIVE_ALERTS} m
    WHERE "timestamp" IS NOT NULL AND asset_id IN (SELECT id FROM assets) AND NOT EXISTS (
        SELECT 1 FROM {sql.ALERTS} h
        WHERE h.asset_id = m.asset_id AND h.rule_id = m.rule_id AND h.metric_name IS NOT DISTINCT FROM m.metricName
          AND h.t = m."timestamp")
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, rule_id, metricName, "timestamp" ORDER BY ingest_ts, message_id) = 1"""


def _read_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.with_event_ms(read_table(spark, data_dir, ALERTS_HISTORY))
