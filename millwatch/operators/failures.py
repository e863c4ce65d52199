"""Evaluate predictions and alert rules using failure reports as ground truth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms.joins import join_as_of
from millwatch.algorithms.ordering import Ordering
from millwatch.constants import HOUR_MS
from millwatch.functions.scores import RISKY_HOURS, is_at_risk
from millwatch.sources.scratch import reusable

WARNING_HORIZON_HOURS = 48


def with_hours_to_failure(
    df: DataFrame,
    reports: DataFrame,
    time_col: str = "hour_end",
    id_col: str = "hour_end",
) -> DataFrame:
    """Add `hours_to_failure`: the time to the asset's first failure at or after `time_col`, or null if there is none."""
    failures = (
        reports.selectExpr("asset_id", "unix_micros(failed_at) AS failed_us")
        .dropna()
        .distinct()
    )
    joined = join_as_of(
        reusable(df), failures, "asset_id", f"-1000 * {time_col}", "-failed_us", id_col
    )
    return joined.selectExpr(
        *df.columns,
        f"(failed_us - 1000 * {time_col}) / {1000 * HOUR_MS} AS hours_to_failure",
    )


def compute_rule_confusion_matrix(
    predictions: DataFrame, reports: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute the hourly risk rule's confusion matrix per device class, against failures within `RISKY_HOURS`."""
    labelled = with_hours_to_failure(predictions, reports).select(
        "asset_id",
        is_at_risk().alias("flagged"),
        expr(f"(hours_to_failure <= {RISKY_HOURS}) IS TRUE AS failed"),
    )
    return (
        labelled.join(
            assets.selectExpr("id AS asset_id", "device_class"), "asset_id", "left"
        )
        .groupBy(expr("coalesce(device_class, 'UNKNOWN') AS device_class"))
        .agg(
            expr("count_if(flagged AND failed) AS true_positives"),
            expr("count_if(flagged AND NOT failed) AS false_positives"),
            expr("count_if(NOT flagged AND failed) AS false_negatives"),
            expr("count_if(NOT flagged AND NOT failed) AS true_negatives"),
            expr("avg(int(failed)) FILTER (WHERE flagged) AS precision_share"),
            expr("avg(int(flagged)) FILTER (WHERE failed) AS recall_share"),
        )
    )


def compute_rule_lead_times(
    alerts: DataFrame, reports: DataFrame, horizon_hours: int = WARNING_HORIZON_HOURS
) -> DataFrame:
    """Summarize each rule's alerts followed by a failure within the horizon, failures detected and mean lead time.

    To avoid a pairwise join of alerts and failures, this computes a running count and timestamp sum of each asset's
    failures, so two as-of joins give the failures within an alert's horizon. Each failure is attributed to the rule's
    earliest matching alert: an alert is only credited with failures beyond the horizon of the previous one.
    """
    failures = (
        reports.selectExpr("asset_id", "unix_millis(failed_at) AS failed_ms")
        .dropna()
        .distinct()
    )
    decimal_ms = "cast(failed_ms AS decimal(28, 0))"
    running_totals = reusable(
        Ordering.of(failures, ["asset_id"], ["failed_ms"])
        .preceding(failures, sums={"count": "1L", "total": decimal_ms})
        .withColumns(
            {
                "count": expr("coalesce(count, 0) + 1"),
                "total": expr(f"coalesce(total, 0) + {decimal_ms}"),
            }
        )
    )

    def with_totals_as_of(df: DataFrame, time_expr: str, output_col: str) -> DataFrame:
        joined = join_as_of(
            df, running_totals, "asset_id", time_expr, "failed_ms", "id"
        )
        totals_expr = "struct(coalesce(count, 0) AS count, coalesce(total, 0) AS total)"
        return joined.selectExpr(*df.columns, f"{totals_expr} AS {output_col}")

    asset_alerts = alerts.filter("asset_id IS NOT NULL").select(
        "id", "asset_id", "rule_id", "event_ms"
    )
    enriched = reusable(with_totals_as_of(asset_alerts, "event_ms", "past"))
    enriched = reusable(
        with_totals_as_of(enriched, f"event_ms + {horizon_hours * HOUR_MS}", "reached")
    )
    attributed = (
        Ordering.of(asset_alerts, ["asset_id", "rule_id"], ["event_ms", "id"])
        .preceding(enriched, maxima={"covered": "reached"})
        .selectExpr(
            "rule_id",
            "event_ms",
            "reached.count > past.count AS useful",
            "reached.count - greatest(past, covered).count AS announced",
            "reached.total - greatest(past, covered).total AS announced_ms",
        )
    )
    total_lead_ms = (
        "double(sum(announced_ms - announced * cast(event_ms AS decimal(19, 0))))"
    )
    return attributed.groupBy("rule_id").agg(
        expr("count(*) AS alert_count"),
        expr("count_if(useful) AS useful_alert_count"),
        expr("sum(announced) AS announced_failure_count"),
        expr(
            f"try_divide({total_lead_ms}, sum(announced)) / {HOUR_MS} AS mean_lead_hours"
        ),
    )
