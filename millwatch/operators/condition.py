"""Condition monitoring: latest readings, hourly features, wear scores and vibration trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from millwatch.algorithms.ordering import Ordering
from millwatch.constants import DAY_MS, HOUR_MS
from millwatch.functions.scores import (
    SEVERE_SCORE,
    WORN_SCORE,
    is_at_risk,
    build_risk_columns,
    wear_score,
)
from millwatch.functions.times import period_end, period_number, utc_date
from millwatch.operators.enrichment import enrich_aggregates
from millwatch.operators.readings import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    IS_FINITE,
    SERIES_KEYS,
    filter_trusted,
    filter_usable,
)

# The risk rule requires all three metrics, although pressure does not affect the result.
RISK_METRICS = ("vibration", "temperature", "pressure")
HAS_ALL_RISK_METRICS = " AND ".join(f"{metric} IS NOT NULL" for metric in RISK_METRICS)

# Per-hour slopes with a smaller magnitude than this are treated as zero.
FLAT_SLOPE_TOLERANCE = 1e-9


def hour_end() -> Column:
    return period_end("safe_ts", HOUR_MS).alias("hour_end")


def filter_by_metrics(
    readings: DataFrame, metrics: Sequence[str] = RISK_METRICS
) -> DataFrame:
    return readings.filter(col("metric_name").isin(*metrics))


def get_latest_values(readings: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the raw value of each risk metric's latest usable reading per key, by event time, or null if missing.

    The sort key is packed into one decimal, which fits timestamps within 170 million years of 1970. Unlike a struct, it
    is fixed-width, so Spark uses hash aggregation instead of sorting the readings.
    """
    ranked = readings.withColumn(
        "_rank", F.expr(f"CAST(safe_ts AS decimal(19)) * {2**64} + record_id")
    )
    latest = [
        F.expr(f"max_by(value, if(metric_name = '{metric}', _rank, NULL)) AS {metric}")
        for metric in RISK_METRICS
    ]
    return ranked.groupBy(*keys).agg(*latest)


def predict_hourly_risk(readings: DataFrame) -> DataFrame:
    """Apply the risk rule to each asset and hour that has usable readings of all three metrics."""
    return (
        get_latest_values(filter_by_metrics(readings), "asset_id", hour_end())
        .filter(HAS_ALL_RISK_METRICS)
        .withColumns(build_risk_columns())
    )


def newest_readings(
    readings: DataFrame,
    earlier: DataFrame | None = None,
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return the latest reading per asset and risk metric, which is the only state `detect_action_changes` needs."""
    sortable = readings.selectExpr(
        "asset_id",
        *[
            f"{_sortable_reading_sql(metric, order)} AS {metric}"
            for metric in RISK_METRICS
        ],
    )
    combined = sortable if earlier is None else sortable.unionByName(earlier)
    return combined.groupBy("asset_id").agg(
        *[F.max(metric).alias(metric) for metric in RISK_METRICS]
    )


def detect_action_changes(
    readings: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return the arrivals that first set or change an asset's recommended action, with the prediction at that point.

    The action is based on each metric's latest reading by event time, so a late-arriving older reading has no effect.
    """
    arrivals = readings.select(
        "asset_id", "metric_name", "value", "safe_ts", *ARRIVAL_ORDER
    )
    with_previous = Ordering.of(arrivals, ["asset_id"], ARRIVAL_ORDER).preceding(
        arrivals,
        maxima={metric: _sortable_reading_sql(metric) for metric in RISK_METRICS},
        seed=earlier,
    )
    updated = with_previous.select(
        "record_id",
        "asset_id",
        "ingest_ts",
        *[
            F.expr(
                f"greatest({metric}, {_sortable_reading_sql(metric)}).value AS {metric}"
            )
            for metric in RISK_METRICS
        ],
        when(
            F.expr(HAS_ALL_RISK_METRICS),
            is_at_risk("vibration.value", "temperature.value"),
        ).alias("was_at_risk"),
    )
    changed = updated.filter(HAS_ALL_RISK_METRICS).filter(
        ~is_at_risk().eqNullSafe(col("was_at_risk"))
    )
    return changed.drop("pressure", "was_at_risk").withColumns(build_risk_columns())


def model_inputs(readings: DataFrame) -> DataFrame:
    """Select good-quality, finite risk metric readings for the online model. A device timestamp is not required."""
    valid_readings = filter_by_metrics(readings).filter(
        f"quality_flag = 1 AND asset_id IS NOT NULL AND {IS_FINITE}"
    )
    return valid_readings.select(*SERIES_KEYS, *ARRIVAL_ORDER, "value")


def build_model_requests(
    inputs: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Forward-fill each asset's risk metrics in arrival order and return the rows where all three are known.

    `earlier` is the state from previous arrivals, as returned by `newest_readings` using arrival order.
    """
    reading_exprs = {
        metric: _sortable_reading_sql(metric, ARRIVAL_ORDER) for metric in RISK_METRICS
    }
    with_previous = Ordering.of(inputs, ["asset_id"], ARRIVAL_ORDER).preceding(
        inputs, maxima=reading_exprs, seed=earlier
    )
    filled_values = [
        f"coalesce({expr}, {metric}).value AS {metric}"
        for metric, expr in reading_exprs.items()
    ]
    return with_previous.selectExpr(
        "record_id", "asset_id", "ingest_ts", *filled_values
    ).filter(HAS_ALL_RISK_METRICS)


def build_hourly_features(readings: DataFrame) -> DataFrame:
    """Aggregate trusted readings into one wide row per asset and hour, with the previous 24 hours' mean vibration."""

    def metric_agg(metric: str, aggregate: str) -> str:
        return f"{aggregate} FILTER (WHERE metric_name = '{metric}')"

    features = {
        "reading_count": "count(*)",
        "vibration_mean": metric_agg("vibration", "avg(value)"),
        "vibration_max": metric_agg("vibration", "max(value)"),
        "vibration_rms": f"sqrt({metric_agg('vibration', 'avg(value * value)')})",
        "temperature_mean": metric_agg("temperature", "avg(value)"),
        "temperature_max": metric_agg("temperature", "max(value)"),
        "pressure_mean": metric_agg("pressure", "avg(value)"),
        "rpm_mean": metric_agg("rpm", "avg(value)"),
        "vibration_sum": metric_agg("vibration", "sum(value)"),
        "vibration_count": metric_agg("vibration", "count(*)"),
    }
    hourly = (
        filter_by_metrics(readings, (*RISK_METRICS, "rpm"))
        .groupBy("asset_id", hour_end())
        .agg(*[F.expr(f"{feature} AS {name}") for name, feature in features.items()])
    )
    prior_day = (
        Window.partitionBy("asset_id")
        .orderBy("hour_end")
        .rangeBetween(-DAY_MS, -HOUR_MS)
    )
    prior_mean = try_divide(
        F.sum("vibration_sum").over(prior_day), F.sum("vibration_count").over(prior_day)
    )
    return hourly.withColumn("vibration_mean_prior_day", prior_mean).drop(
        "vibration_sum", "vibration_count"
    )


def score_daily_wear(readings: DataFrame) -> DataFrame:
    """Score vibration readings using all three wear levels and aggregate the scores per asset and day."""
    return (
        filter_by_metrics(filter_usable(readings), ["vibration"])
        .withColumn("score", wear_score(with_severe_level=True))
        .groupBy("asset_id", utc_date("safe_ts").alias("event_date"))
        .agg(
            F.expr("count(*) AS reading_count"),
            F.expr(f"count_if(score = {WORN_SCORE}D) AS worn_count"),
            F.expr(f"count_if(score = {SEVERE_SCORE}D) AS severe_count"),
            F.expr("max(score) AS max_score"),
            F.expr("avg(score) AS mean_score"),
        )
    )


def fit_vibration_trends(
    readings: DataFrame, assets: DataFrame, min_hours: int = 3
) -> DataFrame:
    """Fit a least-squares line to each asset's hourly mean vibration and estimate the hours to reach its threshold."""
    hourly = (
        filter_by_metrics(filter_trusted(readings), ["vibration"])
        .groupBy("asset_id", period_number("safe_ts", HOUR_MS).alias("hour"))
        .agg(F.expr("avg(value) AS level"))
    )
    calibrated = enrich_aggregates(hourly, assets).withColumn(
        "level", F.expr("level * calibration_constant")
    )
    trends = calibrated.groupBy("asset_id", "vibration_threshold").agg(
        F.expr("count(*) AS hour_count"),
        F.expr("regr_slope(level, hour) AS slope"),
        F.expr(
            "avg(level) + regr_slope(level, hour) * (max(hour) - avg(hour)) AS fitted_value"
        ),
    )
    remaining = f"""CASE WHEN fitted_value >= vibration_threshold THEN 0.0D
                         WHEN slope >= {FLAT_SLOPE_TOLERANCE} THEN (vibration_threshold - fitted_value) / slope END"""
    return trends.filter(f"hour_count >= {min_hours}").selectExpr(
        "asset_id",
        "hour_count",
        f"if(abs(slope) < {FLAT_SLOPE_TOLERANCE}, 0.0D, slope) AS slope_per_hour",
        "fitted_value",
        f"{remaining} AS hours_to_limit",
    )


def _sortable_reading_sql(metric: str, order: Sequence[str] = EVENT_ORDER) -> str:
    """Return SQL that packs a reading of `metric` into a struct sortable by `order`, or null for other metrics."""
    return f"if(metric_name = '{metric}', struct({', '.join(order)}, value), NULL)"
