"""Feature drift of the maintenance models' inputs relative to their training baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from millwatch.algorithms.joins import join_dimension
from millwatch.algorithms.ordering import Ordering
from millwatch.functions.times import utc_date
from millwatch.operators.condition import filter_by_metrics
from millwatch.operators.readings import IS_FINITE
from millwatch.sources.scratch import materialize, reusable

FEATURE_KEYS = ("device_class", "metric_name")
DAILY_KEYS = (*FEATURE_KEYS, "ingest_date")

# Order-preserving encoding of a finite `value` as two integers: its signed binary exponent and its mantissa.
_EXPONENT = "least(greatest(floor(log2(abs(value))), -1074), 1023)"
VALUE_ORDER = {
    "exponent": f"bigint(signum(value) * ({_EXPONENT} + 1075))",
    "mantissa": f"bigint(value / pow(2, {_EXPONENT}) * {2**54})",
}


def compute_daily_drift(readings: DataFrame, baseline_until_ms: int) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the baseline per device class, metric and later ingest date.

    The two empirical CDFs differ most at or just below one of the day's values, so cumulative baseline counts are
    computed once over all days' values instead of replicating the baseline per day. `drift` is null without a baseline.
    """
    ingest_date = when(
        col("ingest_ts") >= baseline_until_ms, utc_date("ingest_ts")
    ).alias("ingest_date")
    valid_readings = filter_by_metrics(readings).filter(
        f"quality_flag = 1 AND device_class IS NOT NULL AND {IS_FINITE}"
    )
    sort_keys = {name: F.expr(expr) for name, expr in VALUE_ORDER.items()}
    value_counts = materialize(
        valid_readings.groupBy(*FEATURE_KEYS, ingest_date, "value")
        .count()
        .withColumns(sort_keys)
    )

    def summarize(df: DataFrame, keys: tuple[str, ...], prefix: str) -> DataFrame:
        mean = F.expr(f"sum(value * count) / sum(count) AS {prefix}_mean")
        return df.groupBy(*keys).agg(F.expr(f"sum(count) AS {prefix}_count"), mean)

    baseline_stats = summarize(
        value_counts.filter("ingest_date IS NULL"), FEATURE_KEYS, "baseline"
    )
    daily_stats = summarize(
        value_counts.filter("ingest_date IS NOT NULL"), DAILY_KEYS, "day"
    ).join(baseline_stats, list(FEATURE_KEYS), "left")
    cdf_diff_below = (
        "try_divide(baseline_below, baseline_count) - day_below / day_count"
    )
    cdf_diff_at = "try_divide(baseline_below + baseline_at, baseline_count) - (day_below + count) / day_count"
    return (
        join_dimension(
            _with_counts_below(value_counts), materialize(daily_stats), DAILY_KEYS
        )
        .groupBy(
            *DAILY_KEYS, "baseline_count", "day_count", "baseline_mean", "day_mean"
        )
        .agg(
            F.expr(f"max(greatest(abs({cdf_diff_below}), abs({cdf_diff_at}))) AS drift")
        )
        .fillna({"baseline_count": 0})
    )


def _with_counts_below(value_counts: DataFrame) -> DataFrame:
    """Return each day's distinct values with the number of lower readings on that day and in the baseline."""
    distinct_values = reusable(
        value_counts.groupBy(*FEATURE_KEYS, *VALUE_ORDER).agg(
            F.expr("sum(if(ingest_date IS NULL, count, 0)) AS baseline_at"),
            F.expr(
                "collect_list(struct(ingest_date, count)) FILTER (WHERE ingest_date IS NOT NULL) AS days"
            ),
        )
    )
    ranked = Ordering.of(distinct_values, FEATURE_KEYS, list(VALUE_ORDER)).preceding(
        distinct_values, sums={"baseline_below": "baseline_at"}
    )
    by_day = reusable(ranked.selectExpr("* EXCEPT (days)", "inline(days)"))
    cumulative_counts = Ordering.of(by_day, DAILY_KEYS, list(VALUE_ORDER)).preceding(
        by_day, sums={"day_below": "count"}
    )
    return cumulative_counts.fillna(0, ["baseline_below", "day_below"])
