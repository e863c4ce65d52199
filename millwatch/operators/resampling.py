"""Resampling of each asset's metrics onto a regular time grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence, when

from millwatch.algorithms.ordering import Ordering
from millwatch.algorithms.picking import last_per_key
from millwatch.constants import SECOND_MS
from millwatch.functions.times import period_number
from millwatch.operators.condition import RISK_METRICS, filter_by_metrics
from millwatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS, filter_trusted
from millwatch.sources.scratch import reusable
from millwatch.sources.sizes import estimate_tasks_to_fit_memory

GRID_METRICS = (*RISK_METRICS, "rpm")
MAX_BRIDGED_GAP_MS = 30_000

# Use smaller partitions when a single reading can explode into more grid points than this.
STEPS_PER_READING = 8


def resample(
    readings: DataFrame,
    step_ms: int = SECOND_MS,
    max_gap_ms: int = MAX_BRIDGED_GAP_MS,
    metrics: Sequence[str] = GRID_METRICS,
) -> DataFrame:
    """Resample trusted readings to one wide row per asset and `grid_ts` (device time) where any metric has a value.

    Each value is the last reading ingested for that exact timestamp or, if there is none, a linear interpolation
    between two readings at most `max_gap_ms` apart. Each reading generates the grid points since the previous
    reading, so no join against a full grid is needed and long gaps add no work.
    """
    trusted = filter_by_metrics(filter_trusted(readings), metrics).select(
        *SERIES_KEYS, "event_ts", *ARRIVAL_ORDER, "value"
    )
    points = reusable(
        last_per_key(
            trusted, ["event_ts", *SERIES_KEYS], ARRIVAL_ORDER, sparse=True
        ).drop(*ARRIVAL_ORDER)
    )
    num_tasks = estimate_tasks_to_fit_memory(
        points, growth=max_gap_ms // (step_ms * STEPS_PER_READING) + 1
    )
    ordering = Ordering.of(points, SERIES_KEYS, ["event_ts"], num_tasks)
    with_previous = ordering.preceding(
        points, maxima={"before": "struct(event_ts, value)"}
    )

    can_interpolate = expr(f"try_subtract(event_ts, before.event_ts) <= {max_gap_ms}")
    last = period_number("event_ts", step_ms)
    is_on_grid = col("event_ts") % step_ms == 0
    first = when(can_interpolate, period_number("before.event_ts", step_ms) + 1).when(
        is_on_grid, last
    )
    steps = with_previous.withColumn(
        "step", explode(when(first <= last, sequence(first, last)))
    )
    interpolated = "before.value + (value - before.value) * ((grid_ts - before.event_ts) / (event_ts - before.event_ts))"
    return (
        steps.withColumn("grid_ts", col("step") * step_ms)
        .withColumn("level", expr(f"if(grid_ts = event_ts, value, {interpolated})"))
        .groupBy("asset_id", "grid_ts")
        .agg(
            *[
                F.max(when(col("metric_name") == metric, col("level"))).alias(metric)
                for metric in metrics
            ],
            expr("int(count_if(grid_ts <> event_ts)) AS interpolated_count"),
        )
    )
