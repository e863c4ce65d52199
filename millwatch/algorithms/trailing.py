"""Trailing-window statistics at many points in time, computed without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, when

from millwatch.algorithms.joins import join_dimension
from millwatch.functions.times import period_number

# Merge function for each partial aggregate column.
_MERGES = {"count": F.sum, "total": F.sum, "low": F.min, "high": F.max, "latest": F.max}

# Tie-break order within one millisecond, which makes both window bounds inclusive.
_SPAN_START, _SAMPLE, _SPAN_END = range(3)


def compute_trailing_stats(
    points_df: DataFrame, samples_df: DataFrame, keys: Sequence[str], window_ms: int
) -> DataFrame:
    """Compute `count`, `total`, `low`, `high` and `latest` over the trailing `window_ms` per distinct (keys, `ts`).

    `samples_df` has the key columns, `ts`, `id` and `value`. With tumbling periods of the same length, each window is
    a suffix of one period plus a prefix of the next, so two running aggregates per period cover all points. Samples
    are pre-aggregated per millisecond, which bounds a period's row count by its length.
    """
    period = period_number("ts", window_ms)
    bounds_sql = (
        f"stack(2, ts - {window_ms}, {_SPAN_START}, ts, {_SPAN_END}) AS (ts, role)"
    )
    bounds_df = (
        points_df.select(*keys, "ts")
        .dropna()
        .distinct()
        .selectExpr(*keys, "ts AS point", bounds_sql)
    )
    bounds_df = bounds_df.withColumn("period", period)
    group_cols = [*keys, "period"]
    matched_df = join_dimension(
        samples_df.withColumn("period", period),
        bounds_df.select(*group_cols).distinct(),
        group_cols,
        "left_semi",
    )
    preaggregated_df = matched_df.groupBy(*group_cols, "ts").agg(
        lit(_SAMPLE).alias("role"),
        expr("count(*) AS count"),
        expr("sum(value) AS total"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("max(struct(ts, id, value)) AS latest"),
    )
    running_window = Window.partitionBy(*group_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = running_window.orderBy("ts", "role")
    desc_window = running_window.orderBy(desc("ts"), desc("role"))
    is_end = expr(f"role = {_SPAN_END}")
    partial_stats_df = preaggregated_df.unionByName(
        bounds_df, allowMissingColumns=True
    ).withColumns(
        {
            name: when(is_end, merge(name).over(asc_window)).otherwise(
                merge(name).over(desc_window)
            )
            for name, merge in _MERGES.items()
        }
    )
    return (
        partial_stats_df.filter("point IS NOT NULL")
        .groupBy(*keys, expr("point AS ts"))
        .agg(*[merge(name).alias(name) for name, merge in _MERGES.items()])
        .withColumn("latest", expr("latest.value"))
    )
