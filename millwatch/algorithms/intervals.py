"""Operations on per-key half-open intervals, stored in the `start` and `end` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms import skew
from millwatch.algorithms.joins import join_as_of
from millwatch.algorithms.ordering import Ordering


def merge_intervals(intervals: DataFrame, key: str, row_id: str) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into periods, each with an `interval_count`."""
    ordering = Ordering.of(intervals, [key], ["start", row_id])
    with_prev_max_end = ordering.preceding(intervals, maxima={"reach": "end"})
    new_period_start = "if(start <= reach, NULL, start)"
    return (
        ordering.preceding(with_prev_max_end, maxima={"opened": new_period_start})
        .groupBy(key, expr(f"coalesce({new_period_start}, opened) AS start"))
        .agg(expr("max(end) AS end"), expr("count(*) AS interval_count"))
    )


def with_covering_period(
    df: DataFrame, periods: DataFrame, key: str, time_expr: str, row_id: str
) -> DataFrame:
    """Add the `period_start` of the period containing `time_expr`, or null if none does. Periods must be disjoint per key."""
    bounds = periods.selectExpr(key, "start AS period_start", "end AS _period_end")
    joined = join_as_of(df, bounds, key, time_expr, "period_start", row_id)
    return joined.withColumn(
        "period_start", expr(f"if({time_expr} < _period_end, period_start, NULL)")
    ).drop("_period_end")


def find_ids_within_intervals(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    time_expr: str,
    row_id: str,
    condition: str,
    bin_widths: Sequence[int],
) -> DataFrame:
    """Return the `row_id` of each row whose `time_expr` falls in an interval of its key that satisfies `condition`.

    This is a binned range join for intervals that cannot be merged because the condition differs between them. Each
    interval is assigned to the one or two bins it overlaps, using the smallest bin width that is at least its length.
    Each row probes its own bin at every width, so it is compared only with nearby intervals. Skewed bins are sliced.
    """
    all_widths = [*bin_widths, 2**63 - 1]
    join_keys = [key, "_width", "_cell"]
    width_cases = " ".join(
        f"WHEN try_subtract(end, start) <= {width} THEN {width}L"
        for width in bin_widths
    )
    with_width = intervals.selectExpr(
        "*", f"CASE {width_cases} ELSE {all_widths[-1]}L END AS _width"
    )
    binned = with_width.selectExpr(
        "*", "explode(sequence(start DIV _width, end DIV _width)) AS _cell"
    )
    lookups = df.selectExpr(
        "*",
        f"explode(array({', '.join(f'{width}L' for width in all_widths)})) AS _width",
    )
    lookups = lookups.selectExpr("*", f"({time_expr}) DIV _width AS _cell")
    if splits := skew.find_split_points(lookups, join_keys, [row_id]):
        lookups = skew.with_slices(lookups, join_keys, [row_id], splits)
        binned = skew.replicate_across_slices(binned, join_keys, splits)
        join_keys.append(skew.SLICE)
    same_bin = " AND ".join(f"lookups.{name} = filed.{name}" for name in join_keys)
    join_condition = expr(
        f"{same_bin} AND {time_expr} >= start AND {time_expr} < end AND ({condition})"
    )
    return (
        lookups.alias("lookups")
        .join(binned.alias("filed"), join_condition, "left_semi")
        .select(row_id)
        .distinct()
    )
