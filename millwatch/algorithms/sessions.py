"""Gap-based sessionization: a key's session ends when the gap between consecutive rows exceeds a limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millwatch.functions.times import period_number


def aggregate_partial_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    aggregates: Sequence[str],
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows into partial sessions with `first_ts`, `last_ts`, the SQL `aggregates` and `session_start`.

    Rows in the same time bucket of width `max_gap` + 1 always share a session, so they are combined before the shuffle.
    Each key has at most one partial session per bucket and `split_by` value, regardless of its row count. Group the
    result by the keys and `session_start` to get complete sessions.
    """
    partial_sessions = df.groupBy(
        *keys, *split_by, period_number(time_col, max_gap + 1).alias("_period")
    ).agg(
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        *map(expr, aggregates),
    )
    window = Window.partitionBy(*keys).orderBy("first_ts", *split_by)
    prev_max_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = expr(f"if(first_ts - _reach <= {max_gap}, NULL, first_ts)")
    return (
        partial_sessions.withColumn("_reach", prev_max_ts)
        .withColumn(
            "session_start",
            F.max(new_session_start).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .drop("_period", "_reach")
    )
