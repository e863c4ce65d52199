"""Prefix sums and range joins, implemented with DataFrame functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from millwatch.sources.scratch import materialize
from millwatch.sources.sizes import MIN_TASK_BYTES, estimate_input_bytes

# Target on-disk bytes per task, used when the session's shuffle partition count would produce larger tasks.
TASK_BYTES = 128 * 1024 * 1024
MAX_TASKS = 1 << 20

RANGE_JOIN_BINS = 4096


def estimate_task_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, adjusted if partitions would be too small or too large."""
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    input_bytes = estimate_input_bytes(df)
    task_count = (
        configured
        if input_bytes is None
        else max(
            min(configured, input_bytes // MIN_TASK_BYTES + 1),
            input_bytes // TASK_BYTES,
        )
    )
    return min(task_count, MAX_TASKS)


def exclusive_prefix_sum(
    value: Column | str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> Column:
    """Sum `value` over all preceding rows of a group. Each group runs in a single task, so its size must be bounded."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    num_partitions: int,
    **values: Column,
) -> DataFrame:
    """Add the sums of `values` over all preceding rows of a DataFrame of any size.

    The rows are evenly range-partitioned, then materialized so that retried tasks see the same partitions. Only the
    per-partition totals are shuffled to a single task and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = partitioned.groupBy("_range").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offset_struct = struct(
        *[exclusive_prefix_sum(name, ["_range"]).alias(name) for name in values]
    )
    partition_offsets = totals.select("_range", offset_struct.alias("_base"))
    sums = {
        name: col("_base")[name] + exclusive_prefix_sum(value, order_by, ["_range"])
        for name, value in values.items()
    }
    joined = partitioned.repartitionById(num_partitions, "_range").join(
        broadcast(partition_offsets), "_range"
    )
    return joined.withColumns(sums).drop("_range", "_base")


def join_ranges(
    df: DataFrame, position_col: str, ranges: DataFrame, upper_bound: int
) -> DataFrame:
    """Join each row to the range with `range_start` <= `position_col` < `range_end`.

    The ranges must be disjoint, below `upper_bound`, and few enough to broadcast. Each is exploded into the equal-width
    bins it overlaps, which turns the range join into an equi-join and adds at most `RANGE_JOIN_BINS` rows.
    """
    bin_width = upper_bound // RANGE_JOIN_BINS + 1
    bins = expr(
        f"explode(sequence(range_start div {bin_width}, (range_end - 1) div {bin_width}))"
    )
    binned_ranges = ranges.filter("range_end > range_start").withColumn("_cell", bins)
    joined = df.withColumn("_cell", expr(f"{position_col} div {bin_width}")).join(
        broadcast(binned_ranges), "_cell"
    )
    return joined.filter(
        f"{position_col} >= range_start AND {position_col} < range_end"
    ).drop("_cell", "range_end")
