"""Aggregation by high-cardinality, mostly unique keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from millwatch.algorithms import skew
from millwatch.sources.sizes import estimate_tasks_to_fit_memory

# Memory factor: the partial and final aggregations may each hold both the rows and the grouping keys.
AGGREGATION_GROWTH = 4


def aggregate_sparse(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(keys).agg(aggregates)` with a task size that is independent of the table size.

    Map-side aggregation would hold all rows of a scan task in memory for almost no reduction, so large tables are
    repartitioned first. Only hot keys, which would overload a task, are still partially aggregated before the shuffle.
    """
    num_tasks = (
        None if df.isStreaming else estimate_tasks_to_fit_memory(df, AGGREGATION_GROWTH)
    )
    # Exclude floating-point keys: Spark normalizes them before grouping, which would trigger a second shuffle.
    partition_keys = [
        name
        for name, dtype in df.dtypes
        if name in keys and dtype not in ("float", "double")
    ]
    if not num_tasks or not partition_keys:
        return df.groupBy(*keys).agg(*aggregates)
    is_hot = skew.is_hot_key(
        partition_keys, skew.find_split_points(df, partition_keys, tasks=num_tasks)
    )
    cold_key_result = (
        df.filter(~is_hot)
        .repartition(num_tasks, *partition_keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return cold_key_result.union(df.filter(is_hot).groupBy(*keys).agg(*aggregates))
