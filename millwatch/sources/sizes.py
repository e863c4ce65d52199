"""Estimate a DataFrame's input size from file sizes, without triggering a Spark job."""

from pyspark.sql import DataFrame

from millwatch.session import SMALL_INPUT_BYTES, TASK_INPUT_BYTES

# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 128 * 1024

# For non-file sources, such as Kafka or JDBC, Spark reports a size far above this threshold.
_UNKNOWN_SIZE_BYTES = 2**56


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the size of the DataFrame's largest source table, or None if any source's size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    max_bytes = max(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return max_bytes if max_bytes < _UNKNOWN_SIZE_BYTES else None


def is_small(df: DataFrame) -> bool:
    input_bytes = estimate_input_bytes(df)
    return input_bytes is not None and input_bytes <= SMALL_INPUT_BYTES.of(
        df.sparkSession
    )


def estimate_parallelism(df: DataFrame) -> int:
    """Estimate how many of the cluster's cores the DataFrame can use, given its input size."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    return (
        cores if input_bytes is None else min(cores, input_bytes // MIN_TASK_BYTES + 1)
    )


def estimate_tasks_to_fit_memory(df: DataFrame, growth: int = 1) -> int | None:
    """Estimate the task count needed to fit in memory; return None if one per core suffices or the size is unknown.

    `growth` is the operation's memory footprint as a multiple of its input rows' footprint.
    """
    spark = df.sparkSession
    num_tasks = (estimate_input_bytes(df) or 0) * growth // TASK_INPUT_BYTES.of(
        spark
    ) + 1
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def repartition_if_small(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small table before expensive per-row work, which would otherwise run in only one or two tasks."""
    num_partitions = estimate_parallelism(df)
    return (
        df.repartition(num_partitions, id_col)
        if num_partitions > 1 and is_small(df)
        else df
    )
