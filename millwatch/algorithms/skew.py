"""Skew handling: detect hot keys that are too large for one task and compute split points to slice them.

As in range partitioning, split points come from a small sample. The sample only affects load balancing: every row
is processed, and results do not depend on the split points.
"""

import itertools
import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    rand,
    sequence,
    when,
)

from millwatch.algorithms.bisection import with_upper_bound_index
from millwatch.session import MIN_SLICE_ROWS
from millwatch.sources.sizes import estimate_input_bytes, is_small

# The product of these two caps the sample size, regardless of input size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

# Slices are hash-partitioned across tasks, so several small slices per task balance better than one large one.
SLICES_PER_TASK = 4

# Upper bound on a row's size on disk, used to derive a low estimate of the row count from the file size.
WIDE_ROW_BYTES = 128
DOWNSAMPLING_TASKS = 4

SLICE = "_slice"

# The key hash, followed by the sort values of the first row in a slice.
SplitPoint = tuple[int, ...]


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    tasks: int | None = None,
) -> list[SplitPoint]:
    """Return the sorted split points of all hot keys. `order_by` must hold non-null integer SQL expressions.

    `tasks` is the number of tasks that will process the rows, if it exceeds the session's parallelism.
    Streams can only be sampled per micro-batch, so a streaming DataFrame has no split points.
    """
    if df.isStreaming or is_small(df):
        return []
    split_points = set()
    sample = _sample(df.selectExpr(_key_hash(keys), *order_by), tasks or 1)
    for _, key_samples in itertools.groupby(sample, key=lambda sort_key: sort_key[0]):
        split_points.update(
            list(key_samples)[
                SAMPLES_PER_SLICE : 1 - SAMPLES_PER_SLICE : SAMPLES_PER_SLICE
            ]
        )
    return sorted(split_points)


def is_hot_key(keys: Sequence[str], split_points: Sequence[SplitPoint]) -> Column:
    hashes = ", ".join(
        f"{key_hash}L" for key_hash in sorted({point[0] for point in split_points})
    )
    return expr(f"{_key_hash(keys)} IN ({hashes})" if split_points else "false")


def with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    split_points: Sequence[SplitPoint],
) -> DataFrame:
    """Add `SLICE`, the number of split points at or before a hot key's row. It is non-decreasing in a key's sort order.

    The split points are passed as a scalar subquery. A literal would be copied into every binary search step.
    """
    sort_key = when(
        is_hot_key(keys, split_points),
        expr(f"array({', '.join([_key_hash(keys), *order_by])})"),
    )
    split_points_df = df.sparkSession.createDataFrame(
        pa.table({"cuts": pa.array([split_points], pa.list_(pa.list_(pa.int64())))})
    )
    keyed_df = df.withColumns({"_place": sort_key, "_cuts": split_points_df.scalar()})
    return with_upper_bound_index(
        keyed_df, SLICE, col("_cuts"), col("_place"), len(split_points)
    ).drop("_place", "_cuts")


def replicate_across_slices(
    df: DataFrame, keys: Sequence[str], split_points: Sequence[SplitPoint]
) -> DataFrame:
    """Replicate each row to every `SLICE` of its key, for joining with a DataFrame sliced by one sort column."""
    first_slice_df = with_slices(df, keys, [], split_points).withColumnRenamed(
        SLICE, "_first_slice"
    )
    slice_range_df = with_slices(first_slice_df, keys, [f"{2**63 - 1}L"], split_points)
    return slice_range_df.withColumn(
        SLICE, explode(sequence("_first_slice", SLICE))
    ).drop("_first_slice")


def repartition_by_group(
    df: DataFrame, group_col: Column, task_counts: dict
) -> DataFrame:
    """Repartition so that each value of `group_col` gets the number of dedicated partitions given in `task_counts`.

    Rows are assigned by a hash of their content, so a retried task gets the same rows.
    """
    offsets = [0, *itertools.accumulate(task_counts.values())]
    partition_ranges = dict(zip(task_counts, zip(offsets, task_counts.values())))
    group_range = from_json(
        lit(json.dumps(partition_ranges)), "map<string, array<int>>"
    )[group_col.cast("string")]
    return df.repartitionById(
        max(offsets[-1], 1), group_range[0] + pmod(F.hash(*df.columns), group_range[1])
    )


def _sample(sort_keys_df: DataFrame, min_tasks: int = 1) -> list[SplitPoint]:
    """Collect a sorted, uniform sample with `SAMPLES_PER_SLICE` rows per slice in a single pass.

    The sampling fraction uses a low estimate of the row count to avoid a full count, and the excess is downsampled in
    Spark. If a filter leaves fewer rows than estimated, a slice is still less work than one task's share of the scan.
    """
    spark = sort_keys_df.sparkSession
    input_bytes = estimate_input_bytes(sort_keys_df)
    tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        min_tasks,
    )
    slice_count = min(tasks * SLICES_PER_TASK, MAX_SLICES)
    row_count = (
        sort_keys_df.count() if input_bytes is None else input_bytes // WIDE_ROW_BYTES
    )
    fraction = SAMPLES_PER_SLICE / max(
        MIN_SLICE_ROWS.of(spark), row_count // slice_count
    )
    sampled_df = sort_keys_df.withColumn("_draw", rand(seed=0)).filter(
        col("_draw") < fraction
    )
    downsampled_df = (
        sampled_df.repartition(DOWNSAMPLING_TASKS, "_draw")
        .orderBy("_draw")
        .limit(slice_count * SAMPLES_PER_SLICE)
    )
    return sorted(map(tuple, downsampled_df.drop("_draw").collect()))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"
