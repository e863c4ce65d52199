"""Iterative sigma clipping: remove a series' outliers again and again, until none are left or the passes run out.

Values are first tallied, which shrinks a sensor's history to the values its resolution allows. A series with few
enough distinct values is then clipped inside one task; a larger one is clipped by repeated distributed aggregation.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.algorithms.joins import join_dimension
from millwatch.sources.scratch import materialize

MAX_VALUES_IN_TASK = 200_000

_RESULT_COLUMN_TYPES = {
    "total_count": "bigint",
    "kept_count": "bigint",
    "passes": "int",
    "mean": "double",
    "sd": "double",
}


@dataclass(frozen=True)
class SigmaClipConfig:
    """Clipping settings. Each pass removes values more than `sigmas` * sd + `tolerance` from the current mean."""

    max_passes: int = 10
    sigmas: float = 3.0
    min_sd: float = 0.01
    tolerance: float = 0.000001


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str],
    rule: SigmaClipConfig = SigmaClipConfig(),
    max_values_in_task: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Sigma-clip the `value` column per key. Values must be finite.

    Returns `total_count`, `kept_count`, the number of `passes` that removed outliers, and the `mean` and `sd` of the
    retained values.
    """
    value_counts = materialize(
        df.groupBy(*keys, "value").agg(expr("count(*) AS weight"))
    )
    large_keys = (
        value_counts.groupBy(*keys)
        .count()
        .filter(f"count > {max_values_in_task}")
        .select(*keys)
    )
    if large_keys.isEmpty():
        return _clip_in_tasks(value_counts, keys, rule)
    small_key_stats = _clip_in_tasks(
        join_dimension(value_counts, large_keys, keys, "left_anti"), keys, rule
    )
    return small_key_stats.unionByName(
        _clip_by_aggregation(
            join_dimension(value_counts, large_keys, keys, "left_semi"), keys, rule
        )
    )


def _clip_in_tasks(
    value_counts: DataFrame, keys: Sequence[str], rule: SigmaClipConfig
) -> DataFrame:
    series = value_counts.groupBy(*keys).agg(
        expr("collect_list(struct(value, weight)) AS tally")
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*series.dtypes[:-1], *_RESULT_COLUMN_TYPES.items()]
    )
    return series.mapInArrow(functools.partial(_clip_batches, rule=rule), schema)


def _clip_batches(
    batches: Iterable[pa.RecordBatch], rule: SigmaClipConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        series_indices = pc.list_parent_indices(batch["tally"]).to_numpy()
        values, weights = (
            field.to_numpy() for field in batch["tally"].flatten().flatten()
        )
        sum_by_series = functools.partial(
            np.bincount, series_indices, minlength=batch.num_rows
        )
        total_count = sum_by_series(weights)
        passes = np.zeros(batch.num_rows, dtype=np.int32)
        for remaining_passes in range(rule.max_passes, -1, -1):
            kept_count = sum_by_series(weights)
            mean = sum_by_series(weights * values) / kept_count
            deviation = np.where(
                weights > 0, np.abs(values - mean[series_indices]), 0.0
            )
            sd = np.maximum(
                np.sqrt(sum_by_series(weights * deviation**2) / kept_count), rule.min_sd
            )
            is_outlier = deviation > (rule.sigmas * sd + rule.tolerance)[series_indices]
            if not remaining_passes or not is_outlier.any():
                break
            passes += sum_by_series(is_outlier) > 0
            weights = np.where(is_outlier, 0, weights)
        results = [
            total_count.astype(np.int64),
            kept_count.astype(np.int64),
            passes,
            mean,
            sd,
        ]
        yield pa.record_batch(
            [*batch.columns[:-1], *results],
            names=[*batch.schema.names[:-1], *_RESULT_COLUMN_TYPES],
        )


def _clip_by_aggregation(
    value_counts: DataFrame, keys: Sequence[str], rule: SigmaClipConfig
) -> DataFrame:
    """Clip by distributed aggregation. Each pass rewrites only the remaining values of series that haven't converged."""
    value_counts = materialize(value_counts)
    active_stats = materialize(
        _compute_moments(value_counts, keys, rule).selectExpr(
            "*", "kept_count AS total_count", "0 AS passes"
        )
    )
    converged_stats = []
    for _ in range(rule.max_passes):
        with_stats = join_dimension(
            value_counts, active_stats.select(*keys, "mean", "sd"), keys, "inner"
        )
        is_inlier = f"NOT abs(value - mean) > {rule.sigmas}D * sd + {rule.tolerance}D"
        value_counts = materialize(
            with_stats.filter(is_inlier).select(*keys, "value", "weight")
        )
        prev_stats = active_stats.selectExpr(
            *keys, "total_count", "kept_count AS kept_before", "passes + 1 AS passes"
        )
        new_stats = _compute_moments(value_counts, keys, rule).join(
            prev_stats, list(keys)
        )
        changed_stats = materialize(
            new_stats.filter("kept_count < kept_before").drop("kept_before")
        )
        converged_stats.append(
            active_stats.join(changed_stats, list(keys), "left_anti")
        )
        active_stats = changed_stats
        if active_stats.isEmpty():
            break
    return functools.reduce(
        DataFrame.unionByName, converged_stats, active_stats
    ).select(*keys, *_RESULT_COLUMN_TYPES)


def _compute_moments(
    value_counts: DataFrame, keys: Sequence[str], rule: SigmaClipConfig
) -> DataFrame:
    means = value_counts.groupBy(*keys).agg(
        expr("sum(weight * value) / sum(weight) AS mean")
    )
    sd_expr = f"greatest(sqrt(sum(weight * pow(value - mean, 2)) / sum(weight)), {rule.min_sd}D)"
    return (
        join_dimension(value_counts, means, keys, "inner")
        .groupBy(*keys)
        .agg(
            expr("sum(weight) AS kept_count"),
            expr("max(mean) AS mean"),
            expr(f"{sd_expr} AS sd"),
        )
    )
