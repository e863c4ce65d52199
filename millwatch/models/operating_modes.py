"""Operating modes: k-means clusters of speed and pressure, fitted for all device classes in parallel.

Spark first aggregates each class's points into a fine grid of weighted cells. The grid size is bounded, so a single
task can cluster a class with several initialisations, and the points are scanned twice instead of once per iteration.
"""

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number

from millwatch.algorithms.joins import join_dimension
from millwatch.constants import MINUTE_MS
from millwatch.functions.times import period_end
from millwatch.operators.condition import filter_by_metrics
from millwatch.operators.readings import filter_trusted
from millwatch.sources.readings import read_readings
from millwatch.sources.scratch import materialize
from millwatch.sources.versioned import VersionedTable

NUM_MODES = 3
LOAD_METRICS = ("rpm", "pressure")

# Cells per standard deviation near the mean. Cells widen with distance from the mean, and none of n points can have a
# z-score beyond sqrt(n), so even 10^15 points fill at most about 1,200 cells along each axis.
CELLS_PER_STDDEV = 32

NUM_INITS = 10
MAX_ITERATIONS = 100


def learn_modes(
    spark: SparkSession, source: str, model: str, modes: int = NUM_MODES
) -> DataFrame:
    """Fit each device class's modes from a data folder or lake, and return the per-minute features with `mode_no`.

    Modes are numbered from 1 in order of average speed. The table at `model` is overwritten with one row per class and
    mode, holding the class's scaling statistics and the mode's centroid as z-scores.
    """
    features = materialize(compute_load_features(read_readings(spark, source)))
    scaling_stats = materialize(
        features.groupBy("device_class").agg(
            *[
                expr(f"avg({metric}_mean) AS {metric}_average")
                for metric in LOAD_METRICS
            ],
            *[
                expr(f"stddev_pop({metric}_mean) AS {metric}_deviation")
                for metric in LOAD_METRICS
            ],
        )
    )
    scaled = join_dimension(features, scaling_stats, ["device_class"]).withColumns(
        {
            metric: expr(
                f"nanvl(coalesce(try_divide({metric}_mean - {metric}_average, {metric}_deviation), 0), 0)"
            )
            for metric in LOAD_METRICS
        }
    )
    assigned = _with_nearest_centroid(
        scaled, materialize(_fit_centroids(scaled, modes)), modes
    )
    mode_keys = ["device_class", "rpm_centre", "pressure_centre"]
    speed_window = Window.partitionBy("device_class").orderBy(
        "mode_rpm", "pressure_centre"
    )
    mode_stats = assigned.groupBy(*mode_keys, *scaling_stats.columns[1:]).agg(
        expr("avg(rpm_mean) AS mode_rpm")
    )
    table = VersionedTable(spark, model)
    saved_modes = table.read(
        table.replace(mode_stats.withColumn("mode_no", row_number().over(speed_window)))
    )
    return join_dimension(
        assigned, saved_modes.select(*mode_keys, "mode_no"), mode_keys
    ).select(*features.columns, "mode_no")


def compute_load_features(readings: DataFrame) -> DataFrame:
    """Return the mean speed and pressure for each asset, class and minute that has trusted readings of both."""
    return (
        filter_by_metrics(filter_trusted(readings), LOAD_METRICS)
        .where("device_class IS NOT NULL")
        .groupBy(
            "asset_id",
            "device_class",
            period_end("safe_ts", MINUTE_MS).alias("window_end"),
        )
        .agg(
            *[
                expr(f"avg(value) FILTER (WHERE metric_name = '{name}') AS {name}_mean")
                for name in LOAD_METRICS
            ]
        )
        .where("rpm_mean IS NOT NULL AND pressure_mean IS NOT NULL")
    )


def _fit_centroids(scaled: DataFrame, modes: int) -> DataFrame:
    """Return one row per device class, with the columns `rpm_<i>` and `pressure_<i>` for each centroid."""
    cell_keys = [
        expr(f"floor(asinh({metric}) * {CELLS_PER_STDDEV}) AS {metric}_cell")
        for metric in LOAD_METRICS
    ]
    grid = scaled.groupBy("device_class", *cell_keys).agg(
        expr("count(*) AS weight"),
        *[expr(f"round(avg({metric}), 6) AS {metric}") for metric in LOAD_METRICS],
    )
    centroid_columns = [
        f"{metric}_{index}" for index in range(modes) for metric in LOAD_METRICS
    ]

    def cluster_class(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values([f"{metric}_cell" for metric in LOAD_METRICS])
        centres = _fit_kmeans(
            cells[list(LOAD_METRICS)].to_numpy(), cells["weight"].to_numpy(), modes
        )
        return pd.DataFrame(
            [[cells["device_class"].iloc[0], *centres.ravel()]],
            columns=["device_class", *centroid_columns],
        )

    schema = ", ".join(
        ["device_class string", *(f"{name} double" for name in centroid_columns)]
    )
    return grid.groupBy("device_class").applyInPandas(cluster_class, schema)


def _with_nearest_centroid(
    scaled: DataFrame, centres: DataFrame, modes: int
) -> DataFrame:
    candidates = ", ".join(
        f"struct(hypot(rpm - rpm_{index}, pressure - pressure_{index}) AS distance, "
        f"rpm_{index} AS rpm_centre, pressure_{index} AS pressure_centre)"
        for index in range(modes)
    )
    joined = join_dimension(scaled, centres, ["device_class"])
    nearest = joined.withColumn("nearest", expr(f"array_min(array({candidates}))"))
    return nearest.select(
        *scaled.columns, "nearest.rpm_centre", "nearest.pressure_centre"
    )


def _fit_kmeans(cells: np.ndarray, weights: np.ndarray, modes: int) -> np.ndarray:
    """Run weighted k-means++ `NUM_INITS` times and return the centroids with the lowest inertia.

    Centroids repeat if there are fewer distinct cells than modes.
    """
    rng = np.random.default_rng(0)
    distances_to = functools.partial(_squared_distances, cells)
    results = []
    for _ in range(NUM_INITS):
        centres = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while len(centres) < modes:
            costs = weights * distances_to(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    cells[
                        (
                            rng.choice(len(cells), p=costs / costs.sum())
                            if costs.any()
                            else 0
                        )
                    ],
                ]
            )
        for _ in range(MAX_ITERATIONS):
            member_weights = weights * (
                distances_to(centres).argmin(axis=1) == np.arange(modes)[:, None]
            )
            cluster_sizes = member_weights.sum(axis=1, keepdims=True)
            previous, centres = centres, np.where(
                cluster_sizes > 0,
                member_weights @ cells / np.maximum(cluster_sizes, 1),
                centres,
            )
            if np.array_equal(previous, centres):
                break
        results.append(centres)
    return min(results, key=lambda centres: weights @ distances_to(centres).min(axis=1))


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((cells[:, None] - centres) ** 2).sum(axis=2)
