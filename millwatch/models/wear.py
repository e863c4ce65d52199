"""Hourly examples, feature scaling and model persistence shared by the two failure models.

Vibration and temperature rise gradually in the days before a failure, from baselines that vary by device class. The
features therefore measure how far the hourly medians exceed the healthy baseline of the asset's class and the asset's
own rolling minimum. Medians are used because isolated spikes do not indicate wear.
"""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millwatch.algorithms.joins import join_dimension
from millwatch.constants import DAY_MS
from millwatch.operators.condition import (
    HAS_ALL_RISK_METRICS,
    RISK_METRICS,
    hour_end,
    filter_by_metrics,
)
from millwatch.operators.readings import filter_trusted
from millwatch.sources.scratch import materialize
from millwatch.sources.versioned import VersionedTable

WEAR_METRICS = ("vibration", "temperature")

# Lookback window for each asset's rolling minimum.
LOOKBACK_MS = 14 * DAY_MS

# Quantiles of a device class's hourly values that define its healthy and worn levels.
HEALTHY_QUANTILE = 0.2
WORN_QUANTILE = 0.8


def build_hourly_examples(readings: DataFrame) -> DataFrame:
    """Return one row per asset and hour with trusted readings of all risk metrics, using no data after `hour_end`."""
    medians = [
        expr(
            f"percentile_approx(value, 0.5, 1000) FILTER (WHERE metric_name = '{metric}') AS {metric}"
        )
        for metric in WEAR_METRICS
    ]
    hourly = (
        filter_by_metrics(filter_trusted(readings), RISK_METRICS)
        .groupBy("asset_id", hour_end())
        .agg(
            expr("max(device_class) AS device_class"),
            *medians,
            expr("avg(value) FILTER (WHERE metric_name = 'pressure') AS pressure"),
        )
    )
    lookback = (
        Window.partitionBy("asset_id").orderBy("hour_end").rangeBetween(-LOOKBACK_MS, 0)
    )
    return hourly.filter(HAS_ALL_RISK_METRICS).withColumns(
        {f"{metric}_low": F.min(metric).over(lookback) for metric in WEAR_METRICS}
    )


@dataclass(frozen=True)
class WearModel:
    """Scaling levels per device class and a fitted predictor, which is None if no model could be trained."""

    levels: DataFrame
    predictor: Model | None
    notes: dict

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        estimator: Estimator | None,
        location: str,
        notes: dict,
    ) -> None:
        """Fit on labelled examples and save the model. Readers see the previous version until the write completes."""
        quantiles = f"array({HEALTHY_QUANTILE}, {WORN_QUANTILE})"
        levels = (
            examples.filter("device_class IS NOT NULL")
            .groupBy("device_class")
            .agg(
                *[
                    expr(f"percentile_approx({metric}, {quantiles}) AS {metric}")
                    for metric in WEAR_METRICS
                ]
            )
        )
        levels = materialize(
            levels.selectExpr(
                "device_class",
                *[f"{metric}[0] AS {metric}_healthy" for metric in WEAR_METRICS],
                *[
                    f"{metric}[1] - {metric}[0] AS {metric}_range"
                    for metric in WEAR_METRICS
                ],
            )
        )
        table = VersionedTable(examples.sparkSession, location)
        predictor_dir = None
        if estimator is not None:
            predictor_path = table.storage.new_path(location, "predictor-")
            estimator.fit(cls(levels, None, notes).with_features(examples)).save(
                predictor_path
            )
            predictor_dir = predictor_path.rpartition("/")[2]
        table.replace(levels, notes={**notes, "predictor": predictor_dir})

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, model_class: type[Model]
    ) -> "WearModel":
        table = VersionedTable(spark, location)
        version = table.latest()
        levels = table.read(version)
        predictor_dir = version.notes["predictor"]
        return cls(
            levels,
            model_class.load(f"{location}/{predictor_dir}") if predictor_dir else None,
            version.notes,
        )

    def with_features(self, examples: DataFrame) -> DataFrame:
        """Add the `features` vector. Features default to zero for device classes not seen in training."""
        features = {
            f"{metric}_above_{level}": expr(
                f"least(greatest(coalesce(try_divide({metric} - {metric}_{level}, {metric}_range), 0), -10), 10)"
            )
            for metric in WEAR_METRICS
            for level in ("healthy", "low")
        }
        scaled = join_dimension(examples, self.levels, ["device_class"]).withColumns(
            features
        )
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(scaled)
        return assembled.select(*examples.columns, "features")
