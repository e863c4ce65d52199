"""Remaining useful life: a random forest that predicts the hours until an asset's next failure.

The output directory contains the `features`, `model` and `evaluation` tables and the `predictions` log.
"""

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit, percentile_approx

from millwatch.functions.scores import NORMAL_HOURS
from millwatch.jobs.predictions import publish_new_predictions, replace_hours
from millwatch.models.wear import WearModel, build_hourly_examples
from millwatch.operators.failures import with_hours_to_failure
from millwatch.schemas import FAILURE_REPORTS
from millwatch.sources.logs import AppendLog
from millwatch.sources.readings import read_readings
from millwatch.sources.scratch import materialize
from millwatch.sources.tables import read_table
from millwatch.sources.versioned import VersionedTable


def prepare(spark: SparkSession, source: str, output: str) -> None:
    """Write hourly examples from a data directory or lake to the `features` table, overwriting the hours they cover."""
    replace_hours(
        build_hourly_examples(read_readings(spark, source)), f"{output}/features"
    )


def train(spark: SparkSession, data_dir: str, output: str, until_ms: int) -> None:
    """Train on the hourly examples ending at or before `until_ms` and save the model."""
    examples = materialize(
        _load_labelled_hours(spark, data_dir, output, f"hour_end <= {until_ms}")
    )
    median = examples.agg(percentile_approx("label_hours", 0.5)).first()[0]
    forest = RandomForestRegressor(
        labelCol="label_hours",
        numTrees=30,
        maxDepth=5,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.75",
        seed=1,
    )
    metadata = {
        "until_ms": until_ms,
        "median_hours": NORMAL_HOURS if median is None else median,
    }
    WearModel.train(
        examples, None if median is None else forest, f"{output}/model", metadata
    )


def score(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Score the hourly examples after the saved model's training cutoff and publish any new predictions.

    Returns the `evaluation` table: the mean absolute errors of the model and a baseline (the median training label).
    """
    model = WearModel.load(spark, f"{output}/model", RandomForestRegressionModel)
    examples = _load_labelled_hours(
        spark, data_dir, output, f"hour_end > {model.notes['until_ms']}"
    )
    if model.predictor is None:
        scored = examples.withColumn("prediction", lit(NORMAL_HOURS))
    else:
        scored = model.predictor.transform(model.with_features(examples))
    clamped_prediction = (
        f"least(greatest(prediction, 0), {NORMAL_HOURS}D) AS predicted_hours"
    )
    predictions = materialize(
        scored.selectExpr("asset_id", "hour_end", "label_hours", clamped_prediction)
    )
    publish_new_predictions(predictions, AppendLog(spark, f"{output}/predictions"))

    evaluation = VersionedTable(spark, f"{output}/evaluation")
    metrics = predictions.selectExpr(
        "count(*) AS example_count",
        "avg(abs(predicted_hours - label_hours)) AS model_error_hours",
        f"avg(abs({model.notes['median_hours']}D - label_hours)) AS baseline_error_hours",
    )
    return evaluation.read(evaluation.replace(metrics))


def _load_labelled_hours(
    spark: SparkSession, data_dir: str, output: str, condition: str
) -> DataFrame:
    """Load and label hourly examples. The label is capped at `NORMAL_HOURS`, also used when no failure follows."""
    examples = VersionedTable(spark, f"{output}/features").read().filter(condition)
    with_failures = with_hours_to_failure(
        examples, read_table(spark, data_dir, FAILURE_REPORTS)
    )
    return with_failures.withColumn(
        "label_hours", least("hours_to_failure", lit(NORMAL_HOURS))
    )
