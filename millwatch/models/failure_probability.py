"""Near-term asset failure probability, predicted by a random forest instead of the fixed risk rule."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from millwatch.constants import HOUR_MS
from millwatch.functions.scores import NORMAL_PROBABILITY, recommended_action
from millwatch.models.wear import WearModel, build_hourly_examples
from millwatch.operators.failures import WARNING_HORIZON_HOURS, with_hours_to_failure
from millwatch.schemas import FAILURE_REPORTS, READINGS
from millwatch.sources.scratch import materialize
from millwatch.sources.tables import read_tables
from millwatch.sources.versioned import VersionedTable


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str,
    until_ms: int,
    horizon_hours: int = WARNING_HORIZON_HOURS,
) -> DataFrame:
    """Train on the hours that end by `until_ms`, and score those that end more than `horizon_hours` later.

    The gap prevents label leakage: failures that label the training set cannot also label the test set. Writes the
    `model`, `predictions` and `evaluation` tables, and returns `evaluation`, which holds the ROC AUC.
    """
    readings, reports = read_tables(spark, data_dir, READINGS, FAILURE_REPORTS)
    with_failure_times = with_hours_to_failure(build_hourly_examples(readings), reports)
    examples = materialize(
        with_failure_times.withColumn(
            "failed", expr(f"(hours_to_failure < {horizon_hours}) IS TRUE")
        )
    )
    train(examples.filter(f"hour_end <= {until_ms}"), f"{output}/model")

    scored = predict(
        examples.filter(f"hour_end > {until_ms + horizon_hours * HOUR_MS}"),
        f"{output}/model",
    )
    predictions = VersionedTable(spark, f"{output}/predictions")
    predictions.replace(
        scored.select("asset_id", "hour_end", "failed", "risk_probability", "action")
    )
    auc = (
        lit(compute_roc_auc(predictions.read()))
        .cast("double")
        .alias("area_under_curve")
    )
    evaluation = VersionedTable(spark, f"{output}/evaluation")
    return evaluation.read(
        evaluation.replace(
            predictions.read().agg(expr("count(*) AS example_count"), auc)
        )
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a model to hourly examples labelled by `failed`, and save it to `model_path`."""
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=4, minInstancesPerNode=5, seed=1
    )
    labelled = examples.withColumn("label", expr("double(failed)"))
    WearModel.train(
        labelled,
        classifier if _has_both_labels(examples) else None,
        model_path,
        notes={},
    )


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Add `risk_probability` and `action` to hourly examples, using the model saved at `model_path`."""
    model = WearModel.load(
        examples.sparkSession, model_path, RandomForestClassificationModel
    )
    scored = examples
    probability = lit(NORMAL_PROBABILITY)
    if model.predictor is not None:
        scored = model.predictor.transform(model.with_features(examples))
        probability = vector_to_array("probability")[1]
    predictions = scored.select(
        *examples.columns, probability.alias("risk_probability")
    )
    return predictions.withColumn("action", recommended_action(col("risk_probability")))


def compute_roc_auc(predictions: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    if not _has_both_labels(predictions):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk_probability")
    return evaluator.evaluate(predictions.withColumn("label", expr("double(failed)")))


def _has_both_labels(examples: DataFrame) -> bool:
    return bool(examples.selectExpr("any(failed) AND any(NOT failed)").first()[0])
