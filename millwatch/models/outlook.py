"""Online model that predicts time to failure, failure risk and an action from vibration, temperature and pressure.

A single random forest classifies the number of days until failure. Risk and time to failure are both derived from its
class probabilities, so they are always consistent.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, floor, least, lit, percentile_approx

from millwatch.functions.scores import (
    NORMAL_HOURS,
    NORMAL_PROBABILITY,
    recommended_action,
)
from millwatch.models.failure_probability import compute_roc_auc
from millwatch.operators.condition import (
    RISK_METRICS,
    model_inputs,
    build_model_requests,
    newest_readings,
)
from millwatch.operators.failures import WARNING_HORIZON_HOURS, with_hours_to_failure
from millwatch.operators.readings import ARRIVAL_ORDER
from millwatch.schemas import FAILURE_REPORTS, READINGS
from millwatch.session import small_splits
from millwatch.sources.logs import AppendLog
from millwatch.sources.scratch import materialize
from millwatch.sources.tables import read_table, read_tables
from millwatch.sources.versioned import VersionedTable

# Each class is a bucket of this many hours, with one extra class for machines that survive `NORMAL_HOURS`.
BUCKET_HOURS = 24
NUM_BUCKETS = int(NORMAL_HOURS) // BUCKET_HOURS


@dataclass(frozen=True)
class OutlookModel:
    """A saved random forest (None without training data) and each asset's latest values at the training cutoff."""

    forest: RandomForestClassificationModel | None
    last_values: DataFrame
    until_ms: int
    median_hours: float

    @classmethod
    def load(cls, spark: SparkSession, model: str) -> "OutlookModel":
        table = VersionedTable(spark, model)
        version = table.latest()
        last_values = table.read(version)
        metadata = version.notes
        forest = (
            RandomForestClassificationModel.load(f"{model}/{metadata['forest']}")
            if metadata["forest"]
            else None
        )
        return cls(forest, last_values, metadata["until_ms"], metadata["median_hours"])

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add `time_to_failure_hours` (the median of the predicted distribution), `risk_probability` and `action`."""
        scored = requests
        hours = lit(NORMAL_HOURS)
        risk = lit(NORMAL_PROBABILITY)
        if self.forest is not None:
            raw_predictions = self.forest.transform(
                requests.withColumn("features", _feature_vector())
            )
            scored = raw_predictions.withColumn(
                "chances", vector_to_array("probability")
            )
            cdf = [
                " + ".join(["0", *(f"chances[{bucket}]" for bucket in range(end))])
                for end in range(NUM_BUCKETS + 1)
            ]
            median_cases = (
                f"WHEN {cdf[bucket + 1]} > 0.5 THEN {bucket} + least((0.5 - ({cdf[bucket]})) / chances[{bucket}], 1)"
                for bucket in range(NUM_BUCKETS)
            )
            hours = expr(
                f"{BUCKET_HOURS} * CASE {' '.join(median_cases)} ELSE {NUM_BUCKETS} END"
            )
            risk = expr(f"least({cdf[WARNING_HORIZON_HOURS // BUCKET_HOURS]}, 1)")
        predictions = scored.select(
            *requests.columns,
            hours.alias("time_to_failure_hours"),
            risk.alias("risk_probability"),
        )
        return predictions.withColumn(
            "action", recommended_action(col("risk_probability"))
        )


def train(spark: SparkSession, data_dir: str, model: str, until_ms: int) -> None:
    """Train on all requests ingested before `until_ms` and save the model for streaming inference."""
    readings, reports = read_tables(spark, data_dir, READINGS, FAILURE_REPORTS)
    inputs = model_inputs(readings).filter(col("ingest_ts") < until_ms)
    examples = materialize(_label_requests(build_model_requests(inputs), reports))
    median = examples.agg(percentile_approx("label_hours", 0.5)).first()[0]
    table = VersionedTable(spark, model)
    metadata = {"forest": None, "until_ms": until_ms, "median_hours": NORMAL_HOURS}
    if median is not None:
        bucket = floor(col("label_hours") / BUCKET_HOURS).cast("double")
        label = bucket.alias(
            "label",
            metadata={"ml_attr": {"type": "nominal", "num_vals": NUM_BUCKETS + 1}},
        )
        forest = RandomForestClassifier(
            numTrees=12, maxDepth=8, maxBins=64, minInstancesPerNode=50, seed=1
        )
        forest_path = table.storage.new_path(model, "forest-")
        forest.fit(examples.select(_feature_vector().alias("features"), label)).save(
            forest_path
        )
        metadata |= {"forest": forest_path.rpartition("/")[2], "median_hours": median}
    # Use small splits because each scan task sorts its entire input to find the latest readings.
    with small_splits(spark):
        table.replace(newest_readings(inputs, order=ARRIVAL_ORDER), metadata)


def evaluate(spark: SparkSession, data_dir: str, model: str, output: str) -> DataFrame:
    """Evaluate the served `predictions` in `output` against the failure reports and write the `evaluation` table.

    The table contains the ROC AUC and the mean absolute errors of the model and a baseline (the median training label).
    """
    predictions = (
        AppendLog(spark, f"{output}/predictions").read().drop("record_key", "payload")
    )
    labelled = materialize(
        _label_requests(predictions, read_table(spark, data_dir, FAILURE_REPORTS))
    )
    roc_auc = compute_roc_auc(
        labelled.withColumn("failed", col("label_hours") < WARNING_HORIZON_HOURS)
    )
    median = VersionedTable(spark, model).latest().notes["median_hours"]
    metrics = labelled.agg(
        expr("count(*) AS request_count"),
        expr("avg(abs(time_to_failure_hours - label_hours)) AS model_error_hours"),
        expr(f"avg(abs({median}D - label_hours)) AS baseline_error_hours"),
        lit(roc_auc).cast("double").alias("area_under_curve"),
    )
    evaluation = VersionedTable(spark, f"{output}/evaluation")
    return evaluation.read(evaluation.replace(metrics))


def _feature_vector() -> Column:
    return array_to_vector(array(*RISK_METRICS))


def _label_requests(requests: DataFrame, reports: DataFrame) -> DataFrame:
    with_failures = with_hours_to_failure(requests, reports, *ARRIVAL_ORDER)
    return with_failures.withColumn(
        "label_hours", least("hours_to_failure", lit(NORMAL_HOURS))
    )
