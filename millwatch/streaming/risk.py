"""Score live failure risk with the fixed rule or a trained model. The `predictions` log includes keyed JSON records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.records import keyed_record
from millwatch.models.outlook import OutlookModel
from millwatch.operators.condition import (
    detect_action_changes,
    model_inputs,
    build_model_requests,
    newest_readings,
    filter_by_metrics,
)
from millwatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS, filter_usable
from millwatch.schemas import READINGS
from millwatch.streaming.batches import StreamInput, MicroBatch, run_micro_batches
from millwatch.streaming.schedule import Schedule


def run(
    spark: SparkSession,
    readings: str,
    output: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Evaluate the risk rule on every reading, and publish each asset's first recommended action and every change."""

    def process_batch(batch: MicroBatch) -> None:
        new_readings = batch.rows(READINGS)
        previous_readings = batch.carried("newest_readings")
        batch.carry("newest_readings", newest_readings(new_readings, previous_readings))
        changes = detect_action_changes(new_readings, previous_readings)
        batch.append("predictions", changes.select("*", *keyed_record(changes.columns)))

    return run_micro_batches(
        spark,
        [StreamInput(READINGS, readings, _select_risk_readings)],
        process_batch,
        output,
        checkpoint,
        schedule,
    )


def serve(
    spark: SparkSession,
    readings: str,
    model: str,
    output: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Predict time to failure, risk and action with a saved model for each vibration, temperature or pressure reading.

    A new stream starts at the model's training cutoff, seeded with each asset's values as of that time.
    """
    trained_model = OutlookModel.load(spark, model)

    def process_batch(batch: MicroBatch) -> None:
        start_ms = batch.first_time("serving", trained_model.until_ms)
        new_readings = batch.rows(READINGS).filter(f"ingest_ts >= {start_ms}")
        previous_readings = batch.carried("last_values", trained_model.last_values)
        batch.carry(
            "last_values",
            newest_readings(new_readings, previous_readings, ARRIVAL_ORDER),
        )
        predictions = trained_model.predict(
            build_model_requests(new_readings, previous_readings)
        )
        batch.append(
            "predictions", predictions.select("*", *keyed_record(predictions.columns))
        )

    return run_micro_batches(
        spark,
        [StreamInput(READINGS, readings, model_inputs)],
        process_batch,
        output,
        checkpoint,
        schedule,
    )


def _select_risk_readings(readings: DataFrame) -> DataFrame:
    return filter_by_metrics(filter_usable(readings)).select(
        *SERIES_KEYS, *ARRIVAL_ORDER, "safe_ts", "value"
    )
