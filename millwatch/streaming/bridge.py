"""Bridge broker messages to the raw telemetry log, and forward logs to Kafka topics.

Outputs: `telemetry` (seven-field JSON records keyed by asset) and `quarantine` (invalid payloads, unmodified).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, from_json, raise_error
from pyspark.sql.streaming import StreamingQuery

from millwatch.functions.records import keyed_record
from millwatch.functions.topics import SENSOR_TOPICS, topic_matches
from millwatch.operators.decoding import decode_readings
from millwatch.schemas import BROKER_MESSAGES, READING_FIELDS
from millwatch.sources import kafka
from millwatch.sources.logs import AppendLog
from millwatch.streaming.batches import StreamInput, MicroBatch, run_micro_batches
from millwatch.streaming.schedule import Schedule


def run(
    spark: SparkSession,
    messages: str,
    output: str,
    checkpoint: str,
    topics: str = SENSOR_TOPICS,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Stream the broker's sensor messages to the raw telemetry log as seven-field records keyed by asset."""

    def decode(raw_messages: DataFrame) -> DataFrame:
        return decode_readings(raw_messages.filter(topic_matches("topic", topics)))

    def process_batch(batch: MicroBatch) -> None:
        decoded = batch.rows(BROKER_MESSAGES)
        valid = decoded.filter("status = 'ok'")
        batch.append(
            "telemetry",
            valid.select(
                "message_id", "topic", *keyed_record(READING_FIELDS), "ingest_ts"
            ),
        )
        batch.append(
            "quarantine",
            decoded.filter("status <> 'ok'").select(*BROKER_MESSAGES.columns, "status"),
        )

    return run_micro_batches(
        spark,
        [StreamInput(BROKER_MESSAGES, messages, decode)],
        process_batch,
        output,
        checkpoint,
        schedule,
    )


def read_telemetry(spark: SparkSession, output: str) -> DataFrame:
    """Read the telemetry log and parse its JSON payloads."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in READING_FIELDS.items()
    )
    log = AppendLog(spark, f"{output}/telemetry").read()
    return log.withColumn("reading", from_json("payload", schema)).select(
        "message_id", "record_key", "reading.*"
    )


def forward(
    spark: SparkSession,
    log: str,
    topic: str,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Publish a telemetry, late, alert or prediction log to a `kafka://` topic with at-least-once delivery."""
    return schedule.start(
        spark, kafka.create_topic_writer(stream_records(spark, log), topic), checkpoint
    )


def stream_records(spark: SparkSession, log: str) -> DataFrame:
    """Stream a log's `record_key` and `payload` columns. The stream fails if a row has no payload."""
    records = spark.readStream.schema("record_key string, payload string").parquet(
        log, recursiveFileLookup=True
    )
    return records.withColumn(
        "payload",
        coalesce("payload", raise_error(f"{log} is not a log of keyed records")),
    )
