"""Kafka streaming sources and sinks, addressed as `kafka://host:port[,host:port]/topic[?option=value]`.

Reading and writing require Spark's Kafka connector on the classpath.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.streaming import DataStreamWriter

from millwatch.operators.decoding import with_json_fields
from millwatch.schemas import (
    HEARTBEAT_TABLE,
    READINGS,
    READING_FIELDS,
    REGISTRY_CHANGES,
    Table,
)

# Message IDs store the offset in this many low bits and the partition above them, so IDs increase within a partition.
OFFSET_BITS = 48

# Schema of the CDC event envelope. The before and after images remain JSON strings.
CHANGE_ENVELOPE = """
    op string, ts_ms bigint, before string, after string, source struct<table: string, lsn: bigint, ts_ms: bigint>"""


def is_kafka_url(location: str) -> bool:
    return location.startswith("kafka://")


def build_connector_options(url: str, topic_option: str) -> dict[str, str]:
    """Parse a Kafka URL into connector options, using `topic_option` as the key for the topic."""
    parsed_url = urlsplit(url)
    topic = parsed_url.path.strip("/")
    if not parsed_url.netloc or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {url}")
    return {
        "kafka.bootstrap.servers": parsed_url.netloc,
        topic_option: topic,
        **dict(parse_qsl(parsed_url.query)),
    }


def read_topic(spark: SparkSession, url: str) -> DataFrame:
    """Stream a topic's records, starting from the latest offsets unless the URL specifies otherwise."""
    options = {"startingOffsets": "latest", **build_connector_options(url, "subscribe")}
    return spark.readStream.format("kafka").options(**options).load()


def create_topic_writer(log_df: DataFrame, url: str) -> DataStreamWriter:
    """Create a stream writer that publishes a log's `record_key` and `payload` to a topic."""
    records_df = log_df.selectExpr("record_key AS key", "payload AS value")
    return records_df.writeStream.format("kafka").options(
        **build_connector_options(url, "topic")
    )


def as_table(records_df: DataFrame, table: Table) -> DataFrame:
    """Convert Kafka records to an input table's schema.

    The record timestamp is used as the arrival time. Records forwarded by a broker use the broker topic as their key.
    """
    df = records_df.selectExpr(
        f"shiftleft(bigint(partition), {OFFSET_BITS}) + offset AS message_id",
        "string(key) AS topic",
        "string(value) AS payload",
        "unix_millis(timestamp) AS ingest_ts",
    )
    if table == READINGS:
        df = with_json_fields(df, READING_FIELDS).withColumnRenamed(
            "message_id", "record_id"
        )
    elif table == REGISTRY_CHANGES:
        df = _unwrap_changes(df)
    return df.select(*table.columns)


def _unwrap_changes(messages_df: DataFrame) -> DataFrame:
    """Unwrap CDC envelopes and drop tombstones. Heartbeats (a timestamp but no operation) map to `HEARTBEAT_TABLE`."""
    return (
        messages_df.select(from_json("payload", CHANGE_ENVELOPE).alias("envelope"))
        .select("envelope.*")
        .selectExpr(
            "coalesce(source.lsn, -1) AS lsn",
            f"if(op IS NULL, '{HEARTBEAT_TABLE}', source.table) AS source_table",
            "if(op IS NULL, '', get_json_object(coalesce(after, before), '$.id')) AS row_key",
            "coalesce(op, 'u') AS op",
            "coalesce(source.ts_ms, ts_ms) AS ts_ms",
            "before AS before_image",
            "after AS after_image",
        )
        .filter("ts_ms IS NOT NULL")
    )
