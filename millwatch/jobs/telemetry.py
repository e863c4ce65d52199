"""Batch jobs for archived telemetry: decoding, republishing by asset, and bootstrapping the anomaly detector."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from millwatch.algorithms.ewma import Ewma
from millwatch.functions.records import keyed_record
from millwatch.operators import anomalies
from millwatch.operators.decoding import decode_readings
from millwatch.operators.readings import ARRIVAL_ORDER, SERIES_KEYS, filter_usable
from millwatch.operators.traffic import LOG_PARTITIONS, with_log_positions
from millwatch.schemas import BROKER_MESSAGES, READINGS, READING_FIELDS
from millwatch.sources.readings import read_readings
from millwatch.sources.sizes import repartition_if_small
from millwatch.sources.tables import read_table
from millwatch.sources.versioned import VersionedTable


def decode_archive(spark: SparkSession, data_dir: str, decoded: str) -> None:
    """Decode archived broker messages into a table partitioned by `status`. Rejected messages keep their payload."""
    messages = decode_readings(
        repartition_if_small(read_table(spark, data_dir, BROKER_MESSAGES), "message_id")
    )
    output_df = messages.withColumn("payload", expr("if(status = 'ok', NULL, payload)"))
    VersionedTable(spark, decoded, "status").replace(output_df)


def route_by_asset(
    spark: SparkSession, data_dir: str, log: str, partitions: int = LOG_PARTITIONS
) -> None:
    """Republish archived readings as keyed JSON records, partitioned by asset. Each file is sorted by offset."""
    position_columns = ["key_position", "partition_no", "partition_offset"]
    records = (
        with_log_positions(read_table(spark, data_dir, READINGS), partitions)
        .sortWithinPartitions("partition_no", "partition_offset")
        .select(
            "record_id", *keyed_record(READING_FIELDS), *position_columns, "ingest_ts"
        )
    )
    VersionedTable(spark, log, "partition_no").replace(records)


def bootstrap_detector(
    spark: SparkSession, source: str, state: str, detector: Ewma = Ewma()
) -> None:
    """Compute each series' EWMA and variance from a data directory or lake, and save as a stream's initial state."""
    values = filter_usable(read_readings(spark, source)).select(
        *SERIES_KEYS, *ARRIVAL_ORDER, "value"
    )
    VersionedTable(spark, state).replace(
        anomalies.state_of(anomalies.track(values, ARRIVAL_ORDER, detector))
    )
