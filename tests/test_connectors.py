"""Tests for Kafka and JDBC connector options and record conversion. No running server is required."""

import json
from datetime import datetime

import pytest

from millwatch.schemas import (
    BROKER_MESSAGES,
    HEARTBEAT_TABLE,
    ORGANIZATIONS,
    READINGS,
    REGISTRY_CHANGES,
)
from millwatch.sources import jdbc, kafka
from tests.building import T0, make_df, message, to_epoch_micros, reading
from tests.comparing import assert_same_rows, values


def make_kafka_records(spark, *payloads: str | None):
    rows = [
        (2, offset, "site/1/asset/pump/rpm", payload, to_epoch_micros(offset))
        for offset, payload in enumerate(payloads)
    ]
    records = make_df(
        spark,
        "partition int, offset bigint, key string, value string, timestamp timestamp",
        rows,
    )
    return records.withColumns(
        {name: records[name].cast("binary") for name in ("key", "value")}
    )


def test_kafka_url_is_parsed_into_brokers_topic_and_options():
    # The host names are placeholders.
    options = kafka.build_connector_options(
        "kafka://one:9092,two:9092/readings?startingOffsets=earliest", "subscribe"
    )
    assert options.pop("kafka.bootstrap.servers") == "one:9092,two:9092"
    assert options == {"subscribe": "readings", "startingOffsets": "earliest"}
    with pytest.raises(ValueError):
        kafka.build_connector_options("kafka://one:9092", "topic")


def test_kafka_records_are_converted_to_messages_and_readings(spark):
    sent_reading = reading(0, 2.5)
    first_id = 2 << kafka.OFFSET_BITS
    records = make_kafka_records(spark, message(sent_reading)["payload"], None)
    assert (
        values(kafka.as_table(records, BROKER_MESSAGES), "topic")
        == ["site/1/asset/pump/rpm"] * 2
    )
    expected = [
        sent_reading | {"record_id": first_id},
        {"record_id": first_id + 1, "ingest_ts": T0 + 1},
    ]
    assert_same_rows(
        kafka.as_table(records, READINGS), make_df(spark, READINGS, expected)
    )


def test_cdc_envelopes_are_unwrapped_and_tombstones_dropped(spark):
    source = {"table": "sites", "lsn": 8, "ts_ms": T0}
    records = make_kafka_records(
        spark,
        json.dumps({"op": "d", "before": {"id": 3}, "after": None, "source": source}),
        None,
    )
    assert_same_rows(
        kafka.as_table(records, REGISTRY_CHANGES),
        [(8, "sites", "3", "d", T0, '{"id":3}', None)],
    )


def test_heartbeat_is_converted_to_timestamp_only_change(spark):
    records = make_kafka_records(spark, json.dumps({"ts_ms": T0}))
    assert_same_rows(
        kafka.as_table(records, REGISTRY_CHANGES),
        [(-1, HEARTBEAT_TABLE, "", "u", T0, None, None)],
    )


def test_jdbc_rows_are_cast_to_schema_with_utc_timestamps(at_scale):
    schema = "id int, name string, created_at timestamp_ntz"
    source_df = at_scale.createDataFrame([(1, "North", datetime(2025, 3, 24))], schema)
    result_df = jdbc.conform_to_schema(source_df, ORGANIZATIONS)
    assert dict(result_df.dtypes) == ORGANIZATIONS.columns
    assert values(result_df, "unix_millis(created_at)") == [T0]


def test_jdbc_partition_count_is_bounded():
    assert jdbc.get_partition_options(None, None) == {}
    assert [
        jdbc.get_partition_options(1, upper_bound)["numPartitions"]
        for upper_bound in (1, 2_500_000, 10**12)
    ] == [1, 3, 32]
