"""Tests for text wire formats: JSON payloads, topics and line protocol."""

import json
import random
import re

import pytest
from millwatch.functions.topics import topic_matches
from millwatch.operators.decoding import (
    decode_alerts,
    decode_readings,
    extract_scalar_attributes,
)
from millwatch.plans import sql
from millwatch.schemas import READING_FIELDS
from tests.building import make_asset, make_df
from tests.comparing import assert_same_rows, values

MESSAGE_SCHEMA = "message_id bigint, payload string"

# Synthetic payloads grouped by expected decode status. Most are intentionally invalid.
PAYLOADS = {
    "ok": [
        "{}",
        ' {\n "value" : 1 , "asset_id" : null }\t',
        '{"value": -1.5e3, "event_ts": -9223372036854775808, "quality_flag": 2147483647}',
        '{"VALUE": "text", "nested": {"value": "text"}, "end": true, "error": 1}',
        '{"value": "text", "value": 2}',
    ],
    "empty": [None, ""],
    "malformed": [
        " ",
        "null",
        "17",
        '"text"',
        "[]",
        '[{"value": 1}]',
        '{"value": 1',
        '{"asset_id": "cut',
        '{"value": 1} trailing',
        '{"value": 1}{"value": 2}',
        '{"value": 1}, {"end": true}',
        '{"value": 1}]}',
        '{"value": 1,}',
        "{'value': 1}",
        '{"value": NaN}',
        '{"value": 01}',
    ],
    "wrong_type": [
        '{"value": "1.5"}',
        '{"value": "NaN"}',
        '{"value": true}',
        '{"value": [1]}',
        '{"asset_id": 5}',
        '{"asset_id": {"id": "pump"}}',
        '{"event_ts": 1.5}',
        '{"event_ts": "15"}',
        '{"event_ts": 9223372036854775808}',
        '{"quality_flag": 2147483648}',
    ],
}


def test_decoding_assigns_expected_status(spark):
    expected = [
        (payload, status)
        for status, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    decoded = decode_readings(
        make_df(spark, MESSAGE_SCHEMA, [(0, payload) for payload, _ in expected])
    )
    assert_same_rows(decoded.select("payload", "status"), expected)
    assert (
        decoded.filter("status <> 'ok'")
        .dropna(how="all", subset=list(READING_FIELDS))
        .isEmpty()
    )


@pytest.mark.parametrize("ensure_ascii", [True, False])
def test_decoding_preserves_special_characters(spark, ensure_ascii):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices('"\\~{}[],:$1 \n\té第😀', k=rng.randrange(12)))
        for _ in range(300)
    ]
    payloads = [
        json.dumps({text: text, "asset_id": text}, ensure_ascii=ensure_ascii)
        for text in texts
    ]
    assert (
        values(
            decode_readings(make_df(spark, MESSAGE_SCHEMA, enumerate(payloads))),
            "asset_id",
            "message_id",
        )
        == texts
    )


def test_decoding_handles_long_values_keys_numbers_and_deep_nesting(spark):
    text = '"quoted" \\ ' * 100_000
    key = '"~😀' * 60_000
    members = [
        f"{json.dumps(key)} : true",
        f'"deep": {"[" * 1100}{"]" * 1100}',
        f'"digits": 1.{"0" * 1200}',
    ]
    payloads = [
        json.dumps({"asset_id": text}),
        *(f'{{{member}, "asset_id": "pump"}}' for member in members),
    ]
    messages = make_df(spark, MESSAGE_SCHEMA, enumerate(payloads))
    assert_same_rows(
        decode_readings(messages).select("status", "asset_id"),
        [("ok", text), *[("ok", "pump")] * 3],
    )
    extra_attributes = extract_scalar_attributes(messages).filter(
        "attribute <> 'asset_id'"
    )
    expected = [(key, None, True), ("digits", 1.0, None)]
    assert_same_rows(
        extra_attributes.select("attribute", "number_value", "boolean_value"), expected
    )


def test_alert_decoding_uses_camel_case_keys(spark):
    payload = '{"assetId": "pump", "rule_id": "ignored", "triggeredValue": 90, "timestamp": 5}'
    decoded = decode_alerts(make_df(spark, MESSAGE_SCHEMA, [(1, payload)]))
    assert_same_rows(
        decoded.select("asset_id", "rule_id", "triggered_value", "alert_ts"),
        [("pump", None, 90.0, 5)],
    )


def test_extracts_scalar_attributes_using_last_value_of_duplicate_keys(spark):
    payload = '{"a": 1, "a": "2", "b": true, "c": "true", "d": 1, "d": null, "e": [1], "f": {}, "": 2.5, "g": "[x"}'
    attributes = extract_scalar_attributes(
        make_df(spark, MESSAGE_SCHEMA, [(1, payload)])
    ).drop("message_id", "payload")
    string_rows = [
        (key, text, None, None)
        for key, text in [("a", "2"), ("c", "true"), ("g", "[x")]
    ]
    assert_same_rows(
        attributes, [*string_rows, ("b", None, None, True), ("", None, 2.5, None)]
    )


def test_topic_wildcard_matches_exactly_one_level(spark):
    matching = ["site//asset//", "site/1/asset/a b/rpm", "site/1/asset/pump/rpm\n"]
    invalid = [
        "site/1/asset/pump",
        "site/1/asset/pump/rpm/",
        "Site/1/asset/a/b",
        "/site/1/asset/a/b",
        "site/1/a/b/c",
    ]
    topics = make_df(spark, "topic string", zip(matching + invalid))
    assert values(topics.filter(topic_matches("topic")), "topic") == matching
