"""Decode JSON payloads into typed rows. Supports both batch and streaming DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, isnull, reverse, when

from millwatch.functions.json_fields import (
    get_document,
    field,
    is_scalar,
    member_keys,
    parse,
    cast_field,
)
from millwatch.schemas import ALERT_FIELDS, ALERT_KEYS, READING_FIELDS

# Validation rules for decoded readings, keyed by rejection reason.
READING_REQUIREMENTS = {
    "not_an_object": "document IS NOT NULL",
    "no_asset": "asset_id IS NOT NULL",
    "no_metric": "metric_name IS NOT NULL",
    "no_value": "value IS NOT NULL",
    "no_time": "event_ts IS NOT NULL",
}

# Validation rules for decoded alerts, keyed by rejection reason.
ALERT_REQUIREMENTS = {
    "not_an_object": "document IS NOT NULL",
    "no_asset": "asset_id IS NOT NULL",
    "no_rule": "rule_id IS NOT NULL",
}


def with_json_document(
    df: DataFrame, keys: Iterable[str] | None = None, text: str = "payload"
) -> DataFrame:
    """Parse the `text` column into `document` with the given `keys` (default: all), or null if not a JSON object."""
    # A single-row explode stops the optimizer from inlining the parse expression into every downstream filter.
    parsed = df.withColumn("document", explode(array(parse(text, keys))))
    return parsed.withColumn("document", get_document("document"))


def with_json_fields(
    df: DataFrame,
    fields: dict[str, str],
    keys: dict[str, str] | None = None,
    text: str = "payload",
) -> DataFrame:
    """Add `document` and one column per field, null where the key is missing or has the wrong JSON type.

    `fields` maps column names to types, and `keys` maps them to JSON keys when the names differ. For duplicate JSON
    keys, the last occurrence is used.
    """
    keys = {name: keys[name] if keys else name for name in fields}
    columns = {
        name: cast_field(field("document", keys[name]), data_type)
        for name, data_type in fields.items()
    }
    return with_json_document(df, keys.values(), text).withColumns(columns)


def with_alert_fields(
    messages: DataFrame, field_names: Iterable[str] = ALERT_FIELDS
) -> DataFrame:
    return with_json_fields(
        messages, {name: ALERT_FIELDS[name] for name in field_names}, ALERT_KEYS
    )


def decode_strictly(
    messages: DataFrame, fields: dict[str, str], keys: dict[str, str] | None = None
) -> DataFrame:
    """Add the decoded fields and a `status`: 'ok', 'empty', 'malformed' (not an object) or 'wrong_type'.

    Fields may be missing or null. Any type mismatch rejects the message and sets all of its fields to null.
    """
    raw_fields = {
        name: field("document", keys[name] if keys else name) for name in fields
    }
    has_type_mismatch = " OR ".join(
        f"({name} IS NULL AND {raw} IS NOT NULL)" for name, raw in raw_fields.items()
    )
    status = (
        when(expr("payload IS NULL OR payload = ''"), "empty")
        .when(isnull("document"), "malformed")
        .when(expr(has_type_mismatch), "wrong_type")
        .otherwise("ok")
    )
    decoded = (
        with_json_fields(messages, fields, keys)
        .withColumn("status", status)
        .drop("document")
    )
    return decoded.withColumns(
        {name: expr(f"if(status = 'ok', {name}, NULL)") for name in fields}
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    return decode_strictly(messages, READING_FIELDS)


def decode_alerts(messages: DataFrame) -> DataFrame:
    return decode_strictly(messages, ALERT_FIELDS, ALERT_KEYS)


def with_scalar_document(messages: DataFrame) -> DataFrame:
    """Add `document`, keeping the last occurrence of each top-level key if its value is a string, number or boolean."""
    indexed_values = (
        "transform(map_values(document), (content, place) -> struct(place, content))"
    )
    members = f"sort_array(zip_with({member_keys('document')}, {indexed_values}, (key, sent) -> struct(key, sent)))"
    is_last_and_scalar = f"NOT one.key <=> get(members, place + 1).key AND {is_scalar('one.key', 'one.sent.content')}"
    entries = f"transform(filter(members, (one, place) -> {is_last_and_scalar}), one -> struct(one.key, one.sent.content))"
    sorted_members = with_json_document(messages).withColumn("members", expr(members))
    return sorted_members.withColumn(
        "document", expr(f"explode(array(map_from_entries({entries})))")
    ).drop("members")


def extract_scalar_attributes(messages: DataFrame) -> DataFrame:
    """Explode each message into one row for every top-level key with a string, number or boolean value.

    `attribute` holds the key, and exactly one of `string_value`, `number_value` and `boolean_value` is set. For
    duplicate keys, the last occurrence is used.
    """
    entries = (
        with_json_document(messages)
        .withColumn("keys_from_last", reverse(expr(member_keys("document"))))
        .selectExpr(
            "*", "posexplode(reverse(map_values(document))) AS (position, content)"
        )
        .withColumn("key", expr("keys_from_last[position]"))
        .filter(
            f"array_position(keys_from_last, key) = position + 1 AND {is_scalar('key', 'content')}"
        )
    )
    return entries.select(
        *messages.columns,
        cast_field("key", "string").alias("attribute"),
        cast_field("content", "string").alias("string_value"),
        cast_field("content", "double").alias("number_value"),
        cast_field("content", "boolean").alias("boolean_value"),
    )
