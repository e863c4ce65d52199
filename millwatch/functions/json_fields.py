"""Strictly typed access to the top-level fields of JSON objects.

`from_json` alone is lenient: it coerces `5` to a string and ignores trailing content after the first value. Such
payloads come from misconfigured devices, so a field is only accepted here if its JSON type matches the column type.

To distinguish types in a single parse, every JSON string, including keys, is prefixed with a marker, and all values
are then read as strings: `{"a": "5", "b": 5}` becomes the document `~a -> ~5, ~b -> 5`.

The parser limits the length of keys but not of values. A very long key is therefore stored as a value under an unmarked
key: `{"long": 5}` is parsed as `{"key": "~long", "value": 5}`, and `member_keys` restores it.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    expr,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    substr,
    timestamp_micros,
    when,
)

_MARKER = "~"

# Matches a JSON string. The closing quote is optional so that truncated input is still scanned only once.
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

_LONG_KEY_CHARS = 10_000
_LONG_KEY_PATTERN = rf'(?s)(?<!\\)"{_MARKER}(?:[^"\\]|\\.){{{_LONG_KEY_CHARS}}}+(?:[^"\\]++|\\.)*+"(?=\s*:)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}


def parse(json_col: str, keys: Iterable[str] | None = None) -> Column:
    """Parse a JSON string column, keeping `keys` (all by default). Use `get_document` to extract the object.

    The input is wrapped as the first element of an array. The second is a sentinel with an unmarked key, which no input
    can forge, so finding it at that index proves that the input was exactly one JSON value.
    """
    marked_json = regexp_replace(json_col, _STRING_PATTERN, f'"{_MARKER}$1')
    short_key_json = regexp_replace(marked_json, _LONG_KEY_PATTERN, '"key":$0,"value"')
    normalized_json = when(
        octet_length(json_col) > _LONG_KEY_CHARS, short_key_json
    ).otherwise(marked_json)
    wrapped_json = concat(lit('{"items":['), normalized_json, lit(',{"end":true}]}'))
    item_schema = "map<string, string>"
    if keys is not None:
        item_schema = (
            "struct<"
            + "".join(f"`{_MARKER}{key}`: string, " for key in keys)
            + "end: string>"
        )
    return from_json(
        wrapped_json, f"items array<{item_schema}>, error string", _STRICT_JSON_OPTIONS
    )


def get_document(parsed_col: str) -> Column:
    """Return the parsed object, or null if the input was not exactly one well-formed JSON object."""
    is_valid = (
        f"{parsed_col}.error IS NULL AND get({parsed_col}.items, 1)['end'] IS NOT NULL"
    )
    return expr(f"if({is_valid}, get({parsed_col}.items, 0), NULL)")


def field(document: str, key: str) -> str:
    """Return SQL for a key's raw value, which is null if the key is missing or holds a JSON null."""
    return f"{document}['{_MARKER}{key}']"


def member_keys(document: str) -> str:
    """Return SQL for the marked keys of a fully parsed document, in order. A long key's helper entry has no marker."""
    keys = f"map_keys({document})"
    restored_keys = f"transform({keys}, (key, place) -> if(key = 'value', map_values({document})[place - 1], key))"
    return f"if(array_contains({keys}, 'key'), {restored_keys}, {keys})"


def is_scalar(key: str, raw_value: str) -> str:
    """Return a SQL predicate that checks whether a document member is a JSON string, number or boolean."""
    return f"startswith({key}, '{_MARKER}') AND NOT startswith({raw_value}, '{{') AND NOT startswith({raw_value}, '[')"


def cast_field(raw_value: str | Column, data_type: str) -> Column:
    """Cast a raw field value (Column or SQL) to `data_type`; null if the JSON type differs or the value does not fit.

    Timestamps must be encoded as integer epoch microseconds.
    """
    raw_value = expr(raw_value) if isinstance(raw_value, str) else raw_value
    if data_type == "string":
        return when(raw_value.startswith(_MARKER), substr(raw_value, lit(2)))
    if data_type == "boolean":
        return when(raw_value == "true", True).when(raw_value == "false", False)
    if data_type == "timestamp":
        return timestamp_micros(cast_field(raw_value, "bigint"))
    # The parser renders a number that overflows a double as "Infinity", including the quotes.
    return when(
        ~raw_value.startswith(_MARKER), btrim(raw_value, lit('"')).try_cast(data_type)
    )


def has_key(json_col: str, key: str) -> str:
    """Return a SQL predicate that checks whether a JSON object has `key`, even with a null value. Reparses the JSON."""
    return f"array_contains(json_object_keys({json_col}), '{key}')"
