"""Test data builders: rows with sensible defaults, DataFrames, data directories and streaming input files."""

import itertools
import json
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from millwatch import schemas
from millwatch.schemas import READING_FIELDS, Table

# Midnight UTC on 24 March 2025. Test times are millisecond offsets from it.
T0 = 1_742_774_400_000

ALL_TABLES = [table for table in vars(schemas).values() if isinstance(table, Table)]

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}

_ids = itertools.count(1)


def reading(
    at: int = 0, value: float | None = 1.0, metric: str | None = "vibration", **columns
) -> dict:
    """Build a reading for asset 'pump' with event and ingest time `at` ms after `T0`. IDs increase with each call."""
    record_id = next(_ids)
    payload = {
        "event_id": f"pump_{metric}_{record_id}",
        "asset_id": "pump",
        "device_class": "PUMP",
        "metric_name": metric,
    }
    payload |= {"value": value, "event_ts": T0 + at, "quality_flag": 1}
    return {"record_id": record_id, **payload, "ingest_ts": T0 + at, **columns}


def message(sent: dict, **columns) -> dict:
    """Wrap the reading `sent` in a broker message."""
    return {
        "message_id": sent["record_id"],
        "topic": f"site/1/asset/{sent['asset_id']}/{sent['metric_name']}",
        "payload": json.dumps({name: sent[name] for name in READING_FIELDS}),
        "ingest_ts": sent["ingest_ts"],
        **columns,
    }


def make_alert_message(at: int = 0, **keys) -> dict:
    alert = {
        "assetId": "pump",
        "ruleId": "HEAT",
        "triggeredValue": 90.0,
        "timestamp": T0 + at,
        **keys,
    }
    return {
        "message_id": next(_ids),
        "payload": json.dumps(alert),
        "ingest_ts": T0 + at,
    }


def stored_alert(at: int = 0, **columns) -> dict:
    return {
        "id": next(_ids),
        "asset_id": "pump",
        "rule_id": "HEAT",
        "event_timestamp": to_epoch_micros(at),
        **columns,
    }


def make_asset(asset_id: str = "pump", **columns) -> dict:
    return {
        "id": asset_id,
        "site_id": 1,
        "name": asset_id.title(),
        "device_class": "PUMP",
        **columns,
    }


def make_outage(start: int, end: int, **columns) -> dict:
    return {
        "id": next(_ids),
        "asset_id": "pump",
        "start_time": to_epoch_micros(start),
        "end_time": to_epoch_micros(end),
        **columns,
    }


def make_change(at: int, op: str, row: dict, table: str = "assets", **columns) -> dict:
    """Build a CDC event that upserts or deletes `row` in a registry table."""
    return {
        "lsn": next(_ids),
        "source_table": table,
        "row_key": str(row["id"]),
        "op": op,
        "ts_ms": T0 + at,
        "before_image": None if op == "c" else json.dumps(row),
        "after_image": None if op == "d" else json.dumps(row),
        **columns,
    }


def to_epoch_micros(at: int) -> int:
    return 1000 * (T0 + at)


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame with the schema of an input table or of a `name type, ...` DDL string."""
    columns = (
        schema.columns
        if isinstance(schema, Table)
        else dict(map(str.split, schema.split(",")))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(
        _to_arrow_table(columns, records, timestamp=pa.timestamp("us", "UTC"))
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every input table to `data_dir` as Parquet and return the path. Tables not in `rows` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            _to_arrow_table(table.columns, rows.pop(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def deliver(input_dir: Path, table: Table, rows: list[dict]) -> str:
    """Write rows to a stream's input directory as a file with a later modification time than all earlier ones."""
    input_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    temp_file = input_dir / "_draft"
    pq.write_table(_to_arrow_table(table.columns, rows), temp_file)
    os.utime(temp_file, (T0 // 1000 + file_index, T0 // 1000 + file_index))
    temp_file.rename(input_dir / f"{file_index}.parquet")
    return str(input_dir)


def _to_arrow_table(
    columns: dict[str, str], rows: list[dict], **type_overrides: pa.DataType
) -> pa.Table:
    schema = pa.schema(
        {
            name: (_ARROW_TYPES | type_overrides)[dtype]
            for name, dtype in columns.items()
        }
    )
    return pa.Table.from_pylist(rows, schema)
