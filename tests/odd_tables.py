"""Small edge-case tables covering key skew, ties, nulls, duplicates, and boundary values and time gaps.

All data is synthetic, including the corrupted payloads. Rows arrive in dense bursts, two of which fall
exactly on the batch boundaries when the stream is replayed in three batches.
"""

import json
import math
import random

from millwatch.constants import DAY_MS, HOUR_MS
from tests.building import (
    T0,
    make_alert_message,
    make_asset,
    make_change,
    message,
    to_epoch_micros,
    make_outage,
    reading,
    stored_alert,
)

HOT_ASSET = "velmorra-turbine-main"
REGISTERED_ASSET_IDS = [
    HOT_ASSET,
    "pump",
    "Pump",
    "bay 2,row=b",
    "kühler-第二",
    "fan",
    "idle",
]
SENDER_ASSET_IDS = [*[HOT_ASSET] * 7, *REGISTERED_ASSET_IDS[1:-1], "stranger", "", None]
METRICS = [
    *["vibration", "temperature"] * 6,
    *["pressure", "rpm"] * 3,
    "Temperature",
    "",
    None,
]

SPAN_MS = 9 * DAY_MS
BURST_OFFSETS_MS = [
    HOUR_MS,
    DAY_MS,
    DAY_MS + 2 * HOUR_MS,
    2 * DAY_MS,
    3 * DAY_MS,
    6 * DAY_MS,
    8 * DAY_MS,
    SPAN_MS - HOUR_MS,
]
CLOCK_SKEWS_MS = [
    *[0] * 12,
    -4999,
    -5000,
    -5001,
    -30_000,
    5001,
    -300_000,
    -300_001,
    300_000,
    300_001,
    40 * DAY_MS,
    -T0,
]

METRIC_VALUES = {
    "vibration": [3.0, 4.0, 4.2, 4.5, 4.6, 7.5],
    "temperature": [-8.0, 60.0, 85.0, 85.1, 120.0],
}
FAULTY_VALUES = [None, math.nan, math.inf, -math.inf, -999.0, 0.0]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    readings = _generate_readings(rng, 2400)
    tables = {
        "telemetry_raw": readings + _generate_stuck_readings(),
        "broker_messages": [
            _generate_message(rng, record) for record in _generate_readings(rng, 1200)
        ],
        "organizations": [{"id": 1, "name": "North"}, {"id": 2, "name": "South"}],
        "sites": [_generate_site(rng, site_id) for site_id in range(1, 7)],
        "assets": [_generate_asset(rng, asset_id) for asset_id in REGISTERED_ASSET_IDS],
        "planned_outages": [
            _generate_outage(rng, outage_id) for outage_id in range(60)
        ],
        "registry_changes": _generate_changes(rng),
        "alert_messages": [
            _generate_alert_message(rng, offset_ms)
            for offset_ms in [0, SPAN_MS, *_generate_timestamps(rng, 700)]
        ],
        "alerts_history": [
            _generate_stored_alert(rng, offset_ms)
            for offset_ms in _generate_timestamps(rng, 900)
        ],
        "failure_reports": [
            _generate_failure_report(rng, report_id) for report_id in range(80)
        ],
        **_generate_gateway_tables(rng, readings),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_timestamps(rng: random.Random, count: int) -> list[int]:
    """Generate offsets on a 5-second grid with up to 1 ms of jitter, so many gaps hit or just miss a threshold."""
    return [
        rng.choice(BURST_OFFSETS_MS)
        + 300_000 * rng.randint(-2, 2)
        + 5000 * rng.randint(-7, 7)
        + rng.choice([0, 0, 0, 1, -1])
        for _ in range(count)
    ]


def _generate_readings(rng: random.Random, count: int) -> list[dict]:
    rows = [reading(0), reading(SPAN_MS, asset_id=None)]
    for offset_ms in _generate_timestamps(rng, count):
        asset_id = rng.choice(SENDER_ASSET_IDS)
        metric = rng.choice(METRICS)
        value = rng.choice(METRIC_VALUES.get(metric, [50.0, 1500.0])) + rng.choice(
            [0, round(rng.gauss(0, 1), 2)]
        )
        edge_case_id = rng.choice(
            [None, "17", "a_", "a_1x", "_5", f"a_{10**18}", "a_٣"]
        )
        rows.append(
            reading(
                offset_ms,
                rng.choice(FAULTY_VALUES) if rng.random() < 0.05 else value,
                metric,
                asset_id=asset_id,
                event_id=(
                    edge_case_id
                    if rng.random() < 0.05
                    else f"{asset_id}_{metric}_{rng.randrange(400)}"
                ),
                device_class=rng.choice([*["PUMP"] * 8, "FAN", "", None]),
                event_ts=(
                    None
                    if rng.random() < 0.02
                    else T0 + offset_ms + rng.choice(CLOCK_SKEWS_MS)
                ),
                quality_flag=rng.choice([*[1] * 12, 0, 2, None]),
            )
        )
    for original in [*rng.sample(rows[2:], count // 10), *[rows[2]] * (count // 10)]:
        delay_ms = rng.choice(
            [0, 1, 599_999, 600_000, 1_200_000, rng.randrange(2_000_000)]
        )
        rows.append(
            original
            | {
                "record_id": reading()["record_id"],
                "ingest_ts": original["ingest_ts"] + delay_ms,
            }
        )
    return rows


def _generate_stuck_readings() -> list[dict]:
    values = [
        value
        for value, length in [(2.0, 4), (2.5, 5), (2.0, 400), (3.0, 1), (2.0, 6)]
        for _ in range(length)
    ]
    return [
        reading(5 * DAY_MS + 1000 * second, value, asset_id=HOT_ASSET)
        for second, value in enumerate(values)
    ]


def _generate_message(rng: random.Random, record: dict) -> dict:
    row = message(record)
    edge_case_topics = [
        "site/2/asset/pump/rpm",
        "site//asset//",
        "site/1/asset/fan",
        "Site/1/asset/a/b",
        "site/1/asset/a/b/",
    ]
    topic = rng.choice(edge_case_topics) if rng.random() < 0.1 else row["topic"]
    return row | {
        "topic": topic,
        "payload": _maybe_corrupt_payload(rng, row["payload"]),
    }


def _maybe_corrupt_payload(rng: random.Random, payload: str | None) -> str | None:
    if payload is None or "NaN" in payload or "Infinity" in payload:
        return None
    if rng.random() > 0.15:
        return payload
    fields = json.loads(payload)
    key = rng.choice(list(fields))
    return rng.choice(
        [
            None,
            "",
            "null",
            f"[{payload}]",
            f"{payload} and more",
            payload[: rng.randrange(len(payload))],
            json.dumps(dict(reversed(fields.items())), indent=1, ensure_ascii=False),
            json.dumps(
                {
                    name.upper() if name == key else name: value
                    for name, value in fields.items()
                }
            ),
            json.dumps(
                fields
                | {"site_id": "5", "ok": True, "note": 'say "\\"\n', "more": {key: [1]}}
            ),
            *[
                json.dumps(fields | {key: value})
                for value in (None, str(fields[key]), 7, 2.5, False, [], {})
            ],
        ]
    )


def _generate_site(rng: random.Random, site_id: int) -> dict:
    timezones = [
        "Europe/Berlin",
        "Asia/Kathmandu",
        "America/Chicago",
        "europe/berlin",
        "Mars/Olympus",
        None,
    ]
    return {
        "id": site_id,
        "org_id": rng.choice([1, 1, 2, 3, None]),
        "name": rng.choice(["Mill", "Works", "Yard"]),
        "location": rng.choice(["Dock 4, east", 'the "old" hall\\2', "", None]),
        "timezone": timezones[(site_id - 1) % len(timezones)],
    }


def _generate_asset(rng: random.Random, asset_id: str) -> dict:
    return make_asset(
        asset_id,
        site_id=rng.choice([1, 1, 1, 2, 2, 4, 5, 99, None]),
        temp_threshold=rng.choice([80.0, 85.0, None]),
        vibration_threshold=rng.choice([4.0, 4.5, None]),
        calibration_constant=rng.choice(
            [1.0, 1.0, 1.02, 0.98, None, 1.0 if asset_id == HOT_ASSET else 0.0]
        ),
    )


def _generate_outage(rng: random.Random, outage_id: int) -> dict:
    (start_ms,) = _generate_timestamps(rng, 1)
    duration_ms = rng.choice([-5000, 0, 1, 5000, 5000, 10_000, 30_000, 30_000, 300_000])
    row = make_outage(
        start_ms,
        start_ms + duration_ms,
        id=outage_id,
        asset_id=rng.choice(SENDER_ASSET_IDS),
        description="service",
    )
    if row["asset_id"] == "fan":
        row["end_time"] = to_epoch_micros(start_ms + rng.choice([2, 50]) * DAY_MS)
    return row | {"start_time": row["start_time"] + rng.choice([0, 0, 500])}


def _generate_changes(rng: random.Random) -> list[dict]:
    row_factories = {
        "assets": lambda: _generate_asset(rng, rng.choice(SENDER_ASSET_IDS[:-1])),
        "sites": lambda: _generate_site(rng, rng.choice([1, 2, 3, 99])),
        "organizations": lambda: {
            "id": rng.randint(1, 3),
            "name": rng.choice(["North", "West"]),
        },
        "planned_outages": lambda: _generate_outage(rng, rng.randrange(70)),
        "Assets": lambda: _generate_asset(rng, "pump"),
    }
    rows = []
    for offset_ms in _generate_timestamps(rng, 300):
        table = rng.choices(list(row_factories), [10, 2, 1, 4, 1])[0]
        row = make_change(
            offset_ms, rng.choice("uuuuucd"), row_factories[table](), table
        )
        rows.append(
            row | {"after_image": _maybe_corrupt_payload(rng, row["after_image"])}
        )
    return rows + rng.sample(rows, 30)


def _generate_alert_message(rng: random.Random, offset_ms: int) -> dict:
    row = make_alert_message(
        offset_ms,
        assetId=rng.choice(SENDER_ASSET_IDS),
        ruleId=rng.choice(["HEAT", "HEAT", "HEAT", "heat", None]),
        metricName=rng.choice(["temperature", None]),
        severity=rng.choice(["WARNING", None]),
        triggeredValue=rng.choice([90, 91.5, None, "92"]),
        timestamp=T0 + offset_ms + rng.choice([0, 0, 0, -5000, -DAY_MS]),
    )
    return row | {"payload": _maybe_corrupt_payload(rng, row["payload"])}


def _generate_stored_alert(rng: random.Random, offset_ms: int) -> dict:
    return stored_alert(
        asset_id=rng.choice(SENDER_ASSET_IDS),
        rule_id=rng.choice(["HEAT", "HEAT", "HEAT", "heat", "SHAKE"]),
        metric_name=rng.choice(["temperature", "vibration", None]),
        severity=rng.choice(["WARNING", None]),
        event_timestamp=to_epoch_micros(offset_ms) + rng.choice([0, 0, 400, 999]),
    )


def _generate_failure_report(rng: random.Random, report_id: int) -> dict:
    offset_ms = rng.choice(
        [*BURST_OFFSETS_MS, *_generate_timestamps(rng, 8)]
    ) + rng.choice([0, 17 * HOUR_MS // 2, 48 * HOUR_MS])
    return {
        "report_id": report_id,
        "asset_id": rng.choice(SENDER_ASSET_IDS),
        "failed_at": to_epoch_micros(offset_ms) if report_id % 20 else None,
    }


def _generate_gateway_tables(
    rng: random.Random, ingested_readings: list[dict]
) -> dict[str, list[dict]]:
    queue = []
    acks = [{"gateway_id": "unknown", "queue_id": 1, "acked_at": T0}]
    for queue_id, record in enumerate(
        [*rng.sample(ingested_readings, 150), *_generate_readings(rng, 400)]
    ):
        gateway = rng.choice(["busy", "busy", "busy", "busy", "Busy", "done"])
        queue.append(
            _generate_message(rng, record)
            | {"gateway_id": gateway, "id": queue_id, "created_at": record["ingest_ts"]}
        )
        if gateway == "done" or rng.random() < 0.3:
            acks += [
                {"gateway_id": gateway, "queue_id": queue_id, "acked_at": T0 + delay_ms}
                for delay_ms in range(2)
            ]
    return {"gateway_queue": queue + rng.sample(queue, 60), "gateway_acks": acks}
