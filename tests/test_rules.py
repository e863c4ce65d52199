"""Boundary-value tests for the platform's business rules, using hand-calculated expected results."""

import math
from millwatch.functions.scores import build_risk_columns, wear_score
from millwatch.operators.enrichment import enrich, enrich_as_of
from millwatch.operators.outages import filter_unmuted_alerts
from millwatch.operators.paging import AlertThrottler
from millwatch.operators.readings import find_missing_counter_ranges, filter_usable
from millwatch.operators.registry import (
    ASSET_STATE_COLUMNS,
    get_effective_states,
    build_state_history,
)
from millwatch.schemas import (
    ALERTS_HISTORY,
    ASSETS,
    PLANNED_OUTAGES,
    READINGS,
    REGISTRY_CHANGES,
)
from tests.building import (
    T0,
    make_asset,
    make_change,
    make_df,
    make_outage,
    reading,
    stored_alert,
)
from tests.comparing import assert_same_rows, values


def test_enrich_uses_defaults_for_unknown_assets_and_nulls_but_preserves_zero(spark):
    assets = [
        make_asset("a", calibration_constant=1.02, temp_threshold=80.0),
        make_asset("b", calibration_constant=0.0),
    ]
    readings_df = make_df(
        spark,
        READINGS,
        [reading(value=50.0, asset_id=asset_id) for asset_id in ("a", "b", "A")],
    )
    enriched_df = enrich(readings_df, make_df(spark, ASSETS, assets))
    assert_same_rows(
        enriched_df.select(
            "asset_id",
            "registered",
            "temp_threshold",
            "vibration_threshold",
            "calibrated_value",
        ),
        [
            ("a", True, 80.0, 4.5, 51.0),
            ("b", True, 85.0, 4.5, 0.0),
            ("A", False, 85.0, 4.5, 50.0),
        ],
    )


def test_change_takes_effect_at_its_timestamp_and_replaces_prior_state(spark):
    changes = [
        make_change(10, "u", make_asset(calibration_constant=9.0)),
        make_change(10, "u", make_asset(calibration_constant=3.0)),
        make_change(20, "u", make_asset()),
        make_change(30, "d", make_asset(calibration_constant=5.0)),
        make_change(40, "c", make_asset(calibration_constant=4.0)),
    ]
    snapshot_df = make_df(spark, ASSETS, [make_asset(calibration_constant=2.0)])
    states_df = get_effective_states(
        build_state_history(
            snapshot_df,
            make_df(spark, REGISTRY_CHANGES, changes * 2),
            ASSETS,
            ASSET_STATE_COLUMNS,
        )
    )
    enriched_df = enrich_as_of(
        filter_usable(make_df(spark, READINGS, map(reading, (9, 10, 20, 30, 40)))),
        states_df,
    )
    actual = values(enriched_df, "struct(registered, calibrated_value)", "safe_ts")
    assert actual == [(True, 2.0), (True, 3.0), (True, 1.0), (False, 1.0), (True, 4.0)]


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    timestamps = [0, 0, 299_999, 300_000, 599_999, 700_000]
    alerts_df = make_df(
        spark,
        "id bigint, time bigint, asset_id string",
        [(*alert, "pump") for alert in enumerate(timestamps)],
    )
    assert values(
        AlertThrottler("time", "id", ["asset_id"]).decide(alerts_df), "page_id", "id"
    ) == [0, 0, 0, 3, 3, 5]


def test_outage_muting_is_start_inclusive_and_end_exclusive(spark):
    outages_df = make_df(
        spark,
        PLANNED_OUTAGES,
        [make_outage(10, 20), make_outage(40, 30), make_outage(0, 99, asset_id=None)],
    )
    alerts_df = make_df(
        spark,
        ALERTS_HISTORY,
        [*map(stored_alert, (9, 10, 19, 20, 35)), stored_alert(15, asset_id=None)],
    )
    unmuted_df = filter_unmuted_alerts(
        alerts_df, outages_df, "unix_micros(event_timestamp)", "id"
    )
    assert values(unmuted_df, f"unix_millis(event_timestamp) - {T0}") == [9, 15, 20, 35]


def test_wear_score_severe_level_is_opt_in(spark):
    readings_df = make_df(
        spark,
        READINGS,
        [
            *[reading(0, value) for value in (3.0, 4.2, 4.3, None)],
            reading(0, 9.0, "rpm"),
        ],
    )
    scored_df = readings_df.select(
        "record_id",
        wear_score().alias("plain"),
        wear_score(with_severe_level=True).alias("graded"),
    )
    assert values(scored_df, "plain", "record_id") == [0.05, 0.85, 0.85, 0.05, 0.05]
    assert values(scored_df, "graded", "record_id") == [0.05, 0.85, 0.98, 0.05, 0.05]


def test_risk_is_high_when_either_threshold_is_exceeded(spark):
    df = make_df(
        spark,
        "vibration double, temperature double",
        [(4.0, 85.0), (4.01, 0.0), (0.0, 85.01)],
    )
    normal = (240.0, 0.02, "OPERATE_NORMAL")
    high_risk = (8.5, 0.94, "SCHEDULE_MAINTENANCE")
    expected = [(4.0, 85.0, *normal), (4.01, 0.0, *high_risk), (0.0, 85.01, *high_risk)]
    assert_same_rows(df.withColumns(build_risk_columns()), expected)


def test_counter_gaps_are_found_across_word_boundaries(spark):
    readings_df = make_df(
        spark,
        READINGS,
        [reading(event_id=f"a_b_{n}") for n in (62, 63, "064", 64, 66, 10**18 - 1)],
    )
    assert_same_rows(
        find_missing_counter_ranges(readings_df),
        [("a_b", 65, 65, 1), ("a_b", 67, 10**18 - 2, 10**18 - 68)],
    )
