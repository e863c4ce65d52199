"""Tests for physical plans: scan pruning, shuffles, and execution outside the JVM."""

import re

import pytest

from millwatch.constants import DAY_MS
from millwatch.jobs.hot_store import maintain, read_series
from millwatch.operators.condition import get_latest_values
from millwatch.operators.traffic import with_log_positions
from millwatch.plans import aggregates, alerting, clocks, detection, ingestion, registry
from millwatch.schemas import READINGS
from millwatch.sources.tables import read_table
from tests.building import T0
from tests.comparing import get_query_plan


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (clocks.clamp_event_times, 0),
        (detection.threshold_breaches, 0),
        (aggregates.minute_aggregates, 1),
        (ingestion.drop_redeliveries, 1),
    ],
)
def test_large_table_queries_use_minimal_shuffles_and_no_python_udfs(
    at_scale, odd_dir, query, shuffles
):
    operators = extract_operators(get_query_plan(query(at_scale, odd_dir)))
    assert operators.count("Exchange") == shuffles
    assert not [
        operator for operator in operators if re.search("Python|Arrow|Pandas", operator)
    ]


def test_partitioning_by_asset_does_not_recompute_initial_row_numbers(
    at_scale, odd_dir
):
    operators = extract_operators(
        get_query_plan(with_log_positions(read_table(at_scale, odd_dir, READINGS)))
    )
    assert operators.count("Scan") <= 2 and operators.count("Exchange") <= 3


def test_latest_values_avoid_sort_and_prioritize_timestamp_over_record_id(spark):
    rows = [
        ("a", T0, 2**63 - 1, 1.0),
        ("a", T0 + 1, -(2**63), 2.0),
        ("b", -5, -1, 3.0),
        ("b", -5, -2, 4.0),
    ]
    readings_df = spark.createDataFrame(
        rows, "asset_id string, safe_ts bigint, record_id bigint, value double"
    )
    latest_df = get_latest_values(
        readings_df.selectExpr("*", "'vibration' AS metric_name"), "asset_id"
    )
    assert not [
        operator
        for operator in extract_operators(get_query_plan(latest_df))
        if "Sort" in operator
    ]
    assert sorted(latest_df.collect()) == [
        ("a", 2.0, None, None),
        ("b", 3.0, None, None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        alerting.alert_context,
        alerting.outage_suppression,
        detection.vibration_heat_sequences,
        ingestion.heavy_assets,
    ],
)
def test_plans_have_no_cartesian_or_nested_loop_joins(beyond_broadcast, odd_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_query_plan(query(beyond_broadcast, odd_dir))
    )


@pytest.mark.parametrize(
    "query", [alerting.noisiest_assets, ingestion.backlog_next_batches]
)
def test_rank_limit_is_applied_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, odd_dir))
    )


def test_payload_is_parsed_once_despite_field_filters(spark, odd_dir):
    assert (
        get_query_plan(registry.topic_payload_mismatches(spark, odd_dir)).count(
            "from_json("
        )
        == 1
    )


def test_scan_prunes_unused_columns(spark, odd_dir):
    plan = get_query_plan(clocks.clamp_event_times(spark, odd_dir))
    assert (
        "ReadSchema: struct<record_id:bigint,event_ts:bigint,ingest_ts:bigint>" in plan
    )


def test_hot_table_partitions_are_pruned_by_day(spark, odd_dir, tmp_path):
    maintain(spark, odd_dir, str(tmp_path))
    plan = get_query_plan(
        read_series(spark, str(tmp_path), "pump", T0 + 6 * DAY_MS, T0 + 7 * DAY_MS)
    )
    assert re.search(rf"PartitionFilters: .*event_day#\w+ >= {T0 // DAY_MS + 6}", plan)
