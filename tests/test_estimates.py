"""Tests that approximate results match exact results within their error bounds."""

import bisect

import pytest
from millwatch.jobs.hot_store import sketch_series
from millwatch.plans import sql
from millwatch.plans.aggregates import value_percentiles
from millwatch.plans.clocks import watermark_delay_estimate
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, samples) -> str:
    return odd_dir if request.param == "odd" else samples("sf0.01")


def assert_quantiles(
    estimates: dict[float, float], sorted_values: list[float], rank_error: float
) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    tolerance = rank_error * len(sorted_values) + 1
    for quantile, estimate in estimates.items():
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_value_percentiles_are_within_rank_error(spark, data_dir):
    query = f"""
        SELECT (device_class, metric_name, {sql.utc_date("ingest_ts")}), list(value ORDER BY value) FROM telemetry_raw
        WHERE device_class IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value) GROUP BY ALL"""
    values_by_group = dict(fetch_sql_rows(query, data_dir))
    for row in value_percentiles(spark, data_dir).collect():
        sorted_values = values_by_group.pop(row[:3])
        assert row.reading_count == len(sorted_values)
        assert_quantiles(
            {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}, sorted_values, 0.001
        )
    assert not values_by_group


def test_watermark_delay_percentiles_are_within_rank_error(at_scale, data_dir):
    query = f"""
        SELECT coalesce(device_class, 'UNKNOWN'), list(behind ORDER BY behind)
        FROM (SELECT *, greatest({sql.MAX_PRIOR_EVENT_TIME}, t) - t AS behind FROM {sql.TIMED_READINGS}) GROUP BY ALL"""
    lags_by_class = dict(fetch_sql_rows(query, data_dir))
    for row in watermark_delay_estimate(at_scale, data_dir).collect():
        lags = lags_by_class.pop(row.device_class)
        assert (row.reading_count, row.late_count) == (
            len(lags),
            sum(lag > 5000 for lag in lags),
        )
        assert_quantiles(
            {0.95: row.p95_ms, 0.99: row.p99_ms, 0.999: row.p999_ms}, lags, 0.0002
        )
    assert not lags_by_class
