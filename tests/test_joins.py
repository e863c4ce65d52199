"""Tests for dimension, as-of and interval joins against nested-loop references, covering each join strategy."""

import random

import pytest

from millwatch.algorithms import joins
from millwatch.algorithms.intervals import find_ids_within_intervals, merge_intervals
from millwatch.algorithms.joins import join_as_of, join_dimension
from millwatch.algorithms.trailing import compute_trailing_stats
from millwatch.session import MAX_BROADCAST_BYTES
from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan

FACT_SCHEMA = "key string, time bigint, id bigint"


@pytest.fixture(params=["spark", "at_scale", "beyond_broadcast"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def facts() -> list[tuple]:
    rng = random.Random(2)
    keys = [*["hot"] * 8, *[None] * 4, "", "a", "b", "unknown"]
    return [(rng.choice(keys), rng.randrange(-60, 60), row_id) for row_id in range(600)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_dimension_join_matches_builtin_join(session, facts, how):
    facts_df = make_df(session, FACT_SCHEMA, facts)
    dimension_df = make_df(
        session,
        "key string, label string",
        [("hot", "H"), ("", None), ("a", "A"), (None, "none")],
    )
    assert_same_rows(
        join_dimension(facts_df, dimension_df, ["key"], how),
        facts_df.join(dimension_df, "key", how),
    )


def test_dimension_is_fully_broadcast_only_within_size_limit(
    at_scale, beyond_broadcast, facts
):
    def get_join_plan(session) -> str:
        dimension_df = make_df(
            session, "key string, label string", [("hot", "H"), ("a", "A")]
        )
        return get_query_plan(
            join_dimension(make_df(session, FACT_SCHEMA, facts), dimension_df, ["key"])
        )

    assert "SortMergeJoin" not in get_join_plan(at_scale)
    assert "SortMergeJoin" in get_join_plan(beyond_broadcast)


def test_highly_compressed_dimension_is_measured_once_and_not_broadcast(
    spark, facts, tmp_path
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES.key, str(10**6))
    session.range(200).selectExpr(
        "string(id) AS key", "repeat('x', 10000) AS label"
    ).write.parquet(f"{tmp_path}/wide")

    def has_broadcast_hint() -> bool:
        joined_df = join_dimension(
            make_df(session, FACT_SCHEMA, facts),
            session.read.parquet(f"{tmp_path}/wide"),
            ["key"],
        )
        return (
            "strategy=broadcast"
            in joined_df._jdf.queryExecution().analyzed().toString()
        )

    assert not has_broadcast_hint()
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(joins, "_row_bytes")
        assert not has_broadcast_hint()


def test_as_of_join_finds_latest_version_at_or_before_each_timestamp(session, facts):
    rng = random.Random(3)
    starts = [
        (key, valid_from)
        for key in ("hot", "", "a")
        for valid_from in sorted(rng.sample(range(-50, 50), 30))
    ]
    versions = [
        (key, valid_from, rng.choice([None, 1.0, 2.0])) for key, valid_from in starts
    ]
    expected = []
    for key, time, row_id in facts:
        candidates = [
            version[1:]
            for version in versions
            if version[0] == key and version[1] <= time
        ]
        expected.append(
            (key, time, row_id, *(candidates[-1] if candidates else (None, None)))
        )
    versions_df = make_df(session, "key string, since bigint, factor double", versions)
    assert_same_rows(
        join_as_of(
            make_df(session, FACT_SCHEMA, facts),
            versions_df,
            "key",
            "time",
            "since",
            "id",
        ),
        expected,
    )


def test_as_of_join_handles_long_version_history(at_scale):
    facts_df = at_scale.range(-1, 3_000_010, 997).selectExpr("'hot' AS key", "id")
    versions_df = at_scale.range(0, 3_000_000, 3).selectExpr(
        "'hot' AS key", "id AS since"
    )
    joined_df = join_as_of(facts_df, versions_df, "key", "id", "since", "id")
    assert_same_rows(
        joined_df, facts_df.selectExpr("*", "if(id < 0, NULL, id - id % 3)")
    )


def test_overlapping_or_adjacent_intervals_are_merged(either_scale):
    bounds = [
        (0, 100),
        (10, 20),
        (10, 20),
        (100, 110),
        (111, 120),
        *[(start, start + 1) for start in range(200, 400)],
    ]
    intervals = [("a", row_id, *interval) for row_id, interval in enumerate(bounds)] + [
        ("b", -1, 5, 6)
    ]
    intervals_df = make_df(
        either_scale, "key string, id bigint, start bigint, end bigint", intervals
    )
    merged_df = merge_intervals(intervals_df, "key", "id")
    assert_same_rows(
        merged_df,
        [("a", 0, 110, 4), ("a", 111, 120, 1), ("a", 200, 400, 200), ("b", 5, 6, 1)],
    )


def test_binned_range_join_matches_intervals_of_any_length(session, facts):
    rng = random.Random(4)
    starts = [
        (rng.choice(["hot", "a", None]), rng.randrange(-70, 60)) for _ in range(40)
    ]
    intervals = [
        (key, start, start + rng.choice([1, 3, 4, 10, 11, 45]), start % 7)
        for key, start in starts
    ]
    expected = [
        (row_id,)
        for key, time, row_id in facts
        if key
        and any(
            key == interval_key and start <= time < end and row_id % 7 == day
            for interval_key, start, end, day in intervals
        )
    ]
    intervals_df = make_df(
        session, "key string, start bigint, end bigint, day bigint", intervals
    )
    matched_df = find_ids_within_intervals(
        make_df(session, FACT_SCHEMA, facts),
        intervals_df,
        "key",
        "time",
        "id",
        "id % 7 = day",
        [3, 10],
    )
    assert_same_rows(matched_df, expected)


def test_trailing_stats_include_both_window_bounds(session, facts):
    samples = [(key, time, row_id, float(row_id % 13)) for key, time, row_id in facts]
    points = [
        (key, time) for key in ("hot", "a", "silent") for time in range(-65, 75, 5)
    ]
    expected = []
    for key, time in points:
        window_rows = sorted(
            sample[1:]
            for sample in samples
            if sample[0] == key and time - 10 <= sample[1] <= time
        )
        values = [value for *_, value in window_rows]
        expected.append(
            (
                key,
                time,
                *(
                    (len(values), sum(values), min(values), max(values), values[-1])
                    if values
                    else [None] * 5
                ),
            )
        )
    samples_df = make_df(
        session, "key string, ts bigint, id bigint, value double", samples
    )
    assert_same_rows(
        compute_trailing_stats(
            make_df(session, "key string, ts bigint", points * 2),
            samples_df,
            ["key"],
            10,
        ),
        expected,
    )
