"""Tests for sigma clipping, sessionization, co-occurrence and connected components against brute-force results."""

import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import expr

from millwatch.algorithms import co_occurrence
from millwatch.algorithms.clipping import SigmaClipConfig, clip_outliers
from millwatch.algorithms.co_occurrence import find_linked_members
from millwatch.algorithms.components import find_component_roots
from millwatch.algorithms.sessions import aggregate_partial_sessions
from tests.building import make_df
from tests.comparing import assert_same_rows


def reference_sigma_clip(samples: list[float], max_passes: int) -> tuple:
    retained, passes = samples, 0
    while True:
        mean, stddev = statistics.fmean(retained), max(
            statistics.pstdev(retained), 0.01
        )
        inliers = [
            value for value in retained if abs(value - mean) <= 3 * stddev + 0.000001
        ]
        if passes == max_passes or inliers == retained:
            return len(samples), len(retained), passes, mean, stddev
        retained, passes = inliers, passes + 1


@pytest.mark.parametrize("max_values_in_task", [1000, 20])
def test_single_task_and_distributed_clipping_match_reference(
    spark, max_values_in_task
):
    rng = random.Random(5)
    noise = [round(rng.gauss(50, 2), 1) for _ in range(300)]
    series = {
        "cut short": noise + [10.0**power for power in range(2, 9)],
        "settles": [*map(float, range(40)), -999.0],
        "stuck": [7.0] * 30 + [7.02],
        "single": [1.0],
    }
    df = make_df(
        spark,
        "key string, value double",
        [(key, value) for key in series for value in series[key]],
    )
    result_df = clip_outliers(
        df, ["key"], SigmaClipConfig(max_passes=3), max_values_in_task
    )
    assert_same_rows(
        result_df,
        [(key, *reference_sigma_clip(samples, 3)) for key, samples in series.items()],
    )


def test_session_ends_only_when_max_gap_is_exceeded(spark):
    df = make_df(
        spark,
        "key string, time bigint",
        [("a", time) for time in (-10, 0, 0, 10, 21, 22, 32, 43)],
    )
    partial_sessions_df = aggregate_partial_sessions(
        df, ["key"], "time", 10, ["count(*) AS size"]
    )
    assert_same_rows(
        partial_sessions_df.groupBy("session_start").sum("size"),
        [(-10, 4), (21, 3), (43, 1)],
    )


def test_connected_components_resolve_long_chains(spark):
    chain = random.Random(6).sample(range(100), 100)
    edges_df = make_df(
        spark,
        "one bigint, other bigint",
        [*itertools.pairwise(chain), (201, 200), (200, 201), (300, 300)],
    )
    assert_same_rows(
        find_component_roots(edges_df),
        [*[(node, 0) for node in range(1, 100)], (201, 200)],
    )


@pytest.mark.parametrize("block_members", [1000, 7])
def test_links_match_all_pairs_comparison(spark, block_members):
    rng = random.Random(7)
    occurrences = {
        (i % 2, f"m{i}"): {0, *rng.sample(range(25), rng.randrange(6))}
        for i in range(70)
    }
    occurrences |= {(0, f"twin{i}"): {0, 30, 31} for i in range(20)} | {
        (2, "alone"): {1, 2, 3}
    }
    neighbors = {
        node: {
            other
            for other in occurrences
            if other != node
            and other[0] == node[0]
            and len(occurrences[node] & occurrences[other]) >= 3
        }
        for node in occurrences
    }
    roots = {node: node for node in occurrences}
    for _ in occurrences:
        roots = {
            node: min(roots[other] for other in {node, *neighbors[node]})
            for node in occurrences
        }

    rows = [
        (*node, occasion)
        for node, occasions in occurrences.items()
        for occasion in occasions
    ]
    linked_df = find_linked_members(
        make_df(spark, "group bigint, member string, occasion bigint", rows * 2),
        3,
        block_members,
    )
    assert_same_rows(
        linked_df,
        [(*node, len(neighbors[node]), roots[node][1]) for node in occurrences],
    )


def test_large_group_of_small_cliques_is_linked_exactly_without_enumerating_pairs(
    spark, monkeypatch
):
    captured_dfs = []
    original_block_meetings = co_occurrence.block_meetings

    def spy_block_meetings(occurrences_df, min_shared):
        captured_dfs.append(original_block_meetings(occurrences_df, min_shared))
        return captured_dfs[-1]

    monkeypatch.setattr(co_occurrence, "block_meetings", spy_block_meetings)
    # Each clique has ten members and ten occasions. Each member misses a different occasion, so every pair shares eight.
    offsets_df = (
        spark.range(50_000)
        .selectExpr("id", "explode(sequence(0, 9)) AS turn")
        .filter("turn <> id % 10")
    )
    df = offsets_df.selectExpr(
        "1 AS group",
        "format_string('%05d', id) AS member",
        "id - id % 10 + turn AS occasion",
    )
    linked_df = find_linked_members(df, 3)
    assert_same_rows(
        linked_df.groupBy("link_count", expr("root = left(member, 4) || '0'")).count(),
        [(9, True, 50_000)],
    )
    assert captured_dfs[0].count() < 60_000
