"""Tests for ordered per-key operations, with and without splitting skewed keys into slices."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millwatch.algorithms import skew
from millwatch.algorithms.ordering import Ordering
from millwatch.sources.sizes import estimate_input_bytes, is_small
from tests.building import make_df
from tests.comparing import assert_same_rows, get_query_plan, values
from tests.loops import reference_ewma

SCHEMA = "key string, time bigint, id bigint, value double"
ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return skewed rows sorted by time and id. About half of the hot key's rows share one timestamp."""
    rng = random.Random(1)
    keys = [*["hot"] * 12, *[None] * 3, "", "a", "b"]
    times = sorted(rng.choice([500, rng.randrange(-1000, 1000)]) for _ in range(1500))
    return [
        (rng.choice(keys), time, row_id, float(rng.randrange(100)))
        for row_id, time in enumerate(times)
    ]


def test_only_hot_keys_are_split_and_slice_size_is_bounded(at_scale, rows):
    df = make_df(at_scale, SCHEMA, rows)
    sliced_df = skew.with_slices(
        df, ["key"], ORDER_COLUMNS, skew.find_split_points(df, ["key"], ORDER_COLUMNS)
    )
    sizes_df = sliced_df.groupBy("key", skew.SLICE).count()
    assert max(values(sizes_df, "count")) < len(rows) / 6
    assert sizes_df.filter("key = 'a'").count() == 1


def test_split_point_count_does_not_grow_with_row_count(at_scale):
    split_points = skew.find_split_points(at_scale.range(2_000_000), [], ["id"])
    shuffle_partitions = int(at_scale.conf.get("spark.sql.shuffle.partitions"))
    assert len(split_points) == shuffle_partitions * skew.SLICES_PER_TASK - 1


def test_plan_size_grows_sublinearly_with_split_points(spark):
    def make_sliced_df(split_count: int):
        return skew.with_slices(
            spark.range(30_000),
            [],
            ["id"],
            [(0, 2 * i) for i in range(1, split_count + 1)],
        )

    assert len(get_query_plan(make_sliced_df(15_000))) < 4 * len(
        get_query_plan(make_sliced_df(30))
    )
    assert make_sliced_df(15_000).filter(f"{skew.SLICE} <> id DIV 2").isEmpty()


def test_source_of_unknown_size_is_not_treated_as_small(spark, at_scale, rows):
    assert not is_small(spark.createDataFrame(rows, SCHEMA))
    df = at_scale.createDataFrame(rows, SCHEMA)
    assert estimate_input_bytes(df) is None
    assert skew.find_split_points(df, ["key"], ORDER_COLUMNS)


def test_preceding_matches_builtin_window(either_scale, rows):
    df = make_df(either_scale, SCHEMA, rows)
    max_exprs = {"peak": "if(id % 50 = 7, value, NULL)"}
    sum_exprs = {"total": "if(id % 90 = 3, value, NULL)"}
    window = (
        Window.partitionBy("key")
        .orderBy(*ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        F.max(expr(max_exprs["peak"])).over(window),
        F.sum(expr(sum_exprs["total"])).over(window),
    )
    assert_same_rows(
        Ordering.of(df, ["key"], ORDER_COLUMNS).preceding(df, max_exprs, sum_exprs),
        expected_df,
    )


def test_seed_initializes_running_aggregates(either_scale, rows):
    df = make_df(either_scale, SCHEMA, rows)
    seed_df = make_df(
        either_scale, "key string, ahead bigint", [("hot", 1000), ("absent", 5)]
    )
    counts_df = Ordering.of(df, ["key"], ORDER_COLUMNS).preceding(
        df, sums={"ahead": "1L"}, seed=seed_df
    )
    preceding_counts = values(
        counts_df.filter("key IN ('hot', 'absent')"), "ahead", "id"
    )
    assert preceding_counts == list(
        range(1000, 1000 + sum(key == "hot" for key, *_ in rows))
    )


def test_global_row_numbers_are_contiguous(either_scale, rows):
    df = make_df(either_scale, SCHEMA, rows)
    assert values(
        Ordering.of(df, [], ORDER_COLUMNS).numbered(df, "place"), "place", "id"
    ) == list(range(len(rows)))
