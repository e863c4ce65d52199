"""Tests for minimax sharding, compared with a dynamic programming solution over all split points."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from millwatch.llm.documents import string_or_empty
from millwatch.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import documents, make_edge_case_rows


def compute_optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    best = prefix_sums = np.cumsum([0, *sizes])
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def validate_shard_sizes(sharded_rows: list, num_shards: int) -> list[int]:
    """Assert contiguous slots, no split groups and an optimal maximum shard size. Return shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shards_by_body = defaultdict(set)
    group_sizes = Counter()
    shard_sizes = Counter()
    for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot)):
        slots_by_shard[row.shard].append(row.slot)
        shards_by_body[row.body].add(row.shard)
        group_sizes[row.body] += row.size
        shard_sizes[row.shard] += row.size
    assert list(slots_by_shard) == list(range(min(num_shards, len(group_sizes))))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_body.values())
    assert max(shard_sizes.values()) == compute_optimal_max_shard_size(
        list(group_sizes.values()), num_shards
    )
    return list(shard_sizes.values())


def collect_sharded_rows(docs, num_shards: int) -> list:
    return assign_shards(
        docs, num_shards, carry=[string_or_empty().alias("body")]
    ).collect()


def test_assigns_slot_to_every_edge_case_row(odd_docs):
    sharded_rows = collect_sharded_rows(odd_docs, 5)
    validate_shard_sizes(sharded_rows, 5)
    expected = [
        (doc_id, len((text or "").encode()) + 16)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.size) for row in sharded_rows], expected)


@pytest.mark.parametrize("shards", [1, 13])
def test_minimizes_max_shard_size(spark, shards):
    lengths = np.random.default_rng(shards).lognormal(4, 1.2, 1500).astype(int)
    rows = [
        (doc_id, f"{doc_id}{'x' * length}", "any")
        for doc_id, length in enumerate(lengths)
    ]
    sharded_rows = collect_sharded_rows(documents(spark, rows), shards)
    validate_shard_sizes(sharded_rows, shards)
    assert [
        row.doc_id
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ] == list(range(1500))


def test_isolates_oversized_group_and_balances_remaining_shards(at_scale):
    rows = [(doc_id, f"{doc_id % 3 and doc_id:04}", "any") for doc_id in range(900)]
    assert validate_shard_sizes(
        collect_sharded_rows(documents(at_scale, rows), 7), 7
    ) == [300 * 20, *[100 * 20] * 6]


@pytest.mark.parametrize("groups", [3, 9])
def test_no_shard_is_empty_while_another_has_multiple_groups(spark, groups):
    validate_shard_sizes(
        collect_sharded_rows(
            documents(
                spark, [(doc_id, str(doc_id), "any") for doc_id in range(groups)]
            ),
            8,
        ),
        8,
    )


def test_write_shards_writes_each_row_exactly_once(odd_docs, tmp_path):
    write_shards(odd_docs, 3, str(tmp_path / "shards"))
    shards_df = odd_docs.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(shards_df.select("row.*"), odd_docs)
    assert set(values(shards_df, "shard")) == {0, 1, 2}


def test_empty_input_returns_no_rows(no_docs):
    assert collect_sharded_rows(no_docs, 4) == []
