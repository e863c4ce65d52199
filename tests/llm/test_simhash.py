"""Tests for SimHash fingerprints and the grid join, compared with a brute-force all-pairs search."""

import itertools
import random
import re

import pyarrow as pa
import pytest
import xxhash

from millwatch.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_edges,
)
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import documents, make_edge_case_rows, make_prose, split_words


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_similar_pairs(fingerprints: set[int], limit: int) -> list[tuple]:
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= limit
    ]


def find_connected_components(
    fingerprints: set[int], edges: list[tuple]
) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in fingerprints}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def reference_duplicate_groups(rows: list[tuple]) -> tuple[list[tuple], list]:
    """Return the expected rows and the document ID retained from each connected component."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    distinct = {value for _, value in fingerprints}
    groups = find_connected_components(distinct, find_similar_pairs(distinct, 3))
    min_doc_ids = {
        group: min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups.values()
    }
    return [
        (doc_id, value, min_doc_ids[groups[value]]) for doc_id, value in fingerprints
    ], list(min_doc_ids.values())


def test_fingerprints_and_deduplicates_edge_case_rows(odd_docs):
    expected, retained_ids = reference_duplicate_groups(make_edge_case_rows())
    assert_same_rows(group_near_duplicates(odd_docs), expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(doc_id, "mine") for doc_id in retained_ids],
    )


def test_groups_chain_of_small_edits_transitively(at_scale):
    rows = [
        (100 - step, make_prose(1, 3000)[: -12 * step - 1], "any") for step in range(40)
    ] + [(0, make_prose(2, 3000), "any")]
    expected, _ = reference_duplicate_groups(rows)
    assert_same_rows(group_near_duplicates(documents(at_scale, rows)), expected)
    assert len({row[2] for row in expected}) < 5 < len({row[1] for row in expected})


@pytest.mark.parametrize(
    "closeness",
    [
        SimHashConfig(),
        SimHashConfig(tile_residents=3),
        SimHashConfig(max_distance=4, segment_bits=8),
        SimHashConfig(max_distance=1),
    ],
    ids=["default", "crowded cells", "long segments", "one bit"],
)
def test_grid_join_components_match_brute_force(spark, closeness):
    rng = random.Random(7)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(600):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = set(
        map(signed, hashes + [hashes[5] ^ low_bits for low_bits in range(256)])
    )
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)})), closeness
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_similar_pairs(fingerprints, closeness.max_distance)
    )


def test_tile_can_span_multiple_batches(at_scale):
    fingerprints = {low_bits * 0b10101 << 20 for low_bits in range(300)}
    fingerprints_df = at_scale.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    edges = find_spanning_edges(
        fingerprints_df, SimHashConfig(segment_bits=16)
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_similar_pairs(fingerprints, 3)
    )


def test_dense_group_does_not_emit_all_pairs(spark):
    edges_df = find_spanning_edges(
        spark.range(1024).toDF("fingerprint"), SimHashConfig()
    )
    assert (
        len(values(edges_df, "one")) < len(find_similar_pairs(set(range(1024)), 3)) / 5
    )


def test_empty_input_returns_no_rows(no_docs):
    assert group_near_duplicates(no_docs).collect() == []
