"""Tests for exact deduplication with the extendible hash index, against a dict-based reference implementation."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from millwatch.llm.exact_dedup import Directory, HashIndex, build_index
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import documents, make_edge_case_rows, make_prose


def reference_dedup_decisions(rows: list[tuple]) -> list[tuple]:
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, doc_ids[0], len(doc_ids), rank == 0, digest)
            for rank, doc_id in enumerate(doc_ids)
        ]
    return expected


@pytest.mark.parametrize("key_bits", [63, 2], ids=["full keys", "colliding keys"])
def test_deduplicates_edge_case_rows_by_exact_text(odd_docs, key_bits):
    index = build_index(odd_docs, key_bits=key_bits, bucket_bytes=20_000)
    expected = reference_dedup_decisions(make_edge_case_rows())
    assert_same_rows(index.decisions(), expected)
    assert index.survivors().dtypes == odd_docs.dtypes
    assert_same_rows(
        index.survivors().select("doc_id", "kept"),
        [(row[0], "mine") for row in expected if row[3]],
    )


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = Directory(np.zeros(1, np.int64)).grown(
        np.array([9, 9, 1, 1, 1, 1, 1, 1]).repeat(2), capacity=20
    )
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert directory.grown(
        np.array([1, 1, 1, 1, 8, 8, 8, 8]), 20
    ).local_depths.tolist() == [3, 3, 2, 2, 2, 2, 2, 2]


def test_hot_key_is_pre_aggregated_to_few_index_entries(at_scale):
    rows = [(doc_id, make_prose(doc_id % 3 and doc_id), "any") for doc_id in range(600)]
    index = build_index(documents(at_scale, rows), bucket_bytes=50_000)
    assert_same_rows(index.decisions(), reference_dedup_decisions(rows))
    assert max(values(index.entries.groupBy("key").count(), "count")) < 20
    assert index.directory.depth >= 3


def test_incremental_dedup_drops_texts_already_in_base_index(spark, tmp_path):
    build_index(
        documents(spark, [(1, "old", "a"), (2, "other", "a")]), str(tmp_path / "first")
    )
    new_docs = documents(spark, [(5, "old", "b"), (6, "new", "b"), (7, "new", "b")])
    index = build_index(new_docs, base=HashIndex(spark, str(tmp_path / "first")))
    assert_same_rows(
        index.decisions().drop("text_sha256"),
        [(5, 1, 2, False), (6, 7, 2, False), (7, 7, 2, True)],
    )
    assert values(index.survivors(), "doc_id") == [7]


def test_empty_input_produces_empty_index(no_docs):
    index = build_index(no_docs)
    assert index.decisions().collect() == index.survivors().collect() == []
