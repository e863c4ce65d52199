"""Tests that the segment cache avoids re-encoding and that eviction does not change token IDs."""

import numpy as np
import pyarrow as pa
import pytest

from millwatch.llm import segments

TEXT_BATCHES = [
    ["one two one", "", "two"],
    [""],
    [],
    ["two three é", "one two"],
    ["three"],
]


@pytest.mark.parametrize(
    "memo_bytes, forgets", [(segments.MEMO_BYTES, False), (0, True)]
)
def test_segment_is_reencoded_only_after_cache_eviction(
    monkeypatch, memo_bytes, forgets
):
    monkeypatch.setattr(segments, "MEMO_BYTES", memo_bytes)
    cache_misses = []
    split_before_space = np.zeros((256, 256), bool)
    split_before_space[:, ord(" ")] = True

    def encode_as_bytes(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    encoder = segments.SegmentEncoder(split_before_space, encode_as_bytes)
    for texts in TEXT_BATCHES:
        assert encoder.encode(pa.array(texts, pa.string()), [2]).to_pylist() == [
            [*text.encode(), 2] for text in texts
        ]
    assert (len(cache_misses) > len(set(cache_misses))) == forgets
