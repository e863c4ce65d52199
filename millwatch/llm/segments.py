"""Tokenize texts by splitting them into segments and caching each segment's token IDs.

Splitting a text between two bytes that the tokenizer never merges does not change its token IDs. The resulting
segments are mostly words, so each distinct segment is encoded once and the rest is vectorized array operations.
"""

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Segment cache size limit per Python worker (about 800,000 words). The cache is cleared once it exceeds this limit.
MEMO_BYTES = 32 * 1024 * 1024


class SegmentEncoder:
    """Tokenizer wrapper that caches token IDs per segment.

    `cuts[a, b]` is true if a text can be split between bytes a and b. `encode` returns the token IDs of each segment.
    """

    def __init__(
        self, cuts: np.ndarray, encode: Callable[[list[str]], Iterable[Sequence[int]]]
    ):
        self._cuts, self._encode = cuts.ravel(), encode
        self._forget()

    def encode(self, texts: pa.Array, end_ids: Sequence[int] = ()) -> pa.ListArray:
        """Return the int32 token IDs of each text, with `end_ids` appended."""
        segments, segment_offsets = self._cut(texts)
        dict_encoded = segments.dictionary_encode()
        data, offsets = _get_bytes_and_offsets(
            self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        id_offsets = offsets[segment_offsets] // 4
        ids = np.insert(
            data.view(np.int32),
            id_offsets[1:].repeat(len(end_ids)),
            list(end_ids) * len(texts),
        )
        return pa.ListArray.from_arrays(
            pa.array(
                id_offsets + len(end_ids) * np.arange(len(id_offsets)), pa.int32()
            ),
            ids,
        )

    def _packed_ids(self, unique_segments: pa.Array) -> pa.Array:
        """Return each segment's token IDs packed as bytes, encoding and caching any uncached segments.

        The cache is stored as two parallel arrays, which use far less memory than a dict.
        """
        if self._known.nbytes + self._packed.nbytes > MEMO_BYTES:
            self._forget()
        match_indices = pc.index_in(self._known, value_set=unique_segments)
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))

        uncached = unique_segments.take(miss_indices)
        packed = pa.array(
            [array("i", ids).tobytes() for ids in self._encode(uncached.to_pylist())],
            pa.large_binary(),
        )
        self._known, self._packed = pa.concat_arrays(
            [self._known, uncached]
        ), pa.concat_arrays([self._packed, packed])
        return self._packed.take(cache_indices)

    def _forget(self) -> None:
        self._known, self._packed = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat, ordered array of segments and return it with per-text offsets.

        The offsets hold the number of segments before each text, followed by the total segment count.
        """
        data, offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return segments, boundaries.searchsorted(offsets)


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a string or binary array and the zero-based byte offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
