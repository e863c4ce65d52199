"""The gap-weighted subsequence kernel (Lodhi et al., 2002), between words and a fixed set of landmark words.

Two words are similar if they share ordered triples of characters, contiguous or not. Each skipped character only
scales a triple's weight by `DECAY`, so a word remains similar to spellings with gaps or inserted characters.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

SUBSEQUENCE_LENGTH = 3
DECAY = 0.7

# Cosine similarity is raised to this power, so that the many weak matches in a text contribute little in total.
DEGREE = 3

# Longer words are compared as overlapping windows of this length, which together cover the whole word.
WINDOW_LETTERS = 18
WINDOW_STEP = 10

# Unit vectors are quantized at this scale, which makes their dot products exact and independent of summation order.
QUANTIZATION_SCALE = 2048

WORDS_PER_BATCH = 128
CODE_POINT_BITS = 21


class Landmarks:
    """Reference words for the kernel, and the Nystroem feature map that they span (Williams and Seeger, 2001)."""

    def __init__(self, words: Sequence[str]):
        self.words = list(dict.fromkeys(word[:WINDOW_LETTERS] for word in words))
        frames = []
        for landmark_id, word in enumerate(self.words):
            (codes,), weights = _encode_subsequences(
                code_points := _to_code_points([word])
            )
            frames.append(
                pd.DataFrame(
                    {
                        "triple": codes,
                        "landmark": landmark_id,
                        "weight": weights / _compute_kernel_norms(code_points),
                    }
                )
            )
        postings = (
            pd.concat(frames).groupby(["triple", "landmark"], as_index=False).sum()
        )
        self._listed_triples, self._triples = pd.factorize(postings["triple"])
        self._listed_landmarks = postings["landmark"].to_numpy()
        self._listed_weights = _quantize(postings["weight"].to_numpy())

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, with values from 0 to 1. An empty word gets all zeros."""
        kernel_matrix = np.zeros((len(words), len(self.words)), np.float32)
        for word_indices, code_points in _group_windows_by_length(words):
            values = functools.reduce(
                np.multiply, [self._cosines(code_points)] * DEGREE
            )
            word_indices = np.array(word_indices)
            if len(set(word_indices.tolist())) == len(word_indices):
                kernel_matrix[word_indices] = np.maximum(
                    kernel_matrix[word_indices], values
                )
            else:
                np.maximum.at(kernel_matrix, word_indices, values)
        return kernel_matrix

    def nystroem_map(self) -> np.ndarray:
        """Return the matrix that projects similarities to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        return (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])).astype(
            np.float32
        )

    def _cosines(self, code_points: np.ndarray) -> np.ndarray:
        """Compute cosine similarities in one dense matrix product, using only the triples shared with a landmark."""
        codes, weights = _encode_subsequences(code_points)
        triple_ids = self._triples.get_indexer(codes.ravel()).reshape(codes.shape)
        is_used = np.zeros(len(self._triples) + 1, bool)
        is_used[triple_ids] = is_used[-1] = True
        # Unknown triples have index -1, so they map to an extra last column that is excluded from the product.
        columns = is_used.cumsum() - 1
        flat_indices = (
            columns.take(triple_ids)
            + (columns[-1] + 1) * np.arange(len(code_points))[:, None]
        )
        vectors = np.zeros((len(code_points), columns[-1] + 1), np.float32)
        np.add.at(
            vectors.ravel(),
            flat_indices.ravel(),
            _quantize(weights / _compute_kernel_norms(code_points)[:, None]).ravel(),
        )
        return vectors[:, :-1] @ self._landmark_vectors(is_used[:-1], columns)

    def _landmark_vectors(self, is_used: np.ndarray, columns: np.ndarray) -> np.ndarray:
        posting_ids = np.flatnonzero(is_used.take(self._listed_triples))
        vectors = np.zeros((columns[-1], len(self.words)), np.float32)
        vectors[
            columns[self._listed_triples[posting_ids]],
            self._listed_landmarks[posting_ids],
        ] = self._listed_weights[posting_ids]
        return vectors


def _quantize(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights * QUANTIZATION_SCALE) / QUANTIZATION_SCALE


def _split_into_windows(word: str) -> list[str]:
    starts = range(0, len(word) - WINDOW_LETTERS + WINDOW_STEP, WINDOW_STEP)
    return [word[start : start + WINDOW_LETTERS] for start in starts]


def _group_windows_by_length(
    words: Sequence[str],
) -> Iterator[tuple[Sequence[int], np.ndarray]]:
    """Yield batches of equal-length windows as (word indices, code points), sorted so a batch shares many triples."""
    by_length = [[] for _ in range(WINDOW_LETTERS + 1)]
    for word_index, word in enumerate(words):
        for window in (
            [word] if len(word) <= WINDOW_LETTERS else _split_into_windows(word)
        ):
            by_length[len(window)].append((window, word_index))
    for windows in by_length[1:]:
        for batch in itertools.batched(sorted(windows), WORDS_PER_BATCH):
            texts, word_indices = zip(*batch)
            yield word_indices, _to_code_points(texts)


def _to_code_points(words: Sequence[str]) -> np.ndarray:
    """Convert equal-length words to a matrix of code points, adding start and end markers."""
    encoded = f"^{'$^'.join(words)}$".encode("utf-32-le")
    return np.frombuffer(encoded, "<u4").astype(np.int64).reshape(len(words), -1)


def _encode_subsequences(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every triple of each word packed into an integer, along with its gap-decayed weight."""
    position_grids = np.indices(
        [code_points.shape[1]] * SUBSEQUENCE_LENGTH, sparse=True
    )
    positions = np.nonzero(
        math.prod(
            earlier < later for earlier, later in itertools.pairwise(position_grids)
        )
    )
    codes = sum(
        (code_points << CODE_POINT_BITS * slot)[:, indices]
        for slot, indices in enumerate(positions[::-1])
    )
    return codes, (
        DECAY ** (positions[-1] - positions[0] - (SUBSEQUENCE_LENGTH - 1))
    ).astype(np.float32)


def _compute_kernel_norms(code_points: np.ndarray) -> np.ndarray:
    """Compute sqrt(K(word, word)) for each word by dynamic programming over the subsequence length."""
    gaps = (
        np.subtract.outer(
            np.arange(code_points.shape[1]), np.arange(code_points.shape[1])
        )
        - 1
    )
    decays = np.where(gaps >= 0, DECAY**gaps, 0).astype(np.float32)
    suffix_kernel = matches = (
        code_points[:, :, None] == code_points[:, None, :]
    ).astype(np.float32)
    for _ in range(SUBSEQUENCE_LENGTH - 1):
        suffix_kernel = matches * (decays @ suffix_kernel @ decays.T)
    return np.sqrt(suffix_kernel.sum(axis=(1, 2)))
