"""Split an array of texts into sentences of lowercase words, normalizing the most common word obfuscations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentences with more words than this are split into several.
MAX_SENTENCE_WORDS = 16

# A run of at least this many single-character tokens is joined into one word.
MIN_SPACED_LETTERS = 4

VALUES_PER_BATCH = 200_000


@dataclass(frozen=True)
class Sentences:
    """`words` indexes `vocabulary`. `starts` holds each sentence's offset in `words`, and `texts` its text index."""

    vocabulary: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences at line breaks and terminal punctuation, stripping non-letters from words."""
        lines = pc.split_pattern(pc.utf8_lower(texts.cast(pa.large_string())), "\n")
        by_line = pc.utf8_split_whitespace(lines.flatten())
        tokens, line_numbers = _join_spaced_letters(
            by_line.flatten(), pc.list_parent_indices(by_line).to_numpy()
        )
        distinct = tokens.dictionary_encode()
        normalized = pc.replace_substring_regex(
            distinct.dictionary, r"\PL+", ""
        ).dictionary_encode()
        is_end = pc.match_substring_regex(distinct.dictionary, r"[.!?]$").to_numpy(
            zero_copy_only=False
        )

        token_ids = distinct.indices.to_numpy()
        positions = np.arange(len(tokens))
        is_start = (np.diff(line_numbers, prepend=-1) > 0) | np.roll(
            is_end[token_ids], 1
        )
        starts = np.flatnonzero(
            (positions - np.maximum.accumulate(positions * is_start))
            % MAX_SENTENCE_WORDS
            == 0
        )
        vocabulary = normalized.dictionary.to_numpy(zero_copy_only=False)
        text_ids = pc.list_parent_indices(lines).to_numpy()[line_numbers[starts]]
        return cls(
            vocabulary, normalized.indices.to_numpy()[token_ids], starts, text_ids
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.words))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one scalar or vector per vocabulary entry, over the words of each sentence."""
        totals = np.zeros((len(self.starts), *values.shape[1:]), values.dtype)
        lengths = self.lengths
        for offset in range(MAX_SENTENCE_WORDS):
            sentence_indices = np.flatnonzero(lengths > offset)
            for batch in np.array_split(
                sentence_indices, totals.size // VALUES_PER_BATCH + 1
            ):
                totals[batch] += values[self.words[self.starts[batch] + offset]]
        return totals

    def select(self, mask: np.ndarray) -> "Sentences":
        """Filter sentences by a boolean mask, dropping unused vocabulary entries."""
        lengths = self.lengths
        used_ids, words = np.unique(
            self.words[mask.repeat(lengths)], return_inverse=True
        )
        return Sentences(
            self.vocabulary[used_ids],
            words,
            lengths[mask].cumsum() - lengths[mask],
            self.texts[mask],
        )


def _join_spaced_letters(
    tokens: pa.Array, line_numbers: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Join runs of single-character tokens within a line, and return the resulting tokens and their line numbers."""
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    continues_run = (
        is_single_char
        & np.roll(is_single_char, 1)
        & (np.diff(line_numbers, prepend=-1) == 0)
    )
    run_ids = np.cumsum(~continues_run)
    group_starts = np.flatnonzero(
        ~continues_run | (np.bincount(run_ids)[run_ids] < MIN_SPACED_LETTERS)
    )
    groups = pa.LargeListArray.from_arrays(np.append(group_starts, len(tokens)), tokens)
    return (
        pc.binary_join(groups, pa.scalar("", tokens.type)),
        line_numbers[group_starts],
    )
