"""A sentence-level support vector machine whose margins are calibrated into a probability per text.

The sentence kernel is the sum of the subsequence kernel over all word pairs. The Nyström approximation makes this
a linear model in which a sentence's margin is a sum over its words, so each distinct word is scored only once.

Every sentence of a negative text is negative, but a positive text may have just one positive sentence. Training
therefore alternates between fitting and relabelling the sentences of positive texts (Andrews et al., 2002).
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from millwatch.llm.sentences import Sentences
from millwatch.llm.string_kernel import Landmarks

RELABELLING_ROUNDS = 2
NEWTON_STEPS = 30
COST = 10.0

# Data augmentation: extra training copies of each positive sentence, with a random letter inserted into every word.
OBFUSCATED_COPIES = 2

# Training is seeded with the words and prefixes that appear `CUE_ODDS` times as common in positive as negative texts.
STEM_LENGTHS = range(3, 11)
CUE_ODDS = 30

# Beyond this many toxic words, additional ones have little effect on a text's probability.
CLEAR_OFFENCES = 3
CALIBRATION_RIDGE = 0.5

# Landmarks other than the toxic candidates are selected from this many of the most frequent words.
COMMON_WORDS = 8192

ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class SentenceModel:
    """Linear model in which a sentence's margin is `bias` plus its words' landmark similarities times `weights`."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        scores = np.zeros(len(words))
        for batch in _batch_similar_words(words):
            scores[batch] = np.einsum(
                "wl,l->w",
                self.landmarks.similarities([words[i] for i in batch]),
                self.weights,
            )
        return scores

    def probabilities(
        self, sentences: Sentences, word_scores: np.ndarray, num_texts: int
    ) -> np.ndarray:
        return _sigmoid(
            _calibration_features(sentences, word_scores, self.bias, num_texts)
            @ self.calibration
        )


def fit(
    sentences: Sentences,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_landmarks: int,
    seed: int,
) -> SentenceModel:
    """Fit a model to boolean text-level `labels`, weighting texts by `sample_weights` for probability calibration.

    If either class has no words, return a constant model that predicts the smoothed positive rate.
    """
    has_words = sentences.sums((sentences.vocabulary != "").astype(np.int64)) > 0
    if len(np.unique(labels[sentences.texts[has_words]])) < 2:
        return _constant_model(
            (sample_weights[labels].sum() + 0.1) / (sample_weights.sum() + 1)
        )
    rng = np.random.default_rng(seed)
    in_positive_text = labels[sentences.texts]
    candidates, is_positive = _find_toxic_candidates(sentences, labels)
    landmarks = _choose_landmarks(
        sentences.select(~in_positive_text),
        candidates[: num_landmarks // 2],
        num_landmarks,
    )
    projection = landmarks.nystroem_map()
    word_features = _word_features(sentences, landmarks, projection)
    features = _sentence_features(sentences, word_features)
    for _ in range(RELABELLING_ROUNDS):
        copies = [
            _obfuscate_sentences(sentences.select(is_positive), rng)
            for _ in range(OBFUSCATED_COPIES)
        ]
        augmented_features = [
            _sentence_features(copy, _word_features(copy, landmarks, projection))
            for copy in copies
        ]
        weights = _fit_svm(
            np.vstack([features[is_positive], *augmented_features]),
            features,
            ~in_positive_text,
        )
        margins = features @ weights
        is_positive = (
            in_positive_text
            & has_words
            & (margins >= min(0, margins[in_positive_text & has_words].max()))
        )
    text_features = _calibration_features(
        sentences, word_features @ weights, weights[-1], len(labels)
    )
    return SentenceModel(
        landmarks,
        projection @ weights[:-1],
        weights[-1],
        _fit_logistic_regression(text_features, labels, sample_weights),
    )


def _constant_model(positive_rate: float) -> SentenceModel:
    calibration = np.array([0, 0, 0, 0, np.log(positive_rate / (1 - positive_rate))])
    return SentenceModel(Landmarks(["any"]), np.zeros(1, np.float32), -1.0, calibration)


def _find_toxic_candidates(
    sentences: Sentences, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate toxic words, most frequent first, and a mask of the positive-text sentences containing one.

    A candidate has a stem that is associated with positive texts beyond chance or, if there are too few labels to show
    that, a stem with at least half the highest log-likelihood ratio.
    """
    token_text_ids = sentences.texts.repeat(sentences.lengths)
    vocab_size = len(sentences.vocabulary)
    words, texts = np.divmod(
        np.unique(sentences.words.astype(np.int64) * len(labels) + token_text_ids),
        len(labels),
    )
    pos_counts, neg_counts = (
        np.bincount(words[mask], minlength=vocab_size)
        for mask in (labels[texts], ~labels[texts])
    )
    stem_to_id = defaultdict(itertools.count().__next__)
    pairs = (
        (word_id, stem_to_id[stem])
        for word_id, word in enumerate(sentences.vocabulary)
        for stem in _stems(word)
    )
    word_ids, stem_ids = (
        np.fromiter(itertools.chain.from_iterable(pairs), np.int64).reshape(-1, 2).T
    )
    log_ratios = _log_likelihood_ratios(
        np.bincount(stem_ids, pos_counts[word_ids]),
        np.bincount(stem_ids, neg_counts[word_ids]),
    )
    max_log_ratio = log_ratios[stem_ids[pos_counts[word_ids] > 0]].max()
    is_cue = log_ratios >= min(
        np.log(len(log_ratios)), max_log_ratio - abs(max_log_ratio) / 2
    )

    is_candidate = (
        np.bincount(word_ids[is_cue[stem_ids]], minlength=vocab_size) > 0
    ) & (pos_counts > 0)
    ranked = np.flatnonzero(is_candidate)[
        np.argsort(-pos_counts[is_candidate], stable=True)
    ]
    return sentences.vocabulary[ranked], labels[sentences.texts] & (
        sentences.sums(is_candidate.astype(np.int64)) > 0
    )


def _log_likelihood_ratios(
    pos_counts: np.ndarray, neg_counts: np.ndarray
) -> np.ndarray:
    """Return each stem's log-likelihood ratio of being `CUE_ODDS` times as common in positive texts vs. equally so."""
    positive_rate = pos_counts.sum() / (pos_counts.sum() + neg_counts.sum())
    return pos_counts * np.log(CUE_ODDS) - (pos_counts + neg_counts) * np.log(
        1 + (CUE_ODDS - 1) * positive_rate
    )


def _stems(word: str) -> list[str]:
    return (
        [f"{word}$", *(word[:end] for end in STEM_LENGTHS if end <= len(word))]
        if word
        else []
    )


def _choose_landmarks(
    negatives: Sentences, candidates: np.ndarray, num_landmarks: int
) -> Landmarks:
    """Select the toxic candidates plus the frequent words in negative texts most likely to be confused with them."""
    counts = np.bincount(negatives.words)
    top_ids = np.argsort(-counts, stable=True)[:COMMON_WORDS]
    confusion = (
        Landmarks(candidates).similarities(negatives.vocabulary[top_ids]).max(axis=1)
        ** 2
        * counts[top_ids]
    )
    hard_negatives = filter(
        None, negatives.vocabulary[top_ids[np.argsort(-confusion, stable=True)]]
    )
    return Landmarks(
        list(dict.fromkeys([*candidates, *hard_negatives]))[:num_landmarks]
    )


def _word_features(
    sentences: Sentences, landmarks: Landmarks, projection: np.ndarray
) -> np.ndarray:
    """Compute the Nyström features of the vocabulary, reserving the last column for the bias."""
    features = np.zeros(
        (len(sentences.vocabulary), projection.shape[1] + 1), np.float32
    )
    for batch in _batch_similar_words(sentences.vocabulary):
        features[batch, :-1] = (
            landmarks.similarities(sentences.vocabulary[batch]) @ projection
        )
    return features


def _batch_similar_words(words: Sequence[str]) -> Iterator[list[int]]:
    """Batch word indices sorted by length, then alphabetically, because the kernel is fastest in that order."""
    sorted_indices = sorted(
        sorted(range(len(words)), key=words.__getitem__),
        key=list(map(len, words)).__getitem__,
    )
    return map(list, itertools.batched(sorted_indices, ROWS_PER_BATCH))


def _sentence_features(sentences: Sentences, word_features: np.ndarray) -> np.ndarray:
    features = sentences.sums(word_features)
    features[:, -1] = 1
    return features


def _obfuscate_sentences(sentences: Sentences, rng: np.random.Generator) -> Sentences:
    letters = rng.choice(list("abcdefghijklmnopqrstuvwxyz"), len(sentences.words))
    words = sentences.vocabulary[sentences.words]
    positions = rng.integers(0, [len(word) + 1 for word in words])
    obfuscated = [
        word and word[:pos] + letter + word[pos:]
        for word, pos, letter in zip(words, positions, letters)
    ]
    return Sentences(
        np.array(obfuscated, object),
        np.arange(len(words)),
        sentences.starts,
        sentences.texts,
    )


def _fit_svm(
    positives: np.ndarray, features: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Return the weights minimizing squared hinge loss, using Newton steps on the support vectors (Chapelle, 2007)."""

    def objective(weights: np.ndarray) -> float:
        slacks = np.concatenate(
            [1 - positives @ weights, (1 + features @ weights)[is_negative]]
        ).clip(0)
        return weights @ weights / COST + slacks @ slacks

    weights = np.zeros(features.shape[1], np.float32)
    weights[-1] = -1
    for _ in range(NEWTON_STEPS):
        pos_support = positives[positives @ weights < 1]
        neg_indices = np.flatnonzero(is_negative & (features @ weights > -1))
        hessian = np.eye(len(weights)) / COST + pos_support.T @ pos_support
        rhs = pos_support.sum(axis=0, dtype=np.float64)
        for batch in map(
            features.__getitem__,
            np.array_split(neg_indices, len(neg_indices) // ROWS_PER_BATCH + 1),
        ):
            hessian = hessian + batch.T @ batch
            rhs = rhs - batch.sum(axis=0)
        step = np.linalg.solve(hessian, rhs).astype(np.float32) - weights
        loss = objective(weights)
        candidates = (weights + step / 2**halvings for halvings in range(8))
        next_weights = next(
            (
                candidate
                for candidate in candidates
                if objective(candidate) < loss * (1 - 1e-4)
            ),
            None,
        )
        if next_weights is None:
            break
        weights = next_weights
    return weights


def _calibration_features(
    sentences: Sentences, word_scores: np.ndarray, bias: float, num_texts: int
) -> np.ndarray:
    """Build per-text features from the maximum and total of the rescaled sentence margins, plus an intercept.

    A sentence counts once per word that would make it positive alone, so one false positive word cannot count as many.
    Text length appears only as an interaction with the maximum, since long texts are likelier to score high by chance.
    """
    sentence_scores = ((sentences.sums(word_scores) + bias + 1) / 2).clip(0, 1)
    toxic_counts = sentence_scores * sentences.sums((word_scores + bias).clip(0, 1))
    max_scores = np.zeros(num_texts)
    totals = np.bincount(sentences.texts, toxic_counts, num_texts)
    np.maximum.at(max_scores, sentences.texts, sentence_scores)
    log_lengths = np.log1p(np.bincount(sentences.texts, minlength=num_texts))
    return np.column_stack(
        [
            max_scores,
            totals.clip(max=CLEAR_OFFENCES),
            np.log1p(totals),
            max_scores * log_lengths,
            np.ones(num_texts),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    sample_weights = sample_weights / sample_weights.mean()
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels))
            + CALIBRATION_RIDGE * weights
        )
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features
        weights -= np.linalg.solve(
            hessian + CALIBRATION_RIDGE * np.eye(len(weights)), gradient
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
