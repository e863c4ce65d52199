"""Tests for the subsequence kernel against a reference implementation, and for the classifier on held-out texts.

The insults and their obfuscated variants are synthetic test data.
"""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millwatch.llm.sentences import Sentences
from millwatch.llm.string_kernel import DECAY, DEGREE, Landmarks
from millwatch.llm.tables import LABELS
from millwatch.llm.toxicity import TrainingConfig, score, train
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    table,
    add_clashing_columns,
)

INSULTS = ["dunderhead", "nitwit", "clodpole", "wretch"]


def make_toxic_text(seed: int, insults: list[str], num_words: int = 80) -> str:
    words = make_prose(seed, num_words).split(" ")
    rng = random.Random(seed)
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    insults_by_doc = {
        doc_id: random.Random(doc_id).sample(INSULTS, 2) for doc_id in range(0, 200, 5)
    }
    docs = documents(
        spark,
        [
            (doc_id, make_toxic_text(doc_id, insults_by_doc.get(doc_id, [])), "any")
            for doc_id in range(200)
        ],
    )
    labels = [(doc_id, None, int(doc_id in insults_by_doc)) for doc_id in range(200)]
    labels += [(0, None, 0), (1, None, None), (None, None, 1), (999, None, 1)]
    return train(
        add_clashing_columns(docs),
        table(spark, LABELS, labels),
        TrainingConfig(sample_documents=120, landmarks=64),
    )


def reference_kernel(left: str, right: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        for subsequence in itertools.combinations(enumerate(f"^{word}$"), 3):
            weights[tuple(char for _, char in subsequence)] += DECAY ** (
                subsequence[2][0] - subsequence[0][0]
            )
        return weights

    left_weights = compute_subsequence_weights(left)
    right_weights = compute_subsequence_weights(right)
    dot_product = sum(
        weight * right_weights[triple] for triple, weight in left_weights.items()
    )
    return (
        dot_product
        / math.hypot(*left_weights.values())
        / math.hypot(*right_weights.values())
    ) ** DEGREE


def test_kernel_and_nystroem_approximation_match_reference():
    landmarks = Landmarks([*INSULTS, "banana", "é"])
    words = ["nitxwit", "wretch", "ananas", "é", "漢字"]
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks.words]
        for word in words
    ]
    assert landmarks.similarities(words) == pytest.approx(np.array(expected), abs=0.01)
    features, landmark_features = (
        landmarks.similarities(batch) @ landmarks.nystroem_map()
        for batch in (words, landmarks.words)
    )
    assert features @ landmark_features.T == pytest.approx(np.array(expected), abs=0.01)


def test_splits_sentences_on_punctuation_and_newlines_and_joins_spaced_letters():
    parsed = Sentences.of(
        pa.array(["A N i t w i t came! Oh\nno", "", "w.r.e.t.c.h " + "on " * 17])
    )
    sentences = [
        " ".join(parsed.vocabulary[word_ids]).strip()
        for word_ids in np.split(parsed.words, parsed.starts[1:])
    ]
    assert sentences == ["anitwit came", "oh", "no", "", "wretch" + " on" * 15, "on on"]
    assert parsed.texts.tolist() == [0, 0, 0, 1, 2, 2]


def test_spaced_letters_are_not_joined_across_lines_or_texts():
    parsed = Sentences.of(pa.array(["a b", "c d\ne f", "g h i j"]))
    assert parsed.vocabulary[parsed.words].tolist() == [*"abcdef", "ghij"]


def test_detects_obfuscated_insults_without_flagging_clean_texts(spark, model):
    obfuscated_insults = [
        ["nitwit", "WRETCH!"],
        ["n i t w i t", "c l o d p o l e"],
        ["n.i.t.w.i.t", "dunder-head"],
        ["dunderxhead", "clodpqole", "wretzch"],
    ]
    toxic_texts = [
        make_toxic_text(1000 + seed, insults)
        for seed, insults in enumerate(obfuscated_insults)
    ]
    toxic_texts.append(f"{make_prose(1, 30_000)} {' '.join(INSULTS)}")
    texts = toxic_texts + [
        make_prose(2000 + seed, 20 + 30 * seed) for seed in range(40)
    ]
    docs = documents(
        spark, [(doc_id, text, "any") for doc_id, text in enumerate(texts)]
    )
    scores = values(score(docs, model), "score", "doc_id")
    assert (
        min(scores[: len(toxic_texts)]) > 0.5 and max(scores[len(toxic_texts) :]) < 0.3
    )


def test_edge_case_scores_depend_only_on_document_text(odd_docs, model):
    def score_single_text(text: str | None) -> float:
        sentences = Sentences.of(pa.array([text or ""]))
        return model.probabilities(
            sentences, model.word_scores(sentences.vocabulary), 1
        ).item()

    expected = [
        (doc_id, score_single_text(text)) for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(score(odd_docs, model), expected)
    assert all(0 <= probability < 0.3 for _, probability in expected)


@pytest.mark.parametrize(
    "flags", [[], [0, 0, 0], [1, 1, 1]], ids=["no labels", "all clean", "all toxic"]
)
def test_predicts_smoothed_prior_with_fewer_than_two_classes(spark, flags):
    docs = documents(
        spark, [(doc_id, make_prose(doc_id), "any") for doc_id in range(4)]
    )
    fitted_model = train(
        docs,
        table(
            spark, LABELS, [(doc_id, None, flag) for doc_id, flag in enumerate(flags)]
        ),
    )
    assert values(score(docs, fitted_model), "score") == pytest.approx(
        [(sum(flags) + 0.1) / (len(flags) + 1)] * 4
    )


def test_empty_input_returns_no_rows(no_docs, model):
    assert score(no_docs, model).collect() == []
