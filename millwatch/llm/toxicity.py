"""Toxicity scoring with a subsequence-kernel support vector machine, which is robust to gaps and inserted characters.

The model is fitted on a bounded sample of labelled documents. It then scores every sentence of every text map-side,
with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    xxhash64,
)

from millwatch.llm import sentence_svm
from millwatch.llm.documents import string_or_empty
from millwatch.llm.offsets import exclusive_prefix_sum
from millwatch.llm.sentence_svm import SentenceModel
from millwatch.llm.sentences import Sentences
from millwatch.llm.workers import WordCache, WorkerSingleton, map_texts
from millwatch.sources.sizes import repartition_if_small

# About 180 MB in each Python worker.
MAX_CACHED_WORDS = 1_300_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each class's sample is capped at `sample_documents` whole documents and `sample_chars` in total.

    The time to score an uncached word grows with the number of `landmarks`.
    """

    sample_documents: int = 2000
    sample_chars: int = 2_000_000
    landmarks: int = 320
    seed: int = 0


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SentenceModel:
    """Fit a model to the `toxic` column of `labels`, using only the document text as input.

    Null labels and labels without a document are ignored. A document with several labels is toxic if any of them is,
    and duplicate texts count once. If a class has no words to train on, the model always predicts the toxic base rate.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) = 1 AS toxic"))
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    sample = (
        _sample_training_data(docs, doc_labels, config)
        .toArrow()
        .sort_by([("text", "ascending"), ("toxic", "ascending")])
    )
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    class_weights = [
        class_sizes.get(label, 0) / max((is_toxic == label).sum(), 1)
        for label in (False, True)
    ]
    sentences = Sentences.of(sample["text"].combine_chunks())
    return sentence_svm.fit(
        sentences,
        is_toxic,
        np.take(class_weights, is_toxic),
        config.landmarks,
        config.seed,
    )


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Return one row per document with `doc_id` and `score`, the probability that it is toxic.

    A text with no words gets the model's baseline score. Identical texts get identical scores.
    """
    worker_state = WorkerSingleton(docs.sparkSession, _with_score_cache, model)

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        (worker_model, cache), sentences = worker_state.get(), Sentences.of(texts)
        return [
            pa.array(
                worker_model.probabilities(
                    sentences, np.array(cache.of(sentences.vocabulary)), len(texts)
                )
            )
        ]

    return map_texts(
        repartition_if_small(docs.select("doc_id", "text"), "doc_id"),
        "text",
        score_batch,
        "score double",
    )


def _with_score_cache(model: SentenceModel) -> tuple[SentenceModel, WordCache]:
    return model, WordCache(
        lambda words: model.word_scores(words).tolist(), MAX_CACHED_WORDS
    )


def _sample_training_data(
    docs: DataFrame, doc_labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    hashed_labels = doc_labels.withColumn("draw", xxhash64("doc_id", lit(config.seed)))
    toxic, non_toxic = (
        hashed_labels.filter(predicate).orderBy("draw").limit(config.sample_documents)
        for predicate in ("toxic", "NOT toxic")
    )
    sampled = docs.select("doc_id", "text").join(
        broadcast(toxic.union(non_toxic)), "doc_id"
    )
    distinct_texts = sampled.groupBy(
        make_valid_utf8(string_or_empty()).alias("text"), "toxic"
    ).agg(F.min("draw").alias("draw"))
    eligible = distinct_texts.withColumn("chars", length("text")).filter(
        col("chars") <= config.sample_chars
    )
    with_running_total = eligible.withColumn(
        "filled",
        col("chars") + exclusive_prefix_sum("chars", ["draw", "text"], ["toxic"]),
    )
    return with_running_total.filter(col("filled") <= config.sample_chars).select(
        "text", "toxic"
    )
