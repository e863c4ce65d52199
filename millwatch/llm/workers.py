"""Helpers for processing text columns on Python workers in chunks of bounded size."""

import itertools
import os
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from millwatch.llm.documents import string_or_empty

# Target amount of text per function call. Larger documents are never split.
CHUNK_BYTES = 2 * 1024 * 1024

# A cache's size is its entry count or its total characters divided by this, whichever is larger.
MAX_CACHED_WORD_CHARS = 15


class WorkerSingleton:
    """An object that is built lazily, once per Python worker, and reused across tasks along with anything it caches.

    The arguments (e.g. a vocabulary or a fitted model) are broadcast, so their size must not grow with the corpus.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *args):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps((factory, args))}
        )

    def get(self):
        state = self._shared.value
        if "built" not in state:
            factory, args = pickle.loads(state["recipe"])
            state["built"] = factory(*args)
        return state["built"]


class WordCache:
    """Caches the per-word results of `batch_fn`, which takes a list of words. Cleared once it exceeds `capacity` words."""

    def __init__(self, batch_fn: Callable[[list[str]], Iterable], capacity: int):
        self._compute, self._capacity = batch_fn, capacity
        self._known, self._chars = {}, 0

    def of(self, words: Sequence[str]) -> list:
        if max(len(self._known), self._chars // MAX_CACHED_WORD_CHARS) > self._capacity:
            self._known, self._chars = {}, 0
        results = list(map(self._known.get, words))
        missing_indices = [
            index for index, value in enumerate(results) if value is None
        ]
        missing_words = [words[index] for index in missing_indices]
        self._chars += sum(map(len, missing_words))
        for index, word, value in zip(
            missing_indices, missing_words, self._compute(missing_words), strict=True
        ):
            results[index] = self._known[word] = value
        return results


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the driver. Relative paths are resolved against `$TOKENIZER_DIR`, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def map_texts(
    df: DataFrame,
    column: str,
    batch_fn: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace a text column with the columns returned by `batch_fn`, whose schema is given by `result_ddl`.

    `batch_fn` receives non-null, valid UTF-8, about `chunk_bytes` at a time. Row order is preserved. Workers are reused
    across tasks, so unused memory is released to the operating system after each chunk.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(result_ddl)])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, column, chunk_bytes):
                yield pa.record_batch(
                    [*chunk.drop_columns(column).columns, *batch_fn(chunk[column])],
                    schema.names,
                )
                pa.default_memory_pool().release_unused()

    return df.withColumn(column, make_valid_utf8(string_or_empty(column))).mapInArrow(
        process_partition, schema
    )


def _split_batch(
    batch: pa.RecordBatch, column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    cumulative_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy())
    _, chunk_starts = np.unique(cumulative_bytes // chunk_bytes, return_index=True)
    for start, end in itertools.pairwise([*chunk_starts, len(batch)]):
        yield batch.slice(start, end - start)
