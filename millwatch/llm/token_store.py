"""ORC storage for token ids, sorted by document.

ORC stores the ids and their list lengths with integer run-length encoding, in stripes that tasks can read in parallel.
A row index and a Bloom filter on `doc_id` let a lookup skip the files, stripes and row groups that cannot contain the
requested documents.

A store has two folders. `tokens` has one file per range partition of documents, and each row records its token offset
within that file. `manifest`, which is written last, records the global token offset at which each file starts.
"""

import itertools
import os
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from millwatch.algorithms.joins import join_dimension
from millwatch.llm.offsets import exclusive_prefix_sum, estimate_task_count
from millwatch.llm.segments import SegmentEncoder
from millwatch.llm.workers import WorkerSingleton, map_texts, read_tokenizer_file

TOKENS_DDL = "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
MANIFEST_DDL = "part int, part_start bigint, documents bigint, tokens bigint, first_id bigint, last_id bigint"

# The letters allowed in plain words, the punctuation that can follow a word, and a sample text used to check that a
# tokenizer encodes words independently.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = ".,;:!?"
PROBE_TEXT = f"One  word,\tthen two.\n\n\nIt's 42;\r\n\x0b\x0cdone!? Cafe\u0301: \u0301e \u03a3\u03a3. {LETTERS} "

TEXTS_PER_BATCH = 1024


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings: stripe size, row index stride and Bloom filter false-positive rate."""

    stripe_bytes: int = 16 * 1024 * 1024
    index_rows: int = 1000
    bloom_error: float = 0.01

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize every document, append `end_id`, and write a new store in ascending `doc_id` order.

    `by_word` encodes each distinct word once, which is many times faster. It requires a tokenizer that drops whitespace
    and splits letters from punctuation, and raises `ValueError` if the tokenizer fails that check on `PROBE_TEXT`.

    An empty text produces only `end_id`. Null document ids sort first, ties are broken by a hash of the text, and
    duplicate rows are preserved. Each document is stored as one row, regardless of its length.
    """
    tokenizer_bytes = read_tokenizer_file(tokenizer_path)
    if by_word and not TextEncoder(tokenizer_bytes).encodes_words_separately():
        raise ValueError("this tokenizer does not encode words separately")
    encoder, next_offset = (
        WorkerSingleton(docs.sparkSession, TextEncoder, tokenizer_bytes),
        0,
    )

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        """Return offsets, token counts and ids. Each task gets a copy of this closure, so `next_offset` is per file."""
        nonlocal next_offset
        ids = encoder.get().encode(texts, end_id, by_word)
        offsets = next_offset + ids.offsets.to_numpy().astype(np.int64)
        next_offset = int(offsets[-1])
        return [pa.array(offsets[:-1]), pa.array(np.diff(offsets)), ids]

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    partitioned = texts.repartitionByRange(
        estimate_task_count(docs), "doc_id", xxhash64("text")
    )
    ordered = partitioned.sortWithinPartitions("doc_id", xxhash64("text")).withColumn(
        "part", spark_partition_id()
    )
    tokens = map_texts(
        ordered,
        "text",
        tokenize_batch,
        "offset bigint, n_tokens bigint, ids array<int>",
    )
    tokens.write.options(**layout.options()).orc(f"{path}/tokens")
    _build_manifest(_read_token_files(docs.sparkSession, path)).write.orc(
        f"{path}/manifest"
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `ids`, optionally filtered to `doc_ids`."""
    tokens = _read_token_files(spark, path)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    part_offsets = (
        spark.read.schema(MANIFEST_DDL)
        .orc(f"{path}/manifest")
        .select("part", "part_start")
    )
    joined = join_dimension(tokens, part_offsets, ["part"])
    return joined.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "ids"
    )


class TextEncoder:
    """Encodes arrays of texts with a serialized `tokenizers` tokenizer, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_bytes: bytes):
        # Spark gives a task one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        is_boundary = np.zeros((256, 256), bool)
        is_boundary[:, list(string.whitespace.encode())] = is_boundary[ord("\n")] = True
        is_boundary[
            np.ix_(list(string.ascii_letters.encode()), list(PUNCTUATION.encode()))
        ] = True
        self._words = SegmentEncoder(is_boundary, self._encode_words)
        self._is_plain = re.compile(f" ?[{LETTERS}]+").fullmatch
        self._spelling = {ord(char): self._spelled(char) for char in f" {LETTERS}"}

    def encode(self, texts: pa.Array, end_id: int, by_word: bool) -> pa.ListArray:
        if by_word:
            return self._words.encode(texts, [end_id])
        return pa.array(
            [[*ids, end_id] for ids in self._encode_each(texts.to_pylist())],
            pa.list_(pa.int32()),
        )

    def encodes_words_separately(self) -> bool:
        original_ids, single_spaced_ids = self._encode_each(
            [PROBE_TEXT, " ".join(PROBE_TEXT.split())]
        )
        return (
            original_ids
            == single_spaced_ids
            == self._words.encode(pa.array([PROBE_TEXT])).values.to_pylist()
        )

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Yield each word's token ids. Plain words are normalised by lookup table and passed directly to the model."""
        plain_matches = list(map(self._is_plain, words))
        tokenize = self._tokenizer.model.tokenize
        fallback_ids = self._encode_each(
            [word for word, is_plain in zip(words, plain_matches) if not is_plain]
        )
        for word, is_plain in zip(words, plain_matches):
            yield (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if is_plain
                else next(fallback_ids)
            )

    def _spelled(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalised = normalizer.normalize_str(char) if normalizer else char
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalised))
            if pre_tokenizer
            else normalised
        )

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        for batch in itertools.batched(texts, TEXTS_PER_BATCH):
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_DDL).orc(f"{path}/tokens")


def _build_manifest(tokens: DataFrame) -> DataFrame:
    """Build one manifest row per file, without reading the `ids` column."""
    aggs = (
        "count(*) AS documents",
        "sum(n_tokens) AS tokens",
        "min(doc_id) AS first_id",
        "max(doc_id) AS last_id",
    )
    return (
        tokens.groupBy("part")
        .agg(*map(expr, aggs))
        .withColumn("part_start", exclusive_prefix_sum("tokens", ["part"]))
    )
