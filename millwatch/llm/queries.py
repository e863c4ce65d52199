"""Prebuilt queries that each apply one operator to a table in a data directory and return one row per document."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, crc32, format_string

from millwatch.llm import (
    exact_dedup,
    html_text,
    line_quality,
    mixing,
    sentence_pieces,
    sharding,
    simhash,
    token_store,
    toxicity,
)
from millwatch.llm.documents import string_or_empty
from millwatch.llm.tables import DOCUMENTS, LABELS, PAGES
from millwatch.sources.scratch import create_scratch_folder
from millwatch.sources.tables import read_table, read_tables

# Selects a quarter of the documents, whose labels are held out from training for evaluation.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"
TOXICITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40

# Tokenizer files under `$TOKENIZER_DIR`, and the end-of-document token id used in the token store.
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

QUALITY_VERDICTS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, string_split(body, chr(10)) AS raw_lines
    FROM documents
), windows AS (
    SELECT id, unnest(range(len(words) - 2)) AS start,
        unnest(list_zip(words[:-3], words[2:-2], words[3:], true)) AS triple
    FROM docs WHERE len(words) >= 3
), repeats AS (
    SELECT id, count(DISTINCT place) AS n FROM (
        SELECT id, unnest([start, start + 1, start + 2]) AS place
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY id, triple) > 1)
    ) GROUP BY id
), lines AS (
    SELECT *, lower(trim(regexp_replace(raw, '[\x20\x09-\x0D]+', ' ', 'g'), ' ')) AS line
    FROM (
        SELECT id, source, sha256(body) AS digest, unnest(raw_lines) AS raw,
            count(DISTINCT body) OVER (PARTITION BY source) AS host_documents
        FROM docs
    ) WHERE line <> ''
), judged_lines AS (
    SELECT id, count(*) - count(DISTINCT raw) AS n_dup_lines, count(*) FILTER (removed) AS n_removed_lines,
        2 * sum(if(removed, length(line), 0)) > sum(length(line)) AS depleted
    FROM (
        SELECT *,
            count(DISTINCT digest) OVER (PARTITION BY source, line) > greatest(10, host_documents / 100) AS removed
        FROM lines
    ) GROUP BY id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND NOT judged_lines.depleted AS kept, coalesce(depleted, false) AS depleted,
    coalesce(n_removed_lines, 0) AS n_removed_lines
FROM docs LEFT JOIN repeats USING (id) LEFT JOIN judged_lines USING (id)"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained without the holdout labels."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    scores = toxicity.score(
        docs, toxicity.train(docs, labels.filter(f"NOT {HOLDOUT_PREDICATE}"))
    )
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the retained id and size of its exact-duplicate group."""
    return exact_dedup.build_index(read_table(spark, data_dir, DOCUMENTS)).decisions()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the size of the corpus."""
    return mixing.plan_mix(
        read_table(spark, data_dir, DOCUMENTS),
        mixing.round_robin_weights(SOURCE_WEIGHTS),
    ).usage()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, balancing shards by bytes and keeping identical texts together."""
    checksum = crc32(string_or_empty()).alias("text_crc32")
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, DOCUMENTS), NUM_SHARDS, carry=[checksum]
    )
    columns = [
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    ]
    return assignments.selectExpr(*columns)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC, then read them back and return each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, data_dir, DOCUMENTS),
        folder,
        WORD_TOKENIZER,
        EOS_TOKEN_ID,
        by_word=True,
    )
    checksum = arrow_udf(_compute_checksums, "bigint")("ids").alias("ids_crc32")
    return token_store.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, DOCUMENTS), SENTENCEPIECE_MODEL, with_decoded=True
    )
    return sentence_pieces.compute_digests(encoded).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_text.extract(read_table(spark, data_dir, PAGES)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the quality and per-source boilerplate filters."""
    results = line_quality.evaluate_quality(read_table(spark, data_dir, DOCUMENTS))
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removed_count_expr = "bigint(size(removed_lines)) AS n_removed_lines"
    return results.selectExpr(
        "doc_id", *stat_columns, "base_failed", "kept", "depleted", removed_count_expr
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _compute_checksums(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each id list, serialized as little-endian unsigned 32-bit integers."""
    values = ids.values.to_numpy().astype("<u4")
    offsets = ids.offsets.to_numpy()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
