"""From raw documents to token ids: quality rules, exact and near deduplication, mixing and encoding.

Each stage takes `(spark, docs, sf_dir)` and works on all that the stage before it kept. All but the last return the
columns that they were given, whatever those are named. Null texts count as empty, rows with a null or repeated `doc_id`
are documents like any other, and an empty table passes through as an empty one.
"""

from pyspark.sql import DataFrame, SparkSession

from millwatch.llm import exact_dedup, line_quality, mixing, sentence_pieces, simhash
from millwatch.llm.queries import SENTENCEPIECE_MODEL, SOURCE_WEIGHTS
from millwatch.llm.tables import DOCUMENTS
from millwatch.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)
from millwatch.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are empty, short, repetitive or lose too much text."""
    return line_quality.clean(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest `doc_id`. Only one row is kept on ties."""
    return exact_dedup.build_index(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 3) and keep the row with the smallest `doc_id` per cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears at most twice, in full or as its sampled blocks."""
    return mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS)).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row with its SentencePiece `ids` (including EOS), token count and verification digests."""
    return sentence_pieces.compute_digests(
        sentence_pieces.encode(docs, SENTENCEPIECE_MODEL, with_decoded=True)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is written to shared storage as Parquet and read back. Its scratch files are deleted when it ends.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = write_and_read(stage(spark, docs, sf_dir), output_dir)
    return docs
