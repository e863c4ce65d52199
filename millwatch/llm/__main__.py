"""Command-line interface for the corpus operators. Every job reads Parquet and writes to a new directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from millwatch.cli import main
from millwatch.llm import (
    chat_trees,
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


def extract_text(
    spark: SparkSession,
    pages: str,
    output: str,
    blocks: html_text.TextDensityConfig = html_text.TextDensityConfig(),
) -> None:
    """Extract the main text from web pages."""
    html_text.extract(spark.read.parquet(pages), blocks).write.parquet(output)


def clean(
    spark: SparkSession,
    docs: str,
    output: str,
    host: str = "source",
    limits: line_quality.QualityThresholds = line_quality.QualityThresholds(),
) -> None:
    """Write the documents that pass the quality rules, without the lines that are boilerplate on their host."""
    line_quality.clean(spark.read.parquet(docs), host, limits).write.parquet(output)


def score_toxicity(
    spark: SparkSession,
    docs: str,
    labels: str,
    output: str,
    training: toxicity.TrainingConfig = toxicity.TrainingConfig(),
) -> None:
    """Train a classifier on the labelled documents and write a toxicity probability for every document."""
    docs_df = spark.read.parquet(docs)
    toxicity.score(
        docs_df, toxicity.train(docs_df, spark.read.parquet(labels), training)
    ).write.parquet(output)


def drop_exact_copies(
    spark: SparkSession,
    docs: str,
    index: str,
    output: str,
    base_index: str | None = None,
) -> None:
    """Deduplicate documents by exact text and write a new index. Texts already in `base_index` are also dropped."""
    existing_index = exact_dedup.HashIndex(spark, base_index) if base_index else None
    exact_dedup.build_index(
        spark.read.parquet(docs), index, existing_index
    ).survivors().write.parquet(output)


def drop_near_copies(
    spark: SparkSession,
    docs: str,
    output: str,
    closeness: simhash.SimHashConfig = simhash.SimHashConfig(),
) -> None:
    """Write one document from each cluster of near-duplicates."""
    simhash.drop_near_duplicates(spark.read.parquet(docs), closeness).write.parquet(
        output
    )


def mix(
    spark: SparkSession,
    docs: str,
    output: str,
    weights: Sequence[str] = (),
    other_weight: float = 1.0,
    recipe: mixing.MixConfig = mixing.MixConfig(),
) -> None:
    """Write blocks of words mixed according to per-source weights, each specified as `source=weight`."""
    source_weights = {
        name: float(weight)
        for name, _, weight in (spec.rpartition("=") for spec in weights)
    }
    weight = mixing.weights_by_name(source_weights, other_weight)
    mixing.plan_mix(spark.read.parquet(docs), weight, recipe).blocks().write.parquet(
        output
    )


def shard(spark: SparkSession, docs: str, output: str, shards: int) -> None:
    """Write the documents as contiguous shards of roughly equal byte size."""
    sharding.write_shards(spark.read.parquet(docs), shards, output)


def encode_pieces(spark: SparkSession, docs: str, model: str, output: str) -> None:
    """Write each document's SentencePiece ids."""
    sentence_pieces.encode(spark.read.parquet(docs), model).write.parquet(output)


def store_tokens(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    output: str,
    end_id: int,
    by_word: bool = False,
    layout: token_store.OrcLayout = token_store.OrcLayout(),
) -> None:
    """Write all token ids as an indexed ORC store."""
    token_store.write_tokens(
        spark.read.parquet(docs), output, tokenizer, end_id, by_word, layout
    )


def format_chats(
    spark: SparkSession,
    turns: str,
    ranks: str,
    output: str,
    tree_tokens: int = chat_trees.MAX_TREE_TOKENS,
) -> None:
    """Write conversations as prefix trees of tokens, with position ids, attention intervals and loss masks."""
    chat_trees.write_trees(
        chat_trees.build_trees(spark.read.parquet(turns), ranks, tree_tokens), output
    )


COMMANDS = {
    "extract-text": extract_text,
    "clean": clean,
    "score-toxicity": score_toxicity,
    "drop-exact-copies": drop_exact_copies,
    "drop-near-copies": drop_near_copies,
    "mix": mix,
    "shard": shard,
    "encode-pieces": encode_pieces,
    "store-tokens": store_tokens,
    "format-chats": format_chats,
}

if __name__ == "__main__":
    main(jobs=COMMANDS)
