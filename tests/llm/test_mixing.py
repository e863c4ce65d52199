"""Tests for source mixing: targets against an iterative water-filling reference, and blocks against source texts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, transform

from millwatch.llm.mixing import (
    MixConfig,
    plan_mix,
    permute_index,
    weights_by_name,
    round_robin_weights,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_prose, split_words

RECIPE = MixConfig(block_words=16, shard_blocks=100)


@pytest.fixture(scope="module")
def odd_mix(odd_docs):
    return plan_mix(odd_docs, round_robin_weights([5, 2, 1]), RECIPE)


@pytest.fixture(scope="module")
def usage(odd_mix):
    return odd_mix.usage().collect()


def reference_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)
    }, {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped.values())
        ) / sum(weights[source] for source in uncapped)
        newly_capped = {
            source: 2.0 * source_sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return {
                source: words_per_weight * weights[source] for source in sources
            } | capped
        capped |= newly_capped


def test_each_source_is_within_two_blocks_of_target(usage):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in make_edge_case_rows():
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], targets[source])
        for doc_id, text, source in make_edge_case_rows()
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 2 * RECIPE.block_words
        for source, target in targets.items()
    )


def test_blocks_and_shards_are_full_and_match_document_words(odd_mix, odd_docs, usage):
    blocks, mixed_docs, slots_by_shard = (
        odd_mix.blocks().collect(),
        odd_mix.documents(),
        defaultdict(list),
    )
    for block in blocks:
        slots_by_shard[block.shard].append(block.slot)
    assert all(
        sorted(slots_by_shard[shard]) == list(range(100))
        for shard in range(len(slots_by_shard) - 1)
    )
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 16).values()
        )
        <= 2
    )

    assert mixed_docs.dtypes == odd_docs.dtypes
    mixed_docs = mixed_docs.collect()
    word_counts = Counter(word for row in mixed_docs for word in split_words(row.text))
    assert word_counts == Counter(word for block in blocks for word in block.words)
    assert word_counts.total() == sum(row.taken for row in usage)
    assert all(
        row.n_chars == len(row.text) and row.taken == "mine" for row in mixed_docs
    )
    assert {text for _, text, _ in make_edge_case_rows() if split_words(text)} <= {
        row.text for row in mixed_docs
    }


def test_mix_is_independent_of_input_partitioning(odd_docs, usage):
    assert_same_rows(
        plan_mix(
            odd_docs.repartition(3), round_robin_weights([5, 2, 1]), RECIPE
        ).usage(),
        usage,
    )


def test_shard_counts_are_multinomial_and_unweighted_source_is_excluded(spark):
    docs = documents(
        spark,
        [(doc_id, make_prose(doc_id, 1000), "abc"[doc_id % 3]) for doc_id in range(30)],
    )
    mix_plan = plan_mix(
        docs,
        weights_by_name({"a": 3, "b": 1}),
        MixConfig(volume=2 / 3, block_words=1, shard_blocks=100),
    )
    counts = mix_plan.slots.groupBy("shard").agg(
        count_if(col("source_rank") == 0).alias("a")
    )
    mean, variance = counts.agg(F.mean("a"), F.variance("a")).first()
    assert mean == pytest.approx(75) and variance == pytest.approx(
        100 * 0.75 * 0.25, rel=0.35
    )
    assert mix_plan.slots.filter("source_rank = 2").isEmpty()


def test_swap_or_not_permutes_any_size_and_varies_by_key(spark):
    cases = spark.sql(
        "VALUES (1L, 1L), (2L, 1L), (97L, 1L), (97L, 2L) AS cases (size, key)"
    )
    permutation_col = transform(
        expr("sequence(0L, size - 1)"),
        lambda index: permute_index(index, col("size"), col("key")),
    )
    permutations = [row[0] for row in cases.select(permutation_col).collect()]
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for permutation in permutations
    )
    assert sum(a == b for a, b in zip(*permutations[2:])) < 8


def test_empty_input_produces_empty_mix(no_docs):
    mix_plan = plan_mix(no_docs, round_robin_weights([1]))
    assert mix_plan.usage().collect() == mix_plan.documents().collect() == []
