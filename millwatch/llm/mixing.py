"""Mix sources to target weights in fixed-length blocks of words, using only DataFrame functions.

Each source's documents are concatenated and split into blocks. Every output shard samples its block counts per source
from a multinomial distribution. A source's draws are numbered across shards, a pseudorandom permutation maps each
number to a block index, and the blocks are joined on that index. No step collects a whole source into one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from millwatch.algorithms.joins import join_dimension
from millwatch.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    string_or_empty,
    replace_text,
    row_key,
    join_source_rows,
    words,
)
from millwatch.llm.offsets import (
    join_ranges,
    exclusive_prefix_sum,
    estimate_task_count,
    with_exclusive_prefix_sums,
)
from millwatch.sources.scratch import materialize

# The sources table (one row per source) is ranked in one task and broadcast, so a corpus with more is rejected.
MAX_SOURCES = 1_000_000

SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class MixConfig:
    """The mix has `volume` times the corpus word count, and uses no word more than `max_epochs` times."""

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 128
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `sources` holds each source's `source_size` and `target` in words. `placed` holds each document's `size` and its
    `start` offset within its source. `slots` maps each `shard` and `slot` to a `source_rank`, `block` and `epoch`.
    """

    docs: DataFrame
    recipe: MixConfig
    sources: DataFrame
    placed: DataFrame
    slots: DataFrame

    def spans(self) -> DataFrame:
        """Return the document spans in each slot: `n_words` words starting at the 0-based `first_word`."""
        return self._cut_at_blocks(self.placed).join(
            self.slots, ["source_rank", "block"]
        )

    def usage(self) -> DataFrame:
        """Return one row per document: `doc_id`, `size`, `source_size`, `target`, `taken` (in words) and `source`."""
        join_keys = ["row_key", "start"]
        sampled_counts = (
            self.spans().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        joined = join_dimension(
            self.placed.join(sampled_counts, join_keys, "left"),
            self.sources,
            ["source_rank"],
        )
        return joined.selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the mix as blocks: `shard`, `slot`, `source` and `words`. Only a source's last block may be short."""
        texts = (
            join_source_rows(self.placed, self.docs)
            .withColumn("words", words(col("row.text")))
            .drop("row")
        )
        span = expr("struct(start, slice(words, first_word + 1, n_words) AS words)")
        packed = (
            self._cut_at_blocks(texts)
            .groupBy("source_rank", "block")
            .agg(collect_list(span).alias("pieces"))
        )
        sampled = join_dimension(
            packed.join(self.slots, ["source_rank", "block"]),
            self.sources,
            ["source_rank"],
        )
        return sampled.selectExpr(
            "shard", "slot", "source", "flatten(sort_array(pieces).words) AS words"
        )

    def documents(self) -> DataFrame:
        """Return the mix as documents: one row per sampled document and epoch, with the words sampled in that epoch."""
        grouped_spans = self.spans().groupBy("row_key", "start", "size", "epoch")
        sampled = grouped_spans.agg(
            expr("sort_array(collect_list(struct(first_word, n_words))) AS spans"),
            expr("sum(n_words) AS taken"),
        )
        spaced_words = regexp_extract_all(
            "row.text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        texts = join_source_rows(sampled, self.docs).withColumn(
            "words", when(expr("taken < size"), spaced_words)
        )
        excerpt = "array_join(flatten(transform(spans, span -> slice(words, span.first_word + 1, span.n_words))), '')"
        return replace_text(texts, expr(f"if(words IS NULL, row.text, {excerpt})"))

    def _cut_at_blocks(self, doc_offsets: DataFrame) -> DataFrame:
        block_size = self.recipe.block_words
        block_ids = expr(
            f"explode(sequence(start div {block_size}, (start + size - 1) div {block_size}))"
        )
        start = f"greatest(block * {block_size} - start, 0)"
        end = f"least((block + 1) * {block_size} - start, size)"
        span_columns = {"first_word": expr(start), "n_words": expr(f"{end} - {start}")}
        return (
            doc_offsets.filter("size > 0")
            .withColumn("block", block_ids)
            .withColumns(span_columns)
        )


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    weight_map = create_map(
        *[
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        ]
    )
    return coalesce(
        try_element_at(weight_map.cast("map<string, double>"), col("source")),
        lit(default),
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to the sources in name order."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix. `weight` is an expression over `source`, `source_size` and `source_rank` (0-based, by name).

    Targets are capped at `max_epochs`, and the excess is redistributed to other sources by weight. Each source ends up
    within two blocks of its target. Null sources are grouped together and ranked last; a null or negative weight counts
    as zero. A document without words has size 0 and is never sampled. Duplicate rows are separate documents. The result
    depends only on the rows and the seed.
    """
    word_count = regexp_count(string_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = materialize(
        docs.select(
            row_key(),
            col(source_col).cast("string").alias("source"),
            word_count.alias("size"),
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if source_sizes.count() > MAX_SOURCES:
        raise ValueError(
            f"{source_col} has more than {MAX_SOURCES} values; mix by a coarser column"
        )
    sources = materialize(
        _compute_quotas(_compute_targets(source_sizes, weight, config), config)
    )
    slots = _fill_slots(sources, config, estimate_task_count(docs))
    return MixPlan(
        docs, config, sources, _place(doc_sizes, sources, config.seed), slots
    )


def _compute_targets(
    source_sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute target word counts by water-filling. Sources saturate in order of cap-to-weight ratio. Each source's
    candidate level assumes all earlier sources are saturated, and the final level is the maximum of these.
    """
    ranked = source_sizes.withColumn(
        "source_rank", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    cap = (col("source_size") * config.max_epochs).cast("double")
    weighted = ranked.withColumns(
        {"weight": greatest(weight.cast("double"), lit(0.0)), "cap": cap}
    )
    global_window = Window.partitionBy()
    order_by = [try_divide("cap", "weight").asc_nulls_last(), "source_rank"]
    remaining_words = config.volume * F.sum("source_size").over(
        global_window
    ) - exclusive_prefix_sum("cap", order_by)
    remaining_weight = F.sum("weight").over(global_window) - exclusive_prefix_sum(
        "weight", order_by
    )
    levels = weighted.withColumn(
        "level", when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return levels.withColumn("target", least("cap", level * col("weight"))).drop(
        "cap", "level"
    )


def _compute_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's number of `blocks`, the slot `quota` that meets its target, and its starting word offset."""
    num_blocks = expr(
        f"(source_size + {config.block_words - 1}) div {config.block_words}"
    )
    quota = expr("bigint(round(nvl(try_divide(target, source_size), 0) * blocks))")
    with_quotas = targets.withColumn("blocks", num_blocks).withColumn("quota", quota)
    return with_quotas.withColumn(
        "source_start", exclusive_prefix_sum("source_size", ["source_rank"])
    )


def _place(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    join_key = to_json(array("source")).alias("name")
    ranks = sources.select(join_key, "source_rank", "source_start")
    ranked = join_dimension(
        doc_sizes.select(join_key, "row_key", "size"), ranks, ["name"]
    ).drop("name")
    order_by = ["source_rank", xxhash64("row_key", lit(seed)), "row_key"]
    with_offsets = with_exclusive_prefix_sums(
        ranked, order_by, estimate_task_count(doc_sizes), start=col("size")
    )
    return with_offsets.selectExpr(
        "row_key", "source_rank", "start - source_start AS start", "size"
    )


def _fill_slots(
    sources: DataFrame, config: MixConfig, num_partitions: int
) -> DataFrame:
    """Assign a source, block and epoch to each slot.

    Slots are generated from a small table of counts, so `num_partitions` must be based on the corpus size instead.
    """
    num_slots = sources.agg(F.sum("quota")).first()[0] or 0
    counts = materialize(
        _sample_multinomial_counts(
            sources.sparkSession.range(0, num_slots, 1, num_partitions),
            num_slots,
            sources,
            config,
        )
    )
    draws = _enforce_quotas(counts, sources, num_partitions).repartition(
        num_partitions, "shard"
    )
    with_block_counts = draws.join(
        broadcast(sources.select("source_rank", "blocks")), "source_rank"
    )
    with_epochs = with_block_counts.withColumn("epoch", expr("draw div blocks"))
    keyed = with_epochs.withColumn(
        "key", xxhash64(lit(config.seed), "source_rank", "epoch")
    )
    block = permute_index(col("draw") % col("blocks"), col("blocks"), col("key"))
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("key", "draw"), "source_rank", "draw"
    )
    slot = row_number().over(shard_window) - 1
    return materialize(
        keyed.select(
            "shard", slot.alias("slot"), "source_rank", block.alias("block"), "epoch"
        )
    )


def _sample_multinomial_counts(
    slot_ids: DataFrame, num_slots: int, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Sample a source for each slot in proportion to its quota, and return the `count` per shard and source."""
    sample_expr = f"pmod(xxhash64({config.seed}, id), {max(num_slots, 1)}) AS ticket"
    samples = slot_ids.selectExpr(f"id div {config.shard_blocks} AS shard", sample_expr)
    draws = join_ranges(
        samples,
        "ticket",
        _with_contiguous_ranges(sources.select("source_rank", "quota"), "quota"),
        num_slots,
    )
    return draws.groupBy("shard", "source_rank").count()


def _enforce_quotas(
    counts: DataFrame, sources: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per slot, with its `shard`, `source_rank` and `draw` index within that source.

    Random sampling puts some sources over quota, which could exceed `max_epochs`. Their surplus slots are reassigned to
    sources that are under quota.
    """
    totals = counts.groupBy("source_rank").agg(F.sum("count").alias("drawn"))
    quota_usage = (
        sources.join(totals, "source_rank", "left")
        .fillna({"drawn": 0})
        .select("source_rank", "quota", "drawn")
    )
    rebalance_columns = {
        "first_draw": exclusive_prefix_sum("drawn", ["source_rank"]),
        "first_spare": exclusive_prefix_sum(
            expr("greatest(drawn - quota, 0)"), ["source_rank"]
        ),
        "lacking": expr("greatest(quota - drawn, 0)"),
    }
    quota_usage = materialize(quota_usage.withColumns(rebalance_columns))
    with_offsets = with_exclusive_prefix_sums(
        counts, ["source_rank", "shard"], num_partitions, earlier=col("count")
    )
    draw_indices = expr(
        "explode(sequence(earlier - first_draw, earlier - first_draw + count - 1))"
    )
    draws = with_offsets.join(broadcast(quota_usage), "source_rank").withColumn(
        "draw", draw_indices
    )

    surplus = draws.filter("draw >= quota").selectExpr(
        "shard", "first_spare + draw - quota AS spare"
    )
    reassigned = join_ranges(
        surplus,
        "spare",
        _with_contiguous_ranges(quota_usage, "lacking"),
        quota_usage.agg(F.sum("lacking")).first()[0] or 0,
    )
    within_quota = draws.filter("draw < quota").select("shard", "source_rank", "draw")
    return within_quota.unionByName(
        reassigned.selectExpr(
            "shard", "source_rank", "drawn + spare - range_start AS draw"
        )
    )


def _with_contiguous_ranges(sources: DataFrame, length_col: str) -> DataFrame:
    start = exclusive_prefix_sum(length_col, ["source_rank"])
    return sources.withColumns(
        {"range_start": start, "range_end": start + col(length_col)}
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a pseudorandom permutation of 0 to `size` - 1, seeded by `key`, using swap-or-not (Hoang et al., 2012).

    Each round pairs every index with a partner, and a hash bit shared by the pair decides whether they swap.
    """

    def swap_or_not(current: Column, round_index: Column) -> Column:
        partner = pmod(
            shiftrightunsigned(xxhash64(key, round_index), 1) - current, size
        )
        return when(
            xxhash64(key, round_index, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(lit(list(range(SHUFFLE_ROUNDS))), index, swap_or_not)
