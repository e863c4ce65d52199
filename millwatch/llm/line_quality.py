"""Quality filtering: remove lines shared by many documents of a host, and drop documents that lose too much text.

Uses only DataFrame functions. The texts are read once for evaluation, and only line hashes are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from millwatch.algorithms.joins import join_dimension
from millwatch.llm.documents import (
    WORD_PATTERN,
    string_or_empty,
    replace_text,
    row_key,
    join_source_rows,
    words,
)
from millwatch.sources.scratch import materialize
from millwatch.sources.sizes import repartition_if_small

SYMBOL_PATTERN = "[#*$%&|<>]"
NGRAM_SIZE = 3
START_BITS = 31


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than `line_documents` documents of a host, and in more than
    `line_percent` of them. A document is flagged `depleted` if boilerplate makes up more than `removed_percent` of its
    characters. It fails the base rules with fewer than `min_words` words, or with more than `repeat_percent` of them
    in repeated 3-grams.
    """

    line_documents: int = 10
    line_percent: float = 1.0
    removed_percent: float = 50.0
    min_words: int = 50
    repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per document with its statistics, the 0-based `removed_lines`, and a `kept` flag.

    Lines are compared in lower case with whitespace collapsed; blank lines are never removed. Documents with identical
    text count once, so duplicates are not all filtered out before deduplication can keep one. Null hosts are grouped
    together. An empty text has no words and fails the base rules. Duplicate rows each get the same result.
    """
    profiles = materialize(_profile_documents(docs, host))
    lines = profiles.select("row_key", "host", inline("lines"))
    removed = join_dimension(
        lines,
        materialize(_find_boilerplate_lines(profiles, limits)),
        ["host", "line"],
        "left_semi",
    )
    removed_by_doc = removed.groupBy("row_key").agg(
        collect_set(struct("number", "chars")).alias("lost")
    )
    joined = profiles.join(removed_by_doc, "row_key", "left").withColumn(
        "lost", coalesce("lost", array())
    )

    too_repetitive = 100 * col("n_repeat_words") > limits.repeat_percent * col(
        "n_words"
    )
    result_columns = {
        "base_failed": (col("n_words") < limits.min_words) | too_repetitive,
        "depleted": 100 * _total("lost.chars")
        > limits.removed_percent * col("line_chars"),
        "removed_lines": sort_array("lost.number"),
    }
    is_kept = expr("NOT base_failed AND NOT depleted")
    temp_columns = ["host", "text_hash", "lines", "line_chars", "lost"]
    return (
        joined.withColumns(result_columns)
        .withColumn("kept", is_kept)
        .drop(*temp_columns)
    )


def clean(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with boilerplate lines removed and other lines unchanged."""
    valid_docs = join_source_rows(
        evaluate_quality(docs, host, limits)
        .filter("kept")
        .select("row_key", "removed_lines"),
        docs,
    )
    with_lines = valid_docs.withColumn("lines", split("row.text", "\n"))
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    return replace_text(
        with_lines,
        expr(
            f"array_join(transform({retained_indices}, number -> lines[number]), '\\n')"
        ),
    )


def _profile_documents(docs: DataFrame, host: str) -> DataFrame:
    """Compute the per-document hashes and statistics used by the quality rules."""
    text = col("text")
    texts = docs.select(
        "doc_id",
        row_key(),
        xxhash64(host).alias("host"),
        string_or_empty().alias("text"),
    )
    tokenized = (
        repartition_if_small(texts, "row_key")
        .withColumn("raw_lines", split(text, "\n"))
        .withColumn(
            "worded_lines", F.filter("raw_lines", lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("words_by_line", transform("raw_lines", words))
        .withColumn("lines", _hash_lines(col("words_by_line")))
        .withColumn("words", flatten("words_by_line"))
        .withColumn("hashed_windows", _hash_ngrams(col("words")))
        .withColumn(
            "windows", _find_candidate_repeats(col("words"), col("hashed_windows"))
        )
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("worded_lines") - size(array_distinct("worded_lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "line_chars": _total("lines.chars"),
    }
    statistics = [count.cast("bigint").alias(name) for name, count in counts.items()]
    return tokenized.select(
        "doc_id",
        "row_key",
        "host",
        xxhash64(text).alias("text_hash"),
        "lines",
        *statistics,
    )


def _hash_lines(words_by_line: Column) -> Column:
    def build_line_struct(line: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            xxhash64(line).alias("line"),
            length(line).alias("chars"),
        )

    normalised = transform(words_by_line, lambda tokens: lower(array_join(tokens, " ")))
    return F.filter(
        transform(normalised, build_line_struct), lambda line: line["chars"] > 0
    )


def _hash_ngrams(tokens: Column) -> Column:
    """Pack each n-gram's hash (high bits) and start index (low bits) into an integer, and sort the results.

    Integers sort much faster than strings.
    """

    def pack_ngram(first_token: Column, start: Column) -> Column:
        next_tokens = [tokens[start + offset] for offset in range(1, NGRAM_SIZE)]
        return shiftleft(xxhash64(first_token, *next_tokens), START_BITS).bitwiseOR(
            start
        )

    first_tokens = F.slice(tokens, 1, greatest(size(tokens) - (NGRAM_SIZE - 1), lit(0)))
    return sort_array(transform(first_tokens, pack_ngram))


def _find_candidate_repeats(tokens: Column, hashed_ngrams: Column) -> Column:
    """Return the n-grams that share a hash, sorted by text so that exact comparison can rule out collisions."""

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << START_BITS) - 1).cast("int")
        ngram = concat_ws(
            " ", *[tokens[start + offset] for offset in range(NGRAM_SIZE)]
        )
        return struct(ngram.alias("words"), start.alias("start"))

    candidates = _keep_duplicates(
        hashed_ngrams, lambda packed: shiftright(packed, START_BITS)
    )
    return sort_array(transform(candidates, unpack_ngram))


def _count_repeated_words(ngrams: Column) -> Column:
    def get_word_positions(ngram: Column) -> Column:
        return array(*[ngram["start"] + offset for offset in range(NGRAM_SIZE)])

    repeated = _keep_duplicates(ngrams, lambda ngram: ngram["words"])
    return size(array_distinct(flatten(transform(repeated, get_word_positions))))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The array must be sorted by `key`."""

    def has_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(get(items, index - 1))) | (
            key(item) == key(get(items, index + 1))
        )

    return F.filter(items, has_duplicate)


def _find_boilerplate_lines(
    profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the (`host`, `line`) pairs above the thresholds. Both counts are aggregated map-side before shuffling."""
    distinct_docs = profiles.select(
        "host", "text_hash", array_distinct("lines.line").alias("lines")
    ).distinct()
    host_counts = profiles.groupBy("host").agg(
        count_distinct("text_hash").alias("host_documents")
    )
    line_counts = (
        distinct_docs.select("host", explode("lines").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    frequent = join_dimension(
        materialize(line_counts.filter(col("count") > limits.line_documents)),
        host_counts,
        ["host"],
    )
    return frequent.filter(
        100 * col("count") > limits.line_percent * col("host_documents")
    ).select("host", "line")


def _total(array_col: str) -> Column:
    return aggregate(array_col, lit(0).cast("bigint"), lambda acc, x: acc + x)
