"""The quality rules, against plain loops and hand-worked rows."""

from collections import Counter

from pyspark.sql.functions import collect_list

from millwatch.llm.line_quality import (
    START_BITS,
    QualityThresholds,
    clean,
    evaluate_quality,
)
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    add_clashing_columns,
    split_words,
)

STATISTICS_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_edge_case_statistics_match_reference(odd_docs):
    expected = [
        (doc_id, *reference_statistics(text))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(evaluate_quality(odd_docs).select(*STATISTICS_COLUMNS), expected)


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    trigram_hashes = spark.range(400_000).selectExpr(
        "id", f"shiftleft(xxhash64(string(id), 'a', 'b'), {START_BITS}) AS hash"
    )
    id_a, id_b = (
        trigram_hashes.groupBy("hash")
        .agg(collect_list("id").alias("ids"))
        .filter("size(ids) = 2")
        .first()
        .ids
    )
    rows = [
        (1, f"{id_a} a b {id_b} a b", None),
        (2, f"{id_a} a b {id_b} a b {id_a} a b", None),
    ]
    assert values(
        evaluate_quality(documents(spark, rows)), "n_repeat_words", "doc_id"
    ) == [0, 6]


def test_removes_boilerplate_per_host_and_drops_documents_left_too_short(spark):
    boilerplate = make_prose(999, 30, 30)
    thresholds = QualityThresholds(line_documents=3)
    boilerplate_variant = "  " + boilerplate.replace(" ", " \t").replace("k", "K")
    rows = [
        (doc_id, f"{make_prose(doc_id)}\n\n{boilerplate}", None) for doc_id in range(2)
    ]
    rows += [
        (2, f"{boilerplate_variant}\n{make_prose(2)}", None),
        (3, f"{make_prose(3, 22, 22)}\n{boilerplate}", None),
        rows[0],
    ]
    rows += [
        (doc_id, f"{make_prose(doc_id)}\n{boilerplate}", "at the limit")
        for doc_id in range(10, 13)
    ]
    rows += [(doc_id, make_prose(20), "copies") for doc_id in range(20, 26)]
    docs = add_clashing_columns(documents(spark, rows))

    cleaned = clean(docs, limits=thresholds)
    expected_texts = [(doc_id, make_prose(doc_id) + "\n") for doc_id in (0, 0, 1)] + [
        (2, make_prose(2)),
        *(row[:2] for row in rows[5:]),
    ]
    assert cleaned.dtypes == docs.dtypes
    expected = [(doc_id, text, len(text), "mine") for doc_id, text in expected_texts]
    assert_same_rows(cleaned.select("doc_id", "text", "n_chars", "kept"), expected)


def test_boilerplate_line_must_also_exceed_per_host_percent_threshold(spark):
    rows = [
        (doc_id, f"{make_prose(doc_id)}\n{'rare' if doc_id < 4 else 'common'}", "host")
        for doc_id in range(10)
    ]
    verdicts = evaluate_quality(
        documents(spark, rows),
        limits=QualityThresholds(line_documents=1, line_percent=40),
    )
    assert values(verdicts, "removed_lines", "doc_id") == [[]] * 4 + [[4]] * 6


def test_preserves_columns_of_any_type(spark):
    docs = spark.sql(
        "SELECT 1 AS doc_id, 'a b' AS text, NULL AS source, NULL AS n_chars, map('a', 1) AS lines"
    )
    assert (
        clean(docs, limits=QualityThresholds(min_words=1)).collect() == docs.collect()
    )


def test_empty_input_produces_empty_output(no_docs):
    assert clean(no_docs).collect() == []
