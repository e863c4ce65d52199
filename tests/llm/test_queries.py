"""Tests for the built-in queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from millwatch.llm import queries
from millwatch.llm.workers import read_tokenizer_file
from millwatch.sources.scratch import materialize
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    add_clashing_columns,
)
from tests.llm.test_simhash import reference_duplicate_groups

SQL_BY_QUERY = {
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.quality_verdicts: queries.QUALITY_VERDICTS_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus(odd_docs, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    odd_docs.write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


@pytest.fixture
def sample_corpus(samples) -> str:
    return samples("sf0.01")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_corpus, query):
    assert (
        assert_matches_sql(
            query(spark, sample_corpus), SQL_BY_QUERY[query], sample_corpus
        )
        > 0
    )


def test_toxicity_f1_meets_threshold_on_held_out_documents(spark, sample_corpus):
    labels = dict(fetch_sql_rows("SELECT doc_id, toxic FROM labels", sample_corpus))
    scores = queries.toxicity_scores(spark, sample_corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.7
    )


def test_page_texts_match_article_blocks(spark, sample_corpus):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</h1>|<p>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = fetch_sql_rows("SELECT page_id, url, html FROM pages", sample_corpus)
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(queries.page_texts(spark, sample_corpus), expected)


def test_token_checksums_match_reference_tokenizer(spark, odd_corpus):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(queries.WORD_TOKENIZER))
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, ids in encoded_docs
    ]
    assert_same_rows(queries.stored_tokens(spark, odd_corpus).drop("start"), expected)


def test_piece_digests_match_sentencepiece_round_trip(spark, odd_corpus):
    tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )
    encoded_docs = [
        (doc_id, tokenizer.encode(text or "", add_eos=True))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded_docs
    ]
    assert_same_rows(queries.piece_round_trip(spark, odd_corpus), expected)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, odd_corpus):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in reference_duplicate_groups(
            make_edge_case_rows()
        )[0]
    ]
    assert_same_rows(queries.near_duplicates(spark, odd_corpus), expected)


def test_shards_include_text_checksums(spark, odd_corpus):
    expected = [
        (doc_id, zlib.crc32((text or "").encode()), "bytes", None)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(
        queries.balanced_shards(spark, odd_corpus).drop("size", "shard", "slot"),
        expected,
    )


def test_each_pipeline_stage_takes_effect_and_preserves_columns(spark):
    base_text = make_prose(500, 4000)
    extra_rows = [
        (500, base_text, "a"),
        (501, base_text, "b"),
        (502, f"{base_text} more", "a"),
        (503, "too short", "a"),
    ]
    docs, id_counts_by_stage = (
        add_clashing_columns(documents(spark, make_edge_case_rows() + extra_rows)),
        [],
    )
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert [filtered[doc_id] for doc_id in (9, 500, 501, 502, 503, -7)] == [
        3,
        1,
        1,
        1,
        0,
        0,
    ]
    assert filtered - exact_deduped == {5: 1, 200: 1, None: 1, 9: 2, 500: 1}
    assert exact_deduped - near_deduped == {502: 1}
    assert (
        mixed == encoded
        and mixed.keys() <= near_deduped.keys()
        and mixed <= near_deduped + near_deduped
    )


def test_pipeline_handles_empty_input(no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(no_docs.sparkSession, str(tmp_path)).collect() == []
