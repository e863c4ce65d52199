"""Tests for the ORC token store: lossless round trips and data skipping based on file metadata."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from millwatch.llm.queries import WORD_TOKENIZER
from millwatch.llm.token_store import OrcLayout, TextEncoder, read_tokens, write_tokens
from millwatch.llm.workers import read_tokenizer_file
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import make_edge_case_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(read_tokenizer_file(WORD_TOKENIZER))


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_round_trip_matches_tokenizer_with_contiguous_offsets_in_doc_id_order(
    odd_docs, tmp_path, name, by_word
):
    write_tokens(odd_docs, str(tmp_path), name, end_id=2, by_word=by_word)
    stored = sorted(
        read_tokens(odd_docs.sparkSession, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )

    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored], expected)
    assert stored == sorted(
        stored, key=lambda row: (row.doc_id is not None, row.doc_id)
    )
    assert [row.start for row in stored] == [
        0,
        *(row.start + row.n_tokens for row in stored[:-1]),
    ]
    assert all(row.n_tokens == len(row.ids) for row in stored)
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text() | st.text("aAsSéÉßΣ'.,! \n\t́\xa01", max_size=40), max_size=4)
)
def test_by_word_encoding_matches_full_text_encoding(encoder, texts):
    texts = pa.array(texts, pa.string())
    assert encoder.encode(texts, 2, by_word=True).equals(
        encoder.encode(texts, 2, by_word=False)
    )


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(no_docs, tmp_path):
    with pytest.raises(ValueError, match="separately"):
        write_tokens(no_docs, str(tmp_path), BYTE_TOKENIZER, end_id=2, by_word=True)


def test_reads_stripes_in_parallel_and_prunes_with_indexes_and_bloom_filters(
    spark, tmp_path
):
    even_ids_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_tokens(
        even_ids_df,
        str(tmp_path),
        BYTE_TOKENIZER,
        end_id=2,
        layout=OrcLayout(stripe_bytes=65_536, index_rows=1000),
    )
    files = list(Path(tmp_path, "tokens").glob("*.orc"))
    assert all(orc.ORCFile(file).nstripes > 2 for file in files)

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    tokens_df = session.read.orc(f"{tmp_path}/tokens")
    assert len(set(values(tokens_df, "spark_partition_id()"))) > 2 * len(files)

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = tokens_df.filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert (count_scanned_rows(10_500), count_scanned_rows(10_501)) == (1000, 0)
    assert values(read_tokens(spark, str(tmp_path), [4, 5, 39_998]), "doc_id") == [
        4,
        39_998,
    ]


def test_empty_input_writes_empty_store(no_docs, tmp_path):
    write_tokens(no_docs, str(tmp_path), WORD_TOKENIZER, end_id=2)
    assert read_tokens(no_docs.sparkSession, str(tmp_path)).collect() == []
