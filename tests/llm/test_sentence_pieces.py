"""Tests for prefix-table BPE encoding, compared with the sentencepiece library and a naive merge loop."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from millwatch.llm.queries import SENTENCEPIECE_MODEL
from millwatch.llm.sentence_pieces import (
    SentencePieceCodec,
    PrefixTable,
    decode,
    encode,
)
from millwatch.llm.workers import read_tokenizer_file
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import make_edge_case_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer_file(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def codec() -> SentencePieceCodec:
    return SentencePieceCodec(read_tokenizer_file(SENTENCEPIECE_MODEL))


def reference_pieces(text: str, scores: dict) -> list[str]:
    symbols = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), min_size=6
    ),
    st.text("aabb?", max_size=40),
)
def test_prefix_table_matches_reference_including_tied_scores(merge_scores, text):
    scores = {"a": -9, "b": -9} | merge_scores
    assert PrefixTable(scores).pieces(text) == reference_pieces(text, scores)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("the ingé▁\n.\r=-", max_size=80), max_size=4))
def test_encode_matches_library_on_arbitrary_text(library, codec, texts):
    assert codec.encode(pa.array(texts, pa.string()), False).to_pylist() == list(
        map(library.encode, texts)
    )


def test_encode_matches_library_on_repeated_spaces_and_adjacent_pieces(library, codec):
    pieces = library.id_to_piece(list(range(len(library))))
    texts = [f"a{' ' * count}b{' ' * count}" for count in range(70)] + list(
        map(str.__add__, pieces, pieces[1:])
    )
    assert codec.encode(pa.array(texts), True).to_pylist() == library.encode(
        texts, add_eos=True, num_threads=1
    )


def test_encode_and_decode_match_library_on_edge_cases(odd_docs, library):
    encoded = [
        (doc_id, library.encode(text or "", add_eos=True))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, token_ids, library.decode(token_ids)) for doc_id, token_ids in encoded
    ]
    assert_same_rows(encode(odd_docs, SENTENCEPIECE_MODEL, with_decoded=True), expected)
    assert_same_rows(
        decode(encode(odd_docs, SENTENCEPIECE_MODEL), SENTENCEPIECE_MODEL), expected
    )


def test_null_and_empty_arrays_decode_to_empty_string(spark):
    ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(1, NULL, 272, 2)) AS lists (ids)"
    )
    assert values(decode(ids_df, SENTENCEPIECE_MODEL), "decoded") == ["", "", "the"]


def test_codec_respects_whitespace_normalization_and_rejects_non_bpe_models():
    model = model_format.ModelProto.FromString(read_tokenizer_file(SENTENCEPIECE_MODEL))
    model.normalizer_spec.remove_extra_whitespaces = True
    texts = ["  two   words ", " ", ""]
    serialized_model = model.SerializeToString()
    expected = SentencePieceProcessor(model_proto=serialized_model).encode(texts)
    assert (
        SentencePieceCodec(serialized_model).encode(pa.array(texts), False).to_pylist()
        == expected
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="BPE"):
        SentencePieceCodec(model.SerializeToString())


def test_empty_input_returns_no_rows(no_docs):
    assert encode(no_docs, SENTENCEPIECE_MODEL).collect() == []
