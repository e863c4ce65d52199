"""Encoding and decoding for SentencePiece BPE models, using a prefix table to encode.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible, meaning the pair's
text encodes to those same two pieces. Each prefix of a text therefore has exactly one possible last piece. An
Aho-Corasick automaton finds the pieces ending at each position, the one compatible with the last piece of the preceding
prefix is stored, and the ids are recovered by backtracking. This runs in linear time and matches standard BPE merging.
"""

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from millwatch.llm.segments import SegmentEncoder
from millwatch.llm.workers import WorkerSingleton, map_texts, read_tokenizer_file
from millwatch.sources.sizes import repartition_if_small

SPACE_MARKER = "▁"

# Maximum number of left neighbours whose compatibility result is cached per piece.
MAX_CACHED_NEIGHBOURS = 340

# Bytes of text encoded per chunk. The intermediate arrays are about 40 times as large.
CHUNK_BYTES = 1024 * 1024


def encode(
    docs: DataFrame, model_path: str, add_eos: bool = True, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and `ids` for each document, optionally with the `decoded` text computed in the same pass.

    An empty text yields only the EOS id. Out-of-vocabulary characters fall back to bytes, and control token strings are
    treated as plain text. Texts are never truncated, and large inputs are not shuffled.
    """
    codec = _broadcast_codec(docs, model_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.get().encode(texts, add_eos)
        return [ids, codec.get().decode(ids)] if with_decoded else [ids]

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_texts(
        repartition_if_small(docs.select("doc_id", "text"), "doc_id"),
        "text",
        encode_batch,
        schema,
        CHUNK_BYTES,
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `ids`. Null lists, null ids and control ids yield no text."""
    codec = _broadcast_codec(df, model_path)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return df.withColumn(
        "decoded",
        decode_ids(coalesce(array_compact("ids"), array()).cast("array<int>")),
    )


def compute_digests(encoded: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256 digests of `ids` and `decoded`, and `ids` from the output of `encode`."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


class PrefixTable:
    """BPE encoder for a vocabulary of scored pieces. When scores tie, the leftmost merge is applied first."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories = {
            piece: history
            for piece in scores
            if (history := self._merge_history(piece))
        }
        self._automaton = ahocorasick.Automaton()
        for piece in self._histories:
            self._automaton.add_word(piece, (len(piece), piece, {}))
        self._automaton.make_automaton()

    def pieces(self, text: str) -> list[str]:
        """Split `text` into pieces. A character at which no piece ends is returned as its own piece."""
        last_pieces, resolved_end = list(text), -1
        for end, (length, piece, compatibility_cache) in self._automaton.iter(text):
            if end == resolved_end:
                continue
            compatible = end < length or compatibility_cache.get(
                last_pieces[end - length]
            )
            if compatible is None:
                compatible = self._stay_apart(last_pieces[end - length], piece)
                if len(compatibility_cache) < MAX_CACHED_NEIGHBOURS:
                    compatibility_cache[last_pieces[end - length]] = compatible
            if compatible:
                last_pieces[end], resolved_end = piece, end
        reversed_pieces, end = [], len(text) - 1
        while end >= 0:
            reversed_pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return reversed_pieces[::-1]

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return the merges that build `piece`: each merge's score, with the first and last symbol before that merge.

        Return None if the piece is unreachable by merging, in which case it never appears in an encoding.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                return None
            history.append((best_score, symbols[0], symbols[-1]))
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return [*history, (-math.inf, piece, piece)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merge histories and return True if no merge across their boundary takes priority."""
        if left not in self._histories:
            return True
        left_history = iter(self._histories[left])
        right_history = iter(self._histories[right])
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_history)
            else:
                right_score, right_symbol, _ = next(right_history)


class SentencePieceCodec:
    """Encodes and decodes arrays of texts with a serialized SentencePiece model."""

    def __init__(self, model_bytes: bytes):
        model = _parse_model(model_bytes)
        self._library = SentencePieceProcessor(model_proto=model_bytes)
        self._rules = model.normalizer_spec
        normal_pieces = {
            token_id: piece
            for token_id, piece in enumerate(model.pieces)
            if piece.type == piece.NORMAL
        }
        self._ids = {
            piece.piece: (token_id,) for token_id, piece in normal_pieces.items()
        }
        self._byte_ids = [
            self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._table = PrefixTable(
            {piece.piece: piece.score for piece in normal_pieces.values()}
        )
        self._segments = SegmentEncoder(self._cuts(), self._encode_segments)

    def encode(self, texts: pa.Array, add_eos: bool) -> pa.ListArray:
        return self._segments.encode(
            self._normalised(texts), [self._library.eos_id()] if add_eos else []
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        sequences = (values[start:end] for start, end in zip(offsets, offsets[1:]))
        return pa.array(
            [self._library.decode(seq) if seq.size else "" for seq in sequences],
            pa.string(),
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        """Normalize texts, using a plain string replacement if the model only escapes whitespace."""
        rules = self._rules
        if (
            rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.escape_whitespaces
        ):
            return pa.array(
                [self._library.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
        if rules.add_dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, " ", SPACE_MARKER)

    def _cuts(self) -> np.ndarray:
        """Find safe split points: two characters cannot merge if their boundary bytes are never adjacent in a piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }
        can_split[tuple(zip(*byte_pairs))] = False
        return can_split

    def _encode_segments(self, segments: list[str]) -> Iterator[list[int]]:
        for pieces in map(self._table.pieces, segments):
            yield [
                token_id
                for piece in pieces
                for token_id in self._ids.get(piece) or self._as_bytes(piece)
            ]

    def _as_bytes(self, character: str) -> list[int]:
        return [self._byte_ids[byte] for byte in character.encode()]


def _broadcast_codec(df: DataFrame, model_path: str) -> WorkerSingleton:
    model_bytes = read_tokenizer_file(model_path)
    _parse_model(model_bytes)
    return WorkerSingleton(df.sparkSession, SentencePieceCodec, model_bytes)


def _parse_model(model_bytes: bytes):
    """Parse a model, raising ValueError if the prefix table would not match the SentencePiece library's encoding."""
    model = model_format.ModelProto.FromString(model_bytes)
    spec = model.trainer_spec
    if (
        spec.model_type != spec.BPE
        or not spec.byte_fallback
        or spec.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "the model must be of the BPE type, fall back to bytes, and mark spaces before words"
        )
    normal_pieces = {
        piece.piece for piece in model.pieces if piece.type == piece.NORMAL
    }
    has_unsupported_pieces = any(
        piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
    )
    if has_unsupported_pieces or not normal_pieces.issuperset("".join(normal_pieces)):
        raise ValueError(
            "the model may have no user-defined or unused pieces, and its characters must be pieces"
        )
    return model
