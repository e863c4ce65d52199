"""A chat template and tokenizer that escape message text to prevent control token injection."""

import base64
import re
from typing import NamedTuple

import numpy as np
import tiktoken

# Opening and closing control tokens per role. Any other role's name is written between the first two tokens of
# `OTHER_ROLE_DELIMITERS`.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_TOKENS = (
    *(token for delimiters in ROLE_DELIMITERS.values() for token in delimiters),
    *OTHER_ROLE_DELIMITERS,
)
TRAINED_ROLE = "assistant"

# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_TOKENS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_TOKEN = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}

# The tokenizer's regex can overflow on very long runs, so text is encoded in chunks, split before a space if possible.
_CHUNK_PATTERN = re.compile(r".{1,16384}(?:\Z|(?<=\S)(?= ))|.{16384}", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


class TurnTokens(NamedTuple):
    ids: np.ndarray
    loss_mask: np.ndarray


def escape(text: str) -> str:
    """Double each backslash, then insert a backslash after the first character of each control token."""
    return _CONTROL_TOKEN_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into turns."""
    parts = _CONTROL_TOKEN_PATTERN.split(formatted)
    turns = []
    for before, token, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if token in _ROLE_BY_OPENING_TOKEN or token == OTHER_ROLE_DELIMITERS[1]:
            turns.append(
                Turn(
                    _ROLE_BY_OPENING_TOKEN.get(token, unescape(before)), unescape(after)
                )
            )
    return turns


class ChatTokenizer:
    """Lossless byte-level BPE tokenizer built from a rank file, with an extra id for each control token."""

    def __init__(self, rank_file: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._controls = {
            token: token_id
            for token_id, token in enumerate(CONTROL_TOKENS, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._controls,
        )

    def encode(self, turn: Turn) -> TurnTokens:
        """Tokenize a turn. The loss mask is true only for the text of an assistant turn."""
        opening, *after_role, closing = (
            self._controls[token]
            for token in ROLE_DELIMITERS.get(turn.role, OTHER_ROLE_DELIMITERS)
        )
        header = (
            [opening, *self._encode_text(turn.role), *after_role]
            if after_role
            else [opening]
        )
        ids = np.array([*header, *self._encode_text(turn.text), closing], np.int32)
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[len(header) : -1] = turn.role == TRAINED_ROLE
        return TurnTokens(ids, loss_mask)

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist(), errors="strict")

    def _encode_text(self, text: str) -> list[int]:
        return [
            token_id
            for chunk in _CHUNK_PATTERN.findall(escape(text))
            for token_id in self._encoding.encode_ordinary(chunk)
        ]
