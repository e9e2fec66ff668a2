"""Byte-level BPE encoding, loaded once per file and Python worker."""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: base64 token and rank per line.

    The end-of-text marker has the id after the last rank.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text; an end-of-text marker inside it is one token."""
    if END_OF_TEXT in text:
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def packed_ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    """The ids as unsigned 32-bit integers in the machine's (little-endian) order."""
    return array("I", token_ids(encoding, text)).tobytes()


def rank_file(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
