"""Token ids of texts with a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How the vocabulary's own tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's one added token; its tokenizer finds it inside texts too.
ADDED_TOKENS = {"<|endoftext|>": 50256}

#: White space too long for the pattern's look-ahead, which gives up after about a million steps.
LONG_SPACE = regex.compile(r"\s{100000,}")


def default_vocabulary() -> str:
    """The byte-level BPE ranks file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def encoding(vocabulary: str, words: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a ranks file that cuts texts by ``words``; each Python worker loads it once."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=words, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


def token_ids(text: str | None, vocabulary: str, end_id: int = 0) -> np.ndarray:
    """Ids of the whole text, then ``end_id``; null counts as empty."""
    text, ids, done = text or "", [], 0
    for space in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        # All of it is one word, save a last character that has text after it.
        end = space.end() - (space.end() < len(text))
        ids += encoding(vocabulary).encode(text[done:space.start()], allowed_special="all")
        ids += encoding(vocabulary, r"(?s).+").encode_ordinary(text[space.start():end])
        done = end
    ids += encoding(vocabulary).encode(text[done:], allowed_special="all")
    ids.append(end_id)
    return np.array(ids, "<u4")


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and end of each piece of a document; only the first may be shorter than ``capacity``."""
    first = length % capacity or min(length, capacity)
    cuts = [0, *range(first, length + 1, capacity)]
    return list(zip(cuts, cuts[1:]))
