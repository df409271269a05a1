"""Token ids of texts, by a byte-level BPE vocabulary file."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable

import numpy as np
import tiktoken

#: How a text is split before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def vocabulary(path: str | None = None) -> bytes:
    """The rank file's content, to be shipped to tasks (under 1 MB).

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes, marks: bool = True) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids.

    The end-of-text mark, where a text spells it out, is its one id; without
    ``marks`` it is ordinary text, so that the id can separate documents.
    """
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=known, special_tokens={END_OF_TEXT: len(known)})

    def encode(text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, "<u4")
        if marks and END_OF_TEXT in text:
            return np.array(encoding.encode(text, allowed_special="all"), "<u4")
        return np.array(encoding.encode_ordinary(text), "<u4")

    return encode
