"""Counts tokens using a byte-pair encoding (BPE) vocabulary loaded from a file."""

import base64
import os
from pathlib import Path

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Byte-level BPE splits text with this pattern before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so longer texts are tokenized in chunks.
_CHUNK_CHARS = 8_192


class TokenCounter:
    """Counts tokens using a BPE ranks file, read from the `TOKENIZER_DIR` directory by default.

    The vocabulary is serialized with the job, so executors do not need the file.
    """

    def __init__(self, path: str | None = None) -> None:
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = None

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "_encoding": None}

    def __call__(self, text: str) -> int:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "counter",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        count = start = 0
        while start < len(text):
            end = start + _CHUNK_CHARS
            if end < len(text) and (last_space := text.rfind(" ", start + 1, end)) > 0:
                end = last_space
            count += len(self._encoding.encode_ordinary(text[start:end]))
            start = end
        return count
