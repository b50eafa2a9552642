"""Vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def tokenizer(file: str) -> Tokenizer:
    """The tokenizer of a JSON file, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_file(file)
    found.no_truncation()
    found.no_padding()
    return found


@lru_cache(maxsize=4)
def drops_space(file: str) -> bool:
    """Whether the tokenizer drops white space and joins decoded tokens by single spaces."""
    with open(file, encoding="utf-8") as f:
        parts = json.load(f)
    steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return parts.get("decoder") is None and any(s["type"] == "Split" and s["behavior"] == "Removed" for s in steps)


@lru_cache(maxsize=4)
def byte_encoding(file: str, end_of_text: str = "<|endoftext|>") -> tiktoken.Encoding:
    """The encoder of a file of byte ranks; the first free id stands for ``end_of_text``."""
    with open(file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={end_of_text: len(ranks)})
