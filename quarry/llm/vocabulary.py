"""Fast encoding with byte-level BPE vocabularies in the tokenizers JSON format."""

from __future__ import annotations

import json
from functools import cache, cached_property

import tiktoken
from tokenizers import Tokenizer

#: How vocabularies of this kind split a text before merging.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Bytes that such a vocabulary writes as themselves; the others are written as the characters from U+0100 on.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Encoder:
    """Token ids as the tokenizers library gives them, without added begin or end tokens.

    The vocabulary must be byte-level BPE with the usual pattern, no normalizer, and its merges in the order
    of their ids. Special strings inside a text count as their token.
    """

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        settings = json.loads(vocabulary)
        split, model = settings["pre_tokenizer"] or {}, settings["model"]
        if settings["normalizer"] or (split.get("type"), split.get("add_prefix_space"), split.get("use_regex")) != ("ByteLevel", False, True):
            raise ValueError("the vocabulary must be byte-level BPE with its usual pattern and no normalizer")
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's merges must be in the order of their ids")
        others = [b for b in range(256) if b not in PRINTED]
        byte = {chr(b): b for b in PRINTED} | {chr(0x100 + i): b for i, b in enumerate(others)}
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.tokens = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=self.tokens, special_tokens=self.special)

    @cached_property
    def library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:  # white space of a million characters and more
            return self.library.encode(text, add_special_tokens=False).ids


@cache
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker and vocabulary."""
    return Encoder(vocabulary)
