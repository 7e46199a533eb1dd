"""Cutting texts into pre-tokens exactly as a byte-level BPE tokenizer does before it merges."""

from __future__ import annotations

import json

import regex
from tokenizers import Tokenizer

# The split pattern of byte-level tokenizers.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class PreTokens:
    """The pre-tokens of texts; a special token's string is one of its own, unless `plain`.

    The pattern is much faster than the tokenizer's own splitter, but the two may
    know different versions of Unicode, in which a new letter is not a letter yet.
    So each character is tried once beside a letter, a digit and a sign, and texts
    with a character on which the two differ go to the tokenizer's splitter.
    """

    def __init__(self, tokenizer: Tokenizer, plain: bool = False) -> None:
        kind = json.loads(tokenizer.to_str())
        splitter = kind["pre_tokenizer"] or {}
        if (splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]
                or not splitter.get("use_regex", True) or kind["normalizer"]):
            raise ValueError("only byte-level tokenizers without a normalizer are counted this way")
        if any(token[flag] for token in kind["added_tokens"]
               for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self._own = tokenizer.pre_tokenizer
        added = sorted((regex.escape(token["content"]) for token in kind["added_tokens"]),
                       key=len, reverse=True)
        self._added = regex.compile(f"({'|'.join(added)})") if added else None
        self._agreed: set[str] = set()

    def _split_exactly(self, text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in self._own.pre_tokenize_str(text)]

    def _agrees(self, char: str) -> bool:
        trial = f"a{char}1{char}!{char} {char}"
        return self._split_exactly(trial) == PATTERN.findall(trial)

    def of(self, text: str) -> list[str]:
        if self._added and self._added.search(text):
            parts = self._added.split(text)
            return [word for place, part in enumerate(parts)
                    for word in ([part] if place % 2 else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        unknown = set(text) - self._agreed
        if unknown:
            agreed = {char for char in unknown if self._agrees(char)}
            self._agreed |= agreed
            if agreed != unknown:
                return self._split_exactly(text)
        return PATTERN.findall(text)
