"""Token counts against the tokenizer itself, on texts made up for the tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from deskpulse.llm import token_counts
from deskpulse.llm.pre_tokens import PreTokens


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


TEXTS = [
    None, "", " ", "Hello  world's end\n\n\t x", "<|endoftext|>", "a <|endoftext|><|endoftext|> b <|endo",
    "çà 123 ٣٤ 你好,世界  　 \U0001f600‍", "we'll 'S 'll don't", "\x1c\x85  .", "la " * 20000,
    "ab՘c ࢏1꟒ \U0001d6a6x", "﻿\0�", "Hello  world's end\n\n\t x"]


def test_equals_the_tokenizer(spark, path):
    rows = [(None if n == 3 else 2 ** 53 + n, text, n) for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pre_token long").repartition(3)
    tokenizer = Tokenizer.from_file(path)
    want = [(i, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False)))
            for i, text, _ in rows]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = list(map(tuple, token_counts.count_tokens(docs, path).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_pre_tokens_of_every_character(path):
    """Letters, digits and spaces as the tokenizer knows them, also where Unicode moved on."""
    tokenizer = Tokenizer.from_file(path)
    pre_tokens = PreTokens(tokenizer)
    for start in range(0, 0x110000, 0x400):
        text = "".join(f"a{chr(c)}1{chr(c)} {chr(c)}!" for c in range(start, start + 0x400, 7)
                       if not 0xD800 <= c < 0xE000)
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(text)
        assert pre_tokens.of(text) == [text[a:b] for _, (a, b) in pieces]


def test_other_kinds_of_tokenizers_are_refused():
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError):
        PreTokens(Tokenizer.from_file(other))
