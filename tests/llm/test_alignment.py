"""Token alignment against a plain walk over both token sequences, on texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskpulse.llm import alignment
from deskpulse.llm.sparse import Csr

TEXTS = [None, "", " ", "Hello world, hello  World", "naïve café — 你好 \U0001f600!", "a<|endoftext|>b </s><s>",
         "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "x\ty\nz\r\n\r\n  w ", "▁odd", "\0nul",
         "Hello world, hello  World", "The quick brown fox " * 400, "a▁b", "ﬁ ligature   nbsp"]


def token_bytes(tokenizer, model):
    letters = alignment.letters_of_bytes()
    ours = {i: bytes(letters.get(c, 0) for c in t) for t, i in tokenizer.get_vocab().items()}
    theirs = {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i in range(model.vocab_size()) for p in [model.id_to_piece(i)]}
    return ours, theirs


def by_walking(texts, tokenizer, model):
    ours, theirs = token_bytes(tokenizer, model)
    found = []
    for text in texts:
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        whole = f" {text}".encode()
        if b"".join(map(ours.get, a)) != whole or b"".join(map(theirs.get, b)) != whole:
            found.append([])
            continue
        ends_a = set(np.cumsum([len(ours[i]) for i in a]).tolist())
        ends = ends_a & set(np.cumsum([len(theirs[i]) for i in b]).tolist())
        groups = []
        for side, known in ((a, ours), (b, theirs)):
            at, cut = 0, [[]]
            for i in side:
                cut[-1].append(i)
                at += len(known[i])
                if at in ends:
                    cut.append([])
            groups.append(cut[:-1])
        found.append(list(zip(*groups, strict=True)))
    links = [[(i, j) for a, b in groups for i in a for j in b] for groups in found]
    holders = collections.Counter(pair for pairs in links for pair in set(pairs))
    highest = collections.Counter()
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    out = []
    for groups, pairs in zip(found, links, strict=True):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        out.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                    len(pairs), sum(holders[p] == highest[p[0]] for p in pairs),
                    sum(holders[p] for p in pairs),
                    hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("sizes", [(8_000_000, 1_000_000), (400, 50)])
def test_equals_walking_over_both(spark, sizes):
    draw = random.Random(2)
    texts = TEXTS + ["".join(draw.choices("ab é.,\n好1", k=draw.randint(1, 60))) for _ in range(60)]
    ids = [None if n == 4 else 2 ** 53 + n for n in range(len(texts))]
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in (alignment.BYTE_LEVEL_FILE, alignment.PIECES_FILE)]
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    want = by_walking(texts, tokenizer, SentencePieceProcessor(model_file=files[1]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, number long").repartition(3)
    link = alignment._link

    def in_blocks(*args):  # the sizes travel with the function to Spark's workers
        def run(batches):
            alignment.BLOCK_CHARS, alignment.CHARS_AT_ONCE = sizes
            yield from link(*args)(batches)
        return run

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(alignment, "_link", in_blocks)
        got = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *files).collect()}
    assert got == dict(zip(ids, want, strict=True))
    assert sum(row[0] > 0 for row in want) > 60
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr("deskpulse.llm.sparse.AT_ONCE", 7)
    draw = np.random.default_rng(1)
    for shape in ((5, 4, 6), (1, 1, 1), (0, 3, 2), (9, 2, 9)):
        left, right = draw.integers(-1, 2, shape[:2]), draw.integers(-1, 2, shape[1:])
        sparse = [Csr.of(*np.nonzero(m), m[np.nonzero(m)], *m.shape) for m in (left, right)]
        product = sparse[0] @ sparse[1]
        dense = np.zeros((shape[0], shape[2]), int)
        dense[product.row_of_entries(), product.columns] = product.values
        assert (dense == left @ right).all()
