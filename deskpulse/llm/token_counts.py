"""Counting the tokens of documents without tokenizing them.

A byte-level tokenizer never merges across the bounds of a pre-token (a word with
the space before it, a number, a run of signs), so a document has as many tokens
as its pre-tokens have pieces.  The corpus holds each of them many times; its
pieces are counted once.

A task reads a block of documents and numbers the block's distinct pre-tokens.
Those are shuffled by their text, which brings equal ones of all blocks together,
and the number of pieces goes back to every block that asked.  There it is joined
to the documents' pre-token frequencies.  What is shuffled is one row per block and
distinct pre-token, not one per document and word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskpulse.llm.pre_tokens import PreTokens
from deskpulse.llm.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Documents (doc_id, n_bytes, frequencies) and a block's distinct pre-tokens
# (number, pre_token), which come back with their pieces, in one table.
ASKED = ("block long, doc_id long, n_bytes long, frequencies binary, number int, pre_token string")
ANSWERED = "block long, doc_id long, n_bytes long, frequencies binary, numbers binary, pieces binary"
COUNTED = "doc_id long, n_bytes long, n_tokens long"


class Numbers(dict):
    """Numbers for words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def pack(numbers: np.ndarray, counts: np.ndarray) -> bytes:
    """Rising numbers and their counts as bytes that compress well: gaps, high bytes together."""
    values = np.concatenate([np.diff(numbers, prepend=0), counts]).astype("<u4")
    return values.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    half = len(values) // 2
    return np.cumsum(values[:half], dtype=np.int64), values[half:].astype(np.int64)


def _ask(tokenizer: str):
    """Per block of documents: their pre-token frequencies, and the distinct pre-tokens."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokens = PreTokens(Tokenizer.from_str(tokenizer))
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(batches, first):
            numbers, frequencies, sizes = Numbers(), [], []
            for text in batch["text"].to_pylist():
                words = list(map(numbers.__getitem__, pre_tokens.of(text or "")))
                frequencies.append(pack(*np.unique(np.array(words, np.int64), return_counts=True)))
                sizes.append(len((text or "").encode()))
            docs, words = len(sizes), len(numbers)
            yield pa.record_batch([
                pa.array(np.full(docs, block)), batch["doc_id"], pa.array(sizes, pa.int64()),
                pa.array(frequencies, pa.binary()), pa.nulls(docs, pa.int32()),
                pa.nulls(docs, pa.string())], names=_names(ASKED))
            yield pa.record_batch([
                pa.array(np.full(words, block)), pa.nulls(words, pa.int64()),
                pa.nulls(words, pa.int64()), pa.nulls(words, pa.binary()),
                pa.array(np.arange(words, dtype=np.int32)), pa.array(numbers, pa.string())],
                names=_names(ASKED))
    return ask


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _answer(tokenizer: str):
    """Count the pieces of each pre-token once; equal ones are neighbours. Documents pass."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Tokenizer.from_str(tokenizer)
        last: dict[str, int] = {}
        for batch in batches:
            docs = batch.filter(batch["pre_token"].is_null())
            asked = batch.filter(batch["pre_token"].is_valid())
            nothing = pa.nulls(len(docs), pa.binary())
            if len(docs):
                yield pa.record_batch([*docs.columns[:4], nothing, nothing], names=_names(ANSWERED))
            if not len(asked):
                continue
            words = asked["pre_token"].dictionary_encode()
            distinct = words.dictionary.to_pylist()
            new = [word for word in distinct if word not in last]
            found = last | {word: len(pieces) for word, pieces in zip(
                new, encoder.encode_batch(new, add_special_tokens=False), strict=True)}
            last = {distinct[-1]: found[distinct[-1]]}
            pieces = np.array([found[word] for word in distinct])[words.indices.to_numpy()]
            blocks, numbers = asked["block"].to_numpy(), asked["number"].to_numpy()
            order = np.lexsort([numbers, blocks])
            block, start = np.unique(blocks[order], return_index=True)
            nothing = pa.nulls(len(block), pa.int64())
            yield pa.record_batch([
                pa.array(block), nothing, nothing, pa.nulls(len(block), pa.binary()), *(
                    pa.array([part.tobytes() for part in np.split(values[order], start[1:])])
                    for values in (numbers.astype("<i4"), pieces.astype("<i4")))],
                names=_names(ANSWERED))
    return answer


def _sum_up(block: pa.Table) -> pa.Table:
    """Join a block's pieces to its documents' frequencies and add them up."""
    numbers, pieces = (np.frombuffer(b"".join(block[column].drop_null().to_pylist()), "<i4")
                       for column in ("numbers", "pieces"))
    of = np.zeros(len(numbers), np.int64)
    of[numbers] = pieces
    docs = block.filter(block["n_bytes"].is_valid())
    tokens = [int(of[place] @ times) for place, times in map(unpack, docs["frequencies"].to_pylist())]
    return pa.table([docs["doc_id"], docs["n_bytes"], pa.array(tokens, pa.int64())],
                    names=_names(COUNTED))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """How many tokens every document has: doc_id, n_bytes (UTF-8), n_tokens.

    `tokenizer_file` describes a byte-level BPE tokenizer.  No special tokens are
    added; their strings inside a text count as one token each.  One row comes
    back per row of `docs`, repeated rows and null ids included; a null text is an
    empty one and has no tokens.

    Blocks are the batches in which Spark hands rows to a task.  If `docs` is not
    read from files, store it first: a task that runs again must see the same rows
    in the same order.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file).to_str()
    place = F.when(F.col("pre_token").isNull(), F.xxhash64("block", "doc_id", "n_bytes")).otherwise(
        F.xxhash64("pre_token"))
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_ask(tokenizer), ASKED)
            .repartition(place).sortWithinPartitions("pre_token")
            .mapInArrow(_answer(tokenizer), ANSWERED)
            .groupBy("block").applyInArrow(_sum_up, COUNTED))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The tokens of every document, and whether they are more than a short context holds.

    `tokenizers` is the folder with the tokenizer's file; TOKENIZER_DIR by default.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = count_tokens(read_table(spark, folder, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
