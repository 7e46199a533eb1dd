"""Scoring documents with a stupid-backoff language model of the whole corpus.

Documents are read in blocks.  A block's words and word pairs are exploded and
counted there, so that even the most frequent one leaves it once; the counts go
to the table part that their hash names, are added up, and come back to the
blocks, where they are joined to the exploded words and summed per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.repeats import with_rows
from deskpulse.llm.tables import read_table, stored
from deskpulse.llm.text import scramble
from deskpulse.llm.windows import text_bytes, word_symbols

BACKOFF = 0.4
# Text, in bytes, whose words one task counts or scores at a time.
BLOCK_BYTES = 4_000_000
# Bytes of a hash that tell words and pairs apart within a part of the count table.
KEY_BYTES = 6

COUNTED = "part int, block int, keys binary, n binary, several binary"
SCORED = "row long, n_words long, n_unknown long, sum double"


class Grams(NamedTuple):
    keys: np.ndarray     # hashes of the distinct words and word pairs, in order
    n: np.ndarray        # how often each occurs
    several: np.ndarray  # whether more than one document has it
    owner: np.ndarray    # the document of every word
    word: np.ndarray     # the place of every word among the keys
    paired: np.ndarray   # whether a word has one before it in its document
    pair: np.ndarray     # the places of the pairs that these words end


def exploded_grams(texts: Iterable[str | None]) -> Grams:
    """The words, in lower case (A-Z), and the pairs of neighbouring words of some documents."""
    split = [word_symbols(text_bytes(text), lower=True) for text in texts]
    words = np.concatenate(split)
    owner = np.repeat(np.arange(len(split)), [len(x) for x in split])
    paired = np.zeros(len(words), bool)
    paired[1:] = owner[1:] == owner[:-1]
    pairs = scramble(scramble(words[:-1]) + words[1:])[paired[1:]]
    keys, place, n = np.unique(np.concatenate([words, pairs]), return_inverse=True,
                               return_counts=True)
    owners = np.concatenate([owner, owner[paired]])
    first, last = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    last[place] = owners
    first[place[::-1]] = owners[::-1]
    return Grams(keys, n, first != last, owner, place[:len(words)], paired, place[len(words):])


def _once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.drop_duplicates("row")


def _count_block(parts: int):
    def count(block: pd.DataFrame) -> pd.DataFrame:
        grams = exploded_grams(block.drop_duplicates("row")["text"])
        part = (grams.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        found, start = np.unique(part, return_index=True)
        keys = grams.keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
        n = grams.n.astype(np.int32)
        cuts = list(zip(start, [*start[1:], len(part)], strict=False))
        return pd.DataFrame({
            "part": found.astype(np.int32), "block": block["block"].iloc[0],
            "keys": [keys[a:b].tobytes() for a, b in cuts],
            "n": [n[a:b].tobytes() for a, b in cuts],
            "several": [grams.several[a:b].tobytes() for a, b in cuts]})
    return count


def _add_up(part: pd.DataFrame) -> pd.DataFrame:
    """For every block its words' and pairs' counts in all documents; 0 if just one has it."""
    packed = np.frombuffer(b"".join(part["keys"]), np.uint8).reshape(-1, KEY_BYTES)
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, :KEY_BYTES] = packed
    _, place, blocks = np.unique(keys.view(np.uint64).ravel(), return_inverse=True,
                                 return_counts=True)
    several = blocks > 1
    several[place[np.frombuffer(b"".join(part["several"]), bool)]] = True
    total = np.bincount(place, np.frombuffer(b"".join(part["n"]), np.int32))
    answer = np.where(several, total, 0).astype(np.int64)[place]
    ends = np.cumsum([len(keys) // KEY_BYTES for keys in part["keys"]])
    return pd.DataFrame({"part": part["part"], "block": part["block"],
                         "counts": [x.tobytes() for x in np.split(answer, ends[:-1])]})


def _score_block(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    block = block.drop_duplicates("row")
    grams = exploded_grams(block["text"])
    counts = np.frombuffer(b"".join(answers.sort_values("part")["counts"]), np.int64)
    # What a single document has occurs as often as it does there.
    word = np.log(np.maximum(counts, grams.n))[grams.word]
    pair = np.zeros(len(word), np.int64)
    pair[grams.paired] = counts[grams.pair]
    known = pair > 0
    score = np.where(known, np.log(np.maximum(pair, 1)) - np.roll(word, 1), word)
    size = len(block)
    return pd.DataFrame({"row": block["row"], "n_words": np.bincount(grams.owner, minlength=size),
                         "n_unknown": np.bincount(grams.owner[~known], minlength=size),
                         "sum": np.bincount(grams.owner, score, size)})


def score_fluency(docs: DataFrame, backoff: float = BACKOFF) -> DataFrame:
    """The mean log score of every document's words under a model of all documents.

    A word scores how often it follows the word before it, relative to that
    word's count, if another document has the pair too; else `backoff` times its
    own share of all words.  Returns doc_id, n_words and `score`, one row per row
    of `docs`; a text without words has 0 words and no score.  Repeated rows
    are one document for the model.

    Blocks and parts of the count table grow in number with the corpus, not in
    size.  Texts are shuffled once, for counting and for scoring.
    """
    rows = with_rows(docs, by_content=True).select("row", "doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    blocks = (rows.select(F.pmod("row", F.lit(parts)).cast("int").alias("block"), "row", "text")
              .mapInPandas(_once, "block int, row long, text string").repartition("block"))
    counts = (blocks.groupBy("block").applyInPandas(_count_block(parts), COUNTED)
              .groupBy("part").applyInPandas(_add_up, "part int, block int, counts binary"))
    scored = stored(blocks.groupBy("block").cogroup(counts.groupBy("block"))
                    .applyInPandas(_score_block, SCORED), "word-scores")
    total = scored.agg(F.sum("n_words")).first()[0] or 1
    return rows.select("row", "doc_id").join(scored, "row", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.when(F.col("n_words") > 0, (F.col("sum") + F.col("n_unknown") * F.log(
            F.lit(backoff) / total)) / F.col("n_words")).alias("score"))


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document."""
    return score_fluency(read_table(spark, folder, "documents"))
