"""Finding benchmark items, also edited ones, in training documents."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read_table
from deskpulse.llm.text import bare_words, ngram_hashes, split_words

# Most words of a seed, and the edits (as a share of an item's words) to tolerate.
SEED_WORDS = 3
EDITS = 0.25
# What an alignment gains by a matching word and loses by one that is replaced,
# left out or put in.  With these, the best alignment of a copy whose edits are
# tolerated always has the words that `words_needed` asks for.
MATCH = 3
EDIT = 1
# Seeds that more than this share of the different items contain are looked up
# only for items that have too few others.
COMMON_SEED = 0.05
# Items whose seeds go to every executor at a time; more take more passes.
ITEMS_AT_ONCE = 50_000

LEAKS = "doc_id string, item_id long, similarity double, first_word long, last_word long"


def seed_words(size: int) -> int:
    """How many words in a row surely stay together in a copy of an item of `size` words."""
    edits = math.floor(EDITS * size)
    return min(SEED_WORDS, math.ceil((size - edits) / (edits + 1)))


class Seeds:
    """The n-grams of those benchmark items whose seeds have `size` words, for searching.

    Items of the same words are one.  Which items a document shares enough seeds
    with does not depend on the other items.
    """

    def __init__(self, items: Iterable[tuple[int, str | None]], size: int) -> None:
        self.size = size
        ids: dict[bytes, set[int]] = {}
        for item_id, text in items:
            words = _words(text)
            if item_id is not None and len(words) and seed_words(len(words)) == size:
                ids.setdefault(words.tobytes(), set()).add(item_id)
        self.items = [(sorted(found), np.frombuffer(words, np.uint64))
                      for words, found in ids.items()]
        self.grams = [np.unique(ngram_hashes(words, self.size)) for _, words in self.items]
        sizes = np.array([len(g) for g in self.grams], np.int64)
        # An edit breaks at most as many seeds as a seed has words, so a copy
        # within the tolerated edits still has all but that many.
        broken = np.array([self.size * math.floor(EDITS * len(words)) for _, words in self.items],
                          np.int64)
        self.least = np.maximum(1, sizes - broken)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        gram = np.concatenate([*self.grams, np.empty(0, np.uint64)])
        _, place, count = np.unique(gram, return_inverse=True, return_counts=True)
        # The rarest seeds of every item, one more than edits break, are looked up
        # however common they are: `least` seeds always include one of them.
        rarest = np.lexsort((gram, count[place], owner))
        rank = np.empty(len(gram), np.int64)
        rank[rarest] = np.arange(len(gram)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept = (count[place] <= max(2, COMMON_SEED * len(sizes))) | (rank <= broken[owner])
        order = np.flatnonzero(kept)[np.argsort(gram[kept], kind="stable")]
        self.gram, self.owner = gram[order], owner[order]
        # Seeds to find among those looked up, if a document has all others.
        self.looked_up = self.least - sizes + np.bincount(self.owner, minlength=len(sizes))

    def shared(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Items with enough seeds in a document, each with its seeds' places there."""
        grams = ngram_hashes(words, self.size)
        if not len(self.gram) or not len(grams):
            return
        distinct = np.unique(grams)
        first = np.searchsorted(self.gram, distinct, "left")
        found = self.gram[np.minimum(first, len(self.gram) - 1)] == distinct
        if not found.any():
            return
        first = first[found]
        counts = np.searchsorted(self.gram, distinct[found], "right") - first
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owners, hits = np.unique(self.owner[np.repeat(first, counts) + within], return_counts=True)
        for owner in owners[hits >= self.looked_up[owners]]:
            own = self.grams[owner]
            place = np.minimum(np.searchsorted(distinct, own), len(distinct) - 1)
            if (distinct[place] == own).sum() >= self.least[owner]:
                yield int(owner), np.flatnonzero(np.isin(grams, own))


def _words(text: str | None) -> np.ndarray:
    hashes = bare_words.of(split_words(text))
    return hashes[hashes != 0]


def words_needed(size: int) -> int:
    """How many words of an item of `size` words a copy has: half and two more, or three quarters."""
    return math.ceil(size / 2 + min(size / 4, 2))


def best_alignment(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The best Smith-Waterman alignment of an item with any part of some words.

    Returns the number of words that match in it, and its first and last word.
    The table is filled item word by item word; each cell carries the matches
    and the start of its alignment, so no table is kept to trace them back.
    """
    at = np.arange(len(words) + 1)
    score, matched, start = np.zeros_like(at), np.zeros_like(at), at
    top = best = first = last = 0
    for word in item:
        hit = words == word
        along = score[:-1] + np.where(hit, MATCH, -EDIT)
        skipped = score[1:] - EDIT
        step = along >= skipped
        level = np.zeros_like(at)
        level[1:] = np.maximum(np.where(step, along, skipped), 0)
        matches, begin = np.zeros_like(at), at.copy()
        matches[1:] = np.where(step, matched[:-1] + hit, matched[1:])
        begin[1:] = np.where(step, np.where(score[:-1] > 0, start[:-1], at[:-1]), start[1:])
        matches[level == 0] = 0
        # Words put in cost the same each, so a running maximum finds the best place to come from.
        level += EDIT * at
        highest = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == highest, at, 0))
        score, matched, start = highest - EDIT * at, matches[source], begin[source]
        k = int(score.argmax())
        if score[k] > top:
            top, best, first, last = int(score[k]), int(matched[k]), int(start[k]), k - 1
    return best, first, last


def _near(places: np.ndarray, reach: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches of a document in which `least` seeds lie within `reach` words."""
    dense = np.flatnonzero(places[least - 1:] - places[:len(places) - least + 1] <= reach)
    start = stop = None
    for k in dense:
        low, high = int(places[k]) - reach, int(places[k + least - 1]) + reach + SEED_WORDS
        if stop is not None and low <= stop:
            stop = max(stop, high)
            continue
        if stop is not None:
            yield max(start, 0), stop
        start, stop = low, high
    if stop is not None:
        yield max(start, 0), stop


def leaks_in(doc_id: object, text: str | None, seeds: Iterable[Seeds]) -> Iterator[tuple]:
    """The items that a document copies, each with its best copy."""
    words = _words(text)
    for some in seeds:
        for owner, places in some.shared(words):
            item_ids, item = some.items[owner]
            reach = len(item) + math.ceil(EDITS * len(item))
            matched, first, last = 0, 0, 0
            for start, stop in _near(places, reach, int(some.least[owner])):
                copy = best_alignment(item, words[start:stop])
                if copy[0] > matched:
                    matched, first, last = copy[0], start + copy[1], start + copy[2]
            if matched >= words_needed(len(item)):
                for item_id in item_ids:
                    yield doc_id, item_id, matched / len(item), first, last


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    Seeds are short word sequences of the items, those that few items share first.
    Where a document has enough seeds of an item close together, the two are
    aligned (Smith-Waterman); `similarity` is the share of the item's words that
    match in the best alignment.  A copy has at least half of the words and two
    more, but never needs more than three quarters.  Items edited in up to a
    quarter of their words are always found.  `first_word` and `last_word` say
    where, counting words that are more than punctuation.

    Items may have any length: one of a single word is found wherever that word
    stands.  Null and empty texts match nothing.  Repeated rows are looked at one
    by one.  No row is moved between tasks.
    """
    items = benchmark.select("item_id", "text")
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = [(r.item_id, r.text) for r in part.collect()]
        seeds = docs.sparkSession.sparkContext.broadcast(
            [Seeds(rows, size) for size in range(1, SEED_WORDS + 1)])

        def search(batches: Iterator[pd.DataFrame], seeds=seeds) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [leak for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                        for leak in leaks_in(doc_id, text, seeds.value)]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in LEAKS.split(", ")])

        # Ids travel as text: pandas would round large ones beside a null.
        leaks = (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(search, LEAKS)
                 .withColumn("doc_id", F.col("doc_id").cast("long")))
        found = leaks if found is None else found.unionByName(leaks)
    return found


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(read_table(spark, folder, "documents"),
                      read_table(spark, folder, "benchmark"))
