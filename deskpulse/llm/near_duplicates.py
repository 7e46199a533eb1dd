"""Groups of documents whose word shingles nearly agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.components import components
from deskpulse.llm.tables import read_table, stored
from deskpulse.llm.text import ngram_hashes
from deskpulse.llm.windows import text_bytes, word_symbols

SHINGLE_WORDS = 4
PERCENT = 85

# Candidates share the first token under each of ORDERS different orders of all
# tokens, for at least one of FILTERS such sets of orders.  Two documents at
# the limit of 85 percent miss one filter with a chance of 1 - 0.85 ** 4, and all
# of them with one below 1 in ten billion (5 in a hundred million at 80 percent).
ORDERS = 4
FILTERS = 32
# Shingles that one task compares at a time.
SHINGLES_AT_ONCE = 1_000_000

_ORDERINGS = np.random.default_rng(11).integers(0, 2 ** 63, (ORDERS * FILTERS,), np.uint64) * 2 + 1
_JOINER = np.uint64(0xD6E8FEB86659FD93)

SIGNATURE = "doc_id string, n_shingles long, digest binary, filters array<long>"


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word sequences of a text as sorted hashes; a shorter text is one sequence."""
    hashes = word_symbols(text_bytes(text), lower=True)
    return np.unique(ngram_hashes(hashes, min(words, max(len(hashes), 1))))


def shared_prefixes(tokens: np.ndarray) -> np.ndarray:
    """For each filter, the first tokens under its orders, joined into one key."""
    first = np.concatenate([
        (tokens[:, None] * _ORDERINGS[None, start:start + ORDERS]).min(0)
        for start in range(0, ORDERS * FILTERS, ORDERS)]).reshape(FILTERS, ORDERS)
    key = np.arange(FILTERS, dtype=np.uint64)
    for order in range(ORDERS):
        key = (key ^ first[:, order]) * _JOINER
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def _signatures(words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "filters": [shared_prefixes(s) if len(s) else [] for s in sets]})
    return sign


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first one that links lead to, by exact comparison.

    Going through the links outwards, every set is compared with those not
    reached yet, all at once.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    root = np.full(len(sets), -1)
    left = np.arange(len(sets))
    marked = np.zeros(tokens.max() + 1, np.int64)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first] = first
        reached = [first]
        while reached:
            one = reached.pop()
            left = left[root[left] < 0]
            if not len(left):
                break
            close = left[(sizes[left] * 100 >= percent * sizes[one])
                         & (sizes[one] * 100 >= percent * sizes[left])]
            if not len(close):
                continue
            own = tokens[starts[one]:starts[one] + sizes[one]]
            marked[own] = 1
            places = np.repeat(starts[close] - np.concatenate([[0], np.cumsum(sizes[close])[:-1]]),
                               sizes[close]) + np.arange(sizes[close].sum())
            common = np.add.reduceat(marked[tokens[places]],
                                     np.concatenate([[0], np.cumsum(sizes[close])[:-1]]))
            marked[own] = 0
            found = close[100 * common >= percent * (sizes[close] + sizes[one] - common)]
            root[found] = first
            reached.extend(found.tolist())
    return root


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                          percent: int = PERCENT) -> DataFrame:
    """Every document with its shingle count and the smallest id that links lead to.

    Two documents link when their shingle sets agree in at least `percent` of
    the union.  Returns doc_id, n_shingles, component_id, one row per row of
    `docs`.  Documents without words link with nothing; repeated rows and exact
    copies are one set.  A null id has a null component.

    Equal sets are merged first.  Sets that pass a filter together are tied to
    the smallest of them, never to each other, and the ties' components hold
    all candidates; within one, real sets are compared exactly.  A component of
    many documents is cut into parts, and every two parts meet in one task.
    """
    # Ids travel as text: pandas would round large ones beside a null.
    signed = stored(docs.select(F.col("doc_id").cast("string"), "text")
                    .mapInPandas(_signatures(words), SIGNATURE)
                    .withColumn("doc_id", F.col("doc_id").cast("long")), "signatures")
    sets = stored(signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
                  .groupBy("digest").agg(F.min("doc_id").alias("doc_id"),
                                         F.first("n_shingles").alias("n_shingles"),
                                         F.first("filters").alias("filters")), "shingle-sets")
    passed = sets.select("doc_id", F.explode("filters").alias("filter"))
    hubs = stored(passed.groupBy("filter").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
                  .where(F.col("n") > 1).select("filter", "hub"), "filter-hubs")
    near = components(passed.join(hubs, "filter").select("doc_id", "hub"))
    near = near.unionByName(near.select(F.col("component").alias("id"), "component").distinct())

    sized = near.join(sets.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    parts = stored(sized.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / SHINGLES_AT_ONCE).cast("int").alias("parts")), "group-parts")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(other, F.col("part")).alias("low"), F.greatest(other, F.col("part")).alias("high")))
    asked = (sized.join(parts, "component").withColumn("part", part)
             .select("id", "component", F.explode(meetings).alias("meeting"))
             .select("id", "component", "meeting.low", "meeting.high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values("id")
        ids = group["id"].to_numpy(np.int64)
        root = linked_groups([shingles(text, words) for text in group["text"]], percent)
        return pd.DataFrame({"id": ids, "to": ids[root]})

    links = (docs.select(F.col("doc_id").alias("id"), "text").join(asked, "id")
             .groupBy("component", "low", "high").applyInPandas(compare, "id long, to long"))
    linked = components(links)
    merged = stored(sets.select("digest", F.col("doc_id").alias("id")).join(linked, "id", "left")
                    .select("digest", F.coalesce("component", "id").alias("component_id")),
                    "set-components")
    return (signed.join(merged, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
