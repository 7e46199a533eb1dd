"""Removing text that occurs twice, by a distributed merge sort of suffixes.

Each task sorts the suffixes at its documents' anchors and front-codes them: a
suffix is stored as the length of the prefix it shares with the one before it,
and the rest.  The runs are exchanged by range and merged with loser trees that
use those lengths, so no prefix known to be equal is compared again.  Equal
neighbours in the merged order are anchors of repeated text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.repeats import cut_documents, repeated_windows, with_rows
from deskpulse.llm.tables import read_table
from deskpulse.llm.windows import Hashes, byte_symbols, covered, segments, text_bytes

WINDOW_BYTES = 200
# Bytes of a suffix that are compared; whole eights.
SUFFIX_BYTES = 32
# Suffixes that a task sorts into one run.
RUN_SUFFIXES = 2_000_000
# Documents whose suffixes place the limits of the ranges; they only balance the tasks.
SAMPLED_DOCUMENTS = 2_000

RUNS = ("span int, shared binary, rest binary, n binary, whole binary, several binary")
KEPT = "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary"


def anchored_suffixes(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first bytes of the suffixes at a text's anchors, and their segments' hashes."""
    raw = text_bytes(text)
    found = segments(Hashes(byte_symbols(raw)), window, SUFFIX_BYTES)
    return raw[found.anchor[:, None] + np.arange(SUFFIX_BYTES)], found.whole


def sorted_run(suffixes: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct suffixes in order; how often each occurs, a segment of it, and whether it has more."""
    parts = suffixes.view(">u8")
    order = np.lexsort((whole, *parts.T[::-1]))
    suffixes, whole = suffixes[order], whole[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (suffixes[1:] != suffixes[:-1]).any(1)
    start = np.flatnonzero(fresh)
    last = np.append(start[1:], len(order)) - 1
    return suffixes[start], last - start + 1, whole[start], whole[start] != whole[last]


def front_code(suffixes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Lengths of the prefixes shared with the suffix before, and the other bytes."""
    shared = np.zeros(len(suffixes), np.uint8)
    shared[1:] = (suffixes[1:] != suffixes[:-1]).argmax(1)
    return shared, suffixes[np.arange(suffixes.shape[1]) >= shared[:, None]].tobytes()


def front_decode(shared: np.ndarray, rest: bytes, size: int = SUFFIX_BYTES) -> list[bytes]:
    suffixes, before, at = [], b"", 0
    for known in shared.tolist():
        stop = at + size - known
        before = before[:known] + rest[at:stop]
        suffixes.append(before)
        at = stop
    return suffixes


def merge_runs(runs: list[tuple[list[bytes], list[int]]],
               size: int = SUFFIX_BYTES) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree: (run, prefix shared with the suffix before) in order.

    `known[r]` is how much of run r's head agrees with the suffix put out last.
    The head that agrees longer is the smaller one, without a look at the
    bytes; only heads that agree equally long are compared, from there on.  A
    run that is used up agrees with nothing.
    """
    leaves = 1 << max(len(runs) - 1, 1).bit_length()
    heads = [run[0][0] if run[0] else b"" for run in runs] + [b""] * (leaves - len(runs))
    known = [0 if run[0] else -1 for run in runs] + [-1] * (leaves - len(runs))
    places = [0] * leaves

    def loser_first(one: int, other: int) -> tuple[int, int]:
        if known[one] != known[other]:
            return (other, one) if known[one] > known[other] else (one, other)
        at = known[one]
        if at < 0:
            return other, one
        a, b = heads[one], heads[other]
        while at < size and a[at] == b[at]:
            at += 1
        lost, won = (other, one) if at == size or a[at] < b[at] else (one, other)
        known[lost] = at
        return lost, won

    losers = [0] * leaves
    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        losers[node], winners[node] = loser_first(winners[2 * node], winners[2 * node + 1])
    top = winners[1]
    while known[top] >= 0:
        yield top, known[top]
        suffixes, shared = runs[top]
        places[top] = place = places[top] + 1
        if place < len(suffixes):
            heads[top], known[top] = suffixes[place], shared[place]
        else:
            known[top] = -1
        node = (top + leaves) >> 1
        while node:
            other = losers[node]
            if known[other] > known[top]:
                losers[node], top = top, other
            elif known[other] == known[top]:
                losers[node], top = loser_first(top, other)
            node >>= 1


def _range_limits(rows: DataFrame, window: int, ranges: int) -> np.ndarray:
    share = min(1.0, SAMPLED_DOCUMENTS / max(rows.count(), 1))

    def first_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchored_suffixes(t, window)[0].view(">u8")[:, 0] for t in batch["text"]]
            yield pd.DataFrame({"first": np.concatenate(found).astype(np.uint64).view(np.int64)})

    sample = rows.select("text").sample(share, seed=5).mapInPandas(first_bytes, "first long")
    values = np.sort(sample.toPandas()["first"].to_numpy(np.int64).view(np.uint64))
    return values[np.linspace(0, len(values), ranges + 1).astype(int)[1:-1]] if len(values) else values


def repeated_anchors(rows: DataFrame, window: int) -> DataFrame:
    """Anchors that occur repeatedly, from the merged order of all documents' suffixes."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = _range_limits(rows, window, ranges)

    def runs_of(suffixes: list[np.ndarray], whole: list[np.ndarray]) -> pd.DataFrame:
        found, n, first, several = sorted_run(np.concatenate(suffixes), np.concatenate(whole))
        cuts = np.searchsorted(found.view(">u8")[:, 0].astype(np.uint64), limits)
        out = []
        for span, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(found)], strict=True)):
            if a < b:
                shared, rest = front_code(found[a:b])
                out.append((span, shared.tobytes(), rest, n[a:b].astype(np.int64).tobytes(),
                            first[a:b].tobytes(), several[a:b].tobytes()))
        return pd.DataFrame(out, columns=["span", "shared", "rest", "n", "whole", "several"])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        suffixes, whole = [], []
        for batch in batches:
            for text in batch["text"]:
                found = anchored_suffixes(text, window)
                if len(found[1]):
                    suffixes.append(found[0])
                    whole.append(found[1])
            if sum(map(len, whole)) >= RUN_SUFFIXES:
                yield runs_of(suffixes, whole)
                suffixes, whole = [], []
        if whole:
            yield runs_of(suffixes, whole)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        shared = [np.frombuffer(x, np.uint8) for x in group["shared"]]
        runs = [(front_decode(s, rest), s.tolist())
                for s, rest in zip(shared, group["rest"], strict=True)]
        merged = np.fromiter(merge_runs(runs), np.dtype((np.int64, 2)))
        # A run gives its suffixes in order, so a stable sort by run says which is which.
        order = np.argsort(merged[:, 0], kind="stable")
        payload = []
        for name, kind in (("n", np.int64), ("whole", np.uint64), ("several", bool)):
            values = np.concatenate([np.frombuffer(x, kind) for x in group[name]])
            payload.append(np.empty_like(values))
            payload[-1][order] = values
        n, whole, several = payload
        start = np.flatnonzero(merged[:, 1] < SUFFIX_BYTES)
        n = np.add.reduceat(n, start)
        several = np.logical_or.reduceat(several, start) | (
            np.minimum.reduceat(whole, start) != np.maximum.reduceat(whole, start))
        again = np.flatnonzero(n > 1)
        text = np.empty(len(merged), object)
        text[order] = [s for run in runs for s in run[0]]
        raw = np.frombuffer(b"".join(text[start[again]]), np.uint8)
        places = np.arange(len(again)) * SUFFIX_BYTES
        keys = Hashes(byte_symbols(raw)).between(places, places + SUFFIX_BYTES)
        return pd.DataFrame({"anchor_key": keys.view(np.int64), "n": n[again],
                             "several": several[again]})

    return (rows.select("text").mapInPandas(sort, RUNS).groupBy("span")
            .applyInPandas(merge, "anchor_key long, n long, several boolean"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """The UTF-8 bytes of every text without those in a `window`-byte string that occurs again.

    All copies go, the first one too, and overlapping ones count; strings never
    cross documents.  Returns doc_id, n_bytes, n_removed, n_spans (stretches
    removed) and `kept`, one row per row of `docs`.  Null and empty texts have no
    bytes; repeated rows remove each other's text; null ids are kept.
    """
    rows = with_rows(docs, by_content=True)
    again = repeated_windows(rows, cut_documents(rows, byte_symbols, window, SUFFIX_BYTES),
                             repeated_anchors(rows, window), byte_symbols, window, SUFFIX_BYTES,
                             earlier=False, words=False)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["again"],
                                          strict=True):
                raw, removed, spans = text_bytes(text), 0, 0
                size = len(raw)
                if runs is not None and len(runs):
                    gone = covered(np.array([r["start"] for r in runs]),
                                   np.array([r["count"] for r in runs]), window, size)
                    removed = int(gone.sum())
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    raw = raw[~gone]
                out.append((doc_id, size, removed, spans, raw.tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Ids travel as text: pandas would round large ones beside a null.
    return (rows.join(again, "row", "left")
            .select("row", F.col("doc_id").cast("string"), "text", "again")
            .mapInPandas(keep, KEPT).withColumn("doc_id", F.col("doc_id").cast("long")))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document's bytes without repeated strings, as a digest."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
