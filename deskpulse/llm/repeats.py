"""Finding every window of text that occurs more than once in a corpus.

The work follows the segments of `windows`: a segment that occurs again as a
whole decides all its windows at once.  Only where copies begin and end do
segments agree in part; there, one copy of each variant sends its symbols to
the others with its anchor, and windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.tables import stored
from deskpulse.llm.windows import Hashes, segments, text_bytes

# Occurrences of an anchor whose windows one task compares; more are dealt out
# by the windows' own hashes.
VARIANTS_AT_ONCE = 5_000

SEGMENTS = "row long, rank long, start int, count int, anchor_key long, whole long"
PIECES = ("anchor_key long, part int, row long, rank long, start int, count int, "
          "lead int, symbols binary")

Symbols = Callable[[np.ndarray], np.ndarray]


def with_rows(docs: DataFrame, by_content: bool) -> DataFrame:
    """row, rank, doc_id, text: `row` names equal rows alike, `rank` orders the copies."""
    row = F.xxhash64("doc_id", "text")
    return docs.select(row.alias("row"), (row if by_content else F.col("doc_id").cast("long"))
                       .alias("rank"), "doc_id", "text")


def cut_documents(rows: DataFrame, symbols: Symbols, length: int, anchor: int) -> DataFrame:
    """The segments of all documents that have a rank."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [segments(Hashes(symbols(text_bytes(t))), length, anchor) for t in batch["text"]]
            sizes = [len(p.start) for p in parts]
            if not sum(sizes):
                continue
            yield pd.DataFrame({
                "row": np.repeat(batch["row"].to_numpy(np.int64), sizes),
                "rank": np.repeat(batch["rank"].to_numpy(np.int64), sizes),
                "start": np.concatenate([p.start for p in parts]).astype(np.int32),
                "count": np.concatenate([p.count for p in parts]).astype(np.int32),
                "anchor_key": np.concatenate([p.key for p in parts]).view(np.int64),
                "whole": np.concatenate([p.whole for p in parts]).view(np.int64)})

    return (rows.where(F.col("rank").isNotNull()).select("row", "rank", "text")
            .mapInPandas(cut, SEGMENTS))


def shared_anchors(cut: DataFrame) -> DataFrame:
    """Anchors that occur repeatedly: how often, and whether in several segments."""
    return (cut.groupBy("anchor_key").agg(
        F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("several"))
        .where(F.col("n") > 1))


def _window_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    start = np.flatnonzero(edges == 1)
    return start, np.flatnonzero(edges == -1) - start


def _compare(pieces: pd.DataFrame, length: int, earlier: bool, dtype: type,
             symbols: Symbols | None) -> pd.DataFrame:
    """The stretches of windows that another piece with the same anchor has too."""
    raw = [np.frombuffer(x, dtype) for x in pieces["symbols"]]
    joined = np.concatenate(raw)
    sums = Hashes(symbols(joined) if symbols else joined)
    begin = np.concatenate([[0], np.cumsum([len(x) for x in raw])[:-1]])
    counts = pieces["count"].to_numpy(np.int64)
    owner = np.repeat(np.arange(len(raw)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = begin[owner] + within
    value = sums.between(places, places + length)
    value = (value ^ pieces["anchor_key"].to_numpy(np.int64).view(np.uint64)[owner]) \
        + (pieces["lead"].to_numpy(np.int64)[owner] - within).astype(np.uint64)
    _, group, size = np.unique(value, return_inverse=True, return_counts=True)
    if earlier:
        rank = pieces["rank"].to_numpy(np.int64)[owner]
        first = np.full(len(size), np.iinfo(np.int64).max)
        np.minimum.at(first, group, rank)
        again = first[group] < rank
    else:
        again = size[group] > 1
    # A gap after every piece keeps runs apart.
    spaced = np.zeros(len(owner) + len(raw), bool)
    spaced[np.arange(len(owner)) + owner] = again
    start, count = _window_runs(spaced)
    shift = np.cumsum(counts + 1) - counts - 1
    piece = np.searchsorted(shift, start, "right") - 1
    return pd.DataFrame({"row": pieces["row"].to_numpy()[piece],
                         "start": pieces["start"].to_numpy()[piece] + start - shift[piece],
                         "count": count})


def repeated_windows(rows: DataFrame, cut: DataFrame, shared: DataFrame, symbols: Symbols,
                     length: int, anchor: int, earlier: bool, words: bool) -> DataFrame:
    """Stretches of windows that occur again: row, starts, counts (arrays, one row per `row`).

    `shared` are the anchors to look at.  With `earlier` a window counts if a
    document of smaller rank has it, else if it starts at any other place.
    """
    shared = stored(shared, "shared-anchors")
    known = stored(cut.join(shared, "anchor_key"), "shared-segments")
    copies = stored(known.groupBy("whole").agg(F.min("rank").alias("first"),
                                               F.count("*").alias("copies"))
                    .where(F.col("copies") > 1), "segment-copies")
    judged = known.join(copies, "whole", "left")
    again = F.col("first") < F.col("rank") if earlier else F.col("copies") > 1
    decided = judged.where(again).select("row", "start", "count")
    opened = (judged.where(F.col("several") & (F.coalesce("first", "rank") == F.col("rank")))
              .groupBy("row").agg(F.collect_list(F.struct(
                  "start", "count", F.ceil(F.col("n") / VARIANTS_AT_ONCE).cast("int").alias("parts")
              )).alias("open")))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, rank, text, asked in zip(batch["row"], batch["rank"], batch["text"],
                                              batch["open"], strict=True):
                raw = text_bytes(text)
                content = symbols(raw)
                hashes = Hashes(content)
                found = segments(hashes, length, anchor)
                content = content if words else raw
                for one in asked:
                    start, count, parts = one["start"], one["count"], one["parts"]
                    k = int(np.searchsorted(found.start, start))
                    piece = content[start:start + count - 1 + length].tobytes()
                    where = {0}
                    if parts > 1:
                        at = np.arange(start, start + count)
                        where = set((hashes.between(at, at + length) % np.uint64(parts)).tolist())
                    out.extend((int(found.key[k].view(np.int64)), int(part), row, rank, start, count,
                                int(found.anchor[k]) - start, piece) for part in where)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")])

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compared(group: list[pd.DataFrame]) -> pd.DataFrame:
            return _compare(pd.concat(group), length, earlier, np.uint64 if words else np.uint8,
                            None if words else symbols)

        held: list[pd.DataFrame] = []  # pieces whose anchor may go on in the next batch
        for batch in batches:
            last = batch.iloc[-1]
            open_end = (batch["anchor_key"] == last["anchor_key"]) & (batch["part"] == last["part"])
            if open_end.all() and (not held or (held[0].iloc[0][["anchor_key", "part"]]
                                                == last[["anchor_key", "part"]]).all()):
                held.append(batch)
                continue
            yield compared([*held, batch[~open_end]])
            held = [batch[open_end]]
        if held:
            yield compared(held)

    pieces = (rows.join(opened, "row").select("row", "rank", "doc_id", "text", "open")
              .mapInPandas(send, PIECES).repartition("anchor_key", "part")
              .sortWithinPartitions("anchor_key", "part"))
    found = pieces.mapInPandas(meet, "row long, start int, count int")
    return (decided.unionByName(found).groupBy("row")
            .agg(F.collect_list(F.struct("start", "count")).alias("again")))
