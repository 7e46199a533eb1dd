"""Removing passages that an earlier document already has, by matching hashed segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.repeats import cut_documents, repeated_windows, shared_anchors, with_rows
from deskpulse.llm.tables import read_table
from deskpulse.llm.text import split_words
from deskpulse.llm.windows import covered, word_symbols

WINDOW_WORDS = 50
ANCHOR_WORDS = 10

KEPT = "doc_id string, n_words long, n_removed long, kept string"


def keep_first_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The words of every document without passages of documents with smaller ids.

    Documents are cut into segments at hash anchors.  A segment that a smaller
    document has as a whole is found by its hash.  Where copies begin and end,
    segments agree in part only, and their windows are checked one by one.  A
    word goes if it lies in any run of `window` words that also starts in a
    document with a smaller id.

    Returns doc_id, n_words, n_removed and `kept` (the other words, joined by
    single spaces), one row per row of `docs`.  Null and empty texts have no
    words.  Documents without an id lose nothing and are no reference.
    Repeated rows of one id do not remove each other's words.
    """
    rows = with_rows(docs, by_content=False)
    cut = cut_documents(rows, word_symbols, window, ANCHOR_WORDS)
    again = repeated_windows(rows, cut, shared_anchors(cut), word_symbols, window, ANCHOR_WORDS,
                             earlier=True, words=True)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["again"],
                                          strict=True):
                words, kept, removed = split_words(text), None, 0
                if runs is not None and len(runs):
                    gone = covered(np.array([r["start"] for r in runs]),
                                   np.array([r["count"] for r in runs]), window, len(words))
                    removed = int(gone.sum())
                    kept = [words[k] for k in np.flatnonzero(~gone)]
                out.append((doc_id, len(words), removed,
                            b" ".join(words if kept is None else kept).decode("utf-8", "replace")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"])

    # Ids travel as text: pandas would round large ones beside a null.
    return (rows.join(again, "row", "left")
            .select("row", F.col("doc_id").cast("string"), "text", "again")
            .mapInPandas(keep, KEPT).withColumn("doc_id", F.col("doc_id").cast("long")))


def later_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as a digest."""
    kept = keep_first_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
