"""Mixing document sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import read_table
from deskpulse.llm.text import WORD_PATTERN

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: `source`, `source_size`, `target`.

    `sizes` has one row per source (`source`, `source_size`).  Sources in
    code-point order, null last, take the weights in turn and share the total
    size by weight.  No target exceeds `most_repeats` times its source; the
    excess goes to the others by weight.  That is a common level `target /
    weight` with full sources below it: the level is found by going through
    the sources in the order in which a rising level fills them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    room = F.col("source_size") * F.lit(float(most_repeats))
    total = F.sum("source_size").over(everything)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    # The first source that the level of those left does not fill ends the search.
    reached = F.when(F.col("level") <= F.col("fills_at"), F.col("place"))
    return (sizes.withColumn("weight", weight).withColumn("room", room)
            .withColumn("total", total).withColumn("fills_at", F.col("room") / F.col("weight"))
            .withColumn("level", level).withColumn("place", F.row_number().over(filling))
            .withColumn("level", F.min_by("level", reached).over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("room", F.col("level") * F.col("weight")),
                               F.col("room")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Every document with the words the mix takes from it, in the mix's order.

    Documents are shuffled by a hash of their content and queue behind the
    others of their source.  A document's virtual finish time is the words of
    its source up to its end, divided by the source's target, so all sources
    advance at the pace of their targets and the whole budget is spent exactly
    at time 1: the range-sorted queue is cut there.  A source whose target is
    larger than itself goes round again, up to `most_repeats` times; the
    document that the cut falls into gives only its first words.

    Adds `size`, `source_size`, `target`, `taken` and `finish_time` (of the first
    copy; null where the source takes no words) to the columns of `docs`, and
    replaces columns of those names.  Null text has size 0, a null source is a
    source of its own, repeated rows are separate documents, and an empty
    table gives an empty result.

    Running sums never gather a source in one task: the shuffled documents of
    a source are cut into about as many ranges as a range has documents, and
    each range starts from the sum of the ranges before it.
    """
    kept = [c for c in docs.columns
            if c not in ("size", "source_size", "target", "taken", "finish_time")]
    bits = max(1, math.ceil(math.log2(max(docs.count(), 2)) / 2))
    # The document's own columns travel as one, so that none can be taken for another.
    queued = docs.select(
        F.struct(*kept).alias("doc"), "doc_id", "source",
        # A key that is never null lets the join below use the window's partitioning.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", "source").alias("place"))
    queued = queued.withColumn("range", F.shiftrightunsigned("place", 64 - bits))
    ranges = queued.groupBy("source", "key", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, most_repeats)
    earlier = (Window.partitionBy("key").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier),
                                                          F.lit(0)))
              .alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
              .select("key", "range", "range_start", "source_size", "target"))
    queue = (Window.partitionBy("key", "range").orderBy("place", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, 0))
    end = F.col("range_start") + F.col("queued")
    budget = F.round("target").cast("long")
    taken = sum((F.greatest(F.lit(0), F.least(
        F.col("size"), budget - F.col("source_size") * turn - (end - F.col("size"))))
        for turn in range(most_repeats)), F.lit(0))
    return (queued.withColumn("queued", F.sum("size").over(queue))
            .join(starts, ["key", "range"])
            .withColumn("taken", taken.cast("long"))
            .withColumn("finish_time", F.when(F.col("target") > 0, end / F.col("target")))
            .orderBy("finish_time", "doc_id")
            .select(*(F.col("doc")[c].alias(c) for c in kept),
                    "size", "source_size", "target", "taken", "finish_time"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: one row per document with the words taken from it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "finish_time", "source")
