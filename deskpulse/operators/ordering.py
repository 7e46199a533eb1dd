"""Numbering the rows of a large sorted result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import checkpoint_root, materialize

# `monotonically_increasing_id` counts a partition's rows in the lower 33 bits.
_PLACE_BITS = 33


def numbered_in_order(df: DataFrame, *order: Column | str, name: str = "row_number") -> DataFrame:
    """The rows of `df` numbered 1, 2, ... in a global order, as column `name`.

    Every task numbers its own range of the sorted rows; a range starts after
    the rows of the ranges before it.  Only one count per partition is brought
    together, never the rows.  The sorted rows are written to the shared
    checkpoint folder first, so the counts and the numbers belong to the same
    ranges; without that folder this fails.
    """
    checkpoint_root(df.sparkSession)
    place = F.monotonically_increasing_id()
    ranged = materialize(df.orderBy(*order).select(
        "*", F.shiftright(place, _PLACE_BITS).alias("_range"),
        place.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("_place")))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count("*").alias("rows")).select(
        "_range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.col("_place") + 1)
            .drop("_range", "_place", "_start"))
