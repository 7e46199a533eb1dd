"""Category tree operators: the closure, and the walk and area map read from it.

The category table is an adjacency list (`itilcategories_id` is the parent
id, 0 for a root).  One recursive statement lists every category with each of
its ancestors; everything else about the tree is a filter or an aggregate of
that list.  The tree is a fixed-size dimension (hundreds of rows), so the
recursion is a few small jobs whatever the size of the ticket tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.constants import AREA_LEVEL
from deskpulse.functions.scalar import value_at_level
from deskpulse.session import checked_checkpoint, materialize

# Every (category, ancestor-or-self) pair reachable through existing rows.
_CLOSURE_SQL = """
WITH RECURSIVE up AS (
  SELECT c.id AS cat_id, c.id AS ancestor_id, 0 AS distance, c.level AS ancestor_level,
         c.name AS ancestor_name, c.completename AS ancestor_path,
         c.itilcategories_id AS next_parent
  FROM {categories} c
  UNION ALL
  SELECT u.cat_id, p.id, u.distance + 1, p.level, p.name, p.completename, p.itilcategories_id
  FROM up u
  JOIN {categories} p ON p.id = u.next_parent
)
SELECT * FROM up
"""


def closure_of(categories: DataFrame) -> DataFrame:
    """All (cat_id, ancestor_id) pairs with the ancestor's distance, level, name and path.

    `next_parent` is the ancestor's own parent id; on the topmost row of a
    category it tells how the chain ends (0 for a root, another id when the
    parent row is missing).  A parent cycle runs into Spark's recursion limit
    and fails.
    """
    return categories.sparkSession.sql(_CLOSURE_SQL, categories=categories.select(
        "id", "itilcategories_id", "level", "name", "completename"))


def closure(categories: DataFrame) -> DataFrame:
    """The closure, written once to the shared folder."""
    return materialize(closure_of(categories))


def _distance_at(level: int) -> Column:
    return F.when(F.col("ancestor_level") == level, F.col("distance"))


def ancestor_walk(categories: DataFrame, level: int = AREA_LEVEL) -> DataFrame:
    """The nodes from every category up to its nearest ancestor-or-self of stored `level`.

    Columns: cat_id, parent_id, level, completename, l2_id, l2_name, one row
    per node; the last two are set on the node of that level only.  A chain
    without one is listed to its end.  The stored level is trusted even where
    it is not the true depth; a NULL level never matches.
    """
    nearest = F.min(_distance_at(level)).over(Window.partitionBy("cat_id"))
    return (closure_of(categories).withColumn("nearest", nearest)
            .where(F.col("nearest").isNull() | (F.col("distance") <= F.col("nearest")))
            .select("cat_id", F.col("next_parent").alias("parent_id"),
                    F.col("ancestor_level").alias("level"),
                    F.col("ancestor_path").alias("completename"),
                    *(value_at_level(F.col("ancestor_level"), F.col(c), level).alias(name)
                      for c, name in (("ancestor_id", "l2_id"), ("ancestor_path", "l2_name")))))


def nearest_at_level(closure: DataFrame, level: int = AREA_LEVEL) -> DataFrame:
    """cat_id, l2_id, l2_name: each category's nearest ancestor-or-self of stored `level`."""
    distance = _distance_at(level)
    return closure.groupBy("cat_id").agg(
        F.min_by("ancestor_id", distance).alias("l2_id"),
        F.min_by("ancestor_path", distance).alias("l2_name"))


def checked_area_map(categories: DataFrame, level: int = AREA_LEVEL) -> tuple[DataFrame, int]:
    """(area map, number of categories), written and counted in one pass."""
    written, stats = checked_checkpoint(nearest_at_level(closure_of(categories), level),
                                        F.count(F.lit(1)).alias("rows"))
    return written, int(stats["rows"])


def area_map(categories: DataFrame, level: int = AREA_LEVEL) -> DataFrame:
    """One row per category: cat_id, l2_id, l2_name of its nearest `level` node.

    Roots, orphans (a missing parent ends the chain) and chains without such
    a node get NULL in both columns.
    """
    return checked_area_map(categories, level)[0]


def area_map_at_level(categories: DataFrame, level: int = 3) -> DataFrame:
    """The area map for another stored level: cat_id, target_id, target_name."""
    return area_map(categories, level).select(
        "cat_id", F.col("l2_id").alias("target_id"), F.col("l2_name").alias("target_name")
    )


def category_closure(categories: DataFrame) -> DataFrame:
    """All ancestor–descendant pairs: cat_id, ancestor_id, distance, ancestor_level."""
    return closure(categories).select(
        "cat_id", "ancestor_id", "distance", "ancestor_level"
    )


def chain_ends(closure: DataFrame) -> DataFrame:
    """Per category: depth (existing nodes on its chain) and the id where it ends.

    Columns cat_id, true_depth, end_parent (0 for a healthy root, the absent
    id for a broken chain).
    """
    top = F.max_by(F.col("next_parent"), F.col("distance"))
    return closure.groupBy("cat_id").agg(
        (F.max("distance") + 1).cast("int").alias("true_depth"), top.alias("end_parent")
    )
