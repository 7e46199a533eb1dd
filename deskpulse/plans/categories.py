"""Queries over the category tree: the walk, the area map, the closure and
the checks that explain why a ticket lands in the fallback area.

The tree is a fixed-size dimension; every result here is at most a few rows
per category, except the subtree counts, which pre-aggregate tickets per
category before touching the tree so the ticket table is scanned once and
never joined row by row to the closure.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.constants import DEFAULT_END, DEFAULT_START
from deskpulse.functions.params import parse_date
from deskpulse.operators import hierarchy
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.sources.tables import HelpdeskTables


def _inputs(tables: HelpdeskTables | ReportInputs) -> ReportInputs:
    return tables if isinstance(tables, ReportInputs) else ReportInputs(tables)


def category_ancestor_walk(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """One row per category per node visited on the climb to a level-2 node."""
    inp = _inputs(tables)
    return hierarchy.ancestor_walk(inp.tables.categories, inp.level)


def category_area_map(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """cat_id, l2_id, l2_name: each category's nearest level-2 node, or NULLs."""
    return _inputs(tables).area_map


def area_map_at_level(tables: HelpdeskTables | ReportInputs, level: int = 3) -> DataFrame:
    """cat_id, target_id, target_name: the nearest node stored at `level`."""
    return hierarchy.area_map_at_level(_inputs(tables).tables.categories, level)


def category_closure(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """cat_id, ancestor_id, distance, ancestor_level for all reachable ancestors."""
    return hierarchy.category_closure(_inputs(tables).tables.categories)


def _chain_ends(categories: DataFrame) -> DataFrame:
    return hierarchy.chain_ends(hierarchy.closure(categories))


def orphan_categories(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Categories whose parent chain ends at an absent, non-zero parent id."""
    cats = _inputs(tables).tables.categories
    ends = _chain_ends(cats)
    broken = ends.where(F.col("end_parent").isNotNull() & (F.col("end_parent") != 0))
    return broken.join(cats.select(F.col("id").alias("cat_id"), "completename"), "cat_id").select(
        "cat_id", "completename", F.col("end_parent").alias("missing_parent_id"),
        F.col("true_depth").alias("steps"))


def category_level_mismatches(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Categories whose stored level is NULL or differs from the depth of their chain."""
    cats = _inputs(tables).tables.categories
    ends = _chain_ends(cats)
    joined = cats.select(F.col("id").alias("cat_id"), "completename",
                         F.col("level").alias("stored_level")).join(ends, "cat_id")
    bad = joined.where(F.col("stored_level").isNull()
                       | (F.col("stored_level") != F.col("true_depth")))
    return bad.select("cat_id", "completename", "stored_level", "true_depth",
                      (F.col("end_parent").isNotNull() & (F.col("end_parent") != 0))
                      .alias("chain_broken"))


def category_path_rebuild(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Each category's path rebuilt from names and parent links, compared with the stored one."""
    cats = _inputs(tables).tables.categories
    closure = hierarchy.closure(cats)
    names = F.sort_array(F.collect_list(F.struct("distance", "ancestor_name")), asc=False)
    paths = closure.groupBy("cat_id").agg(
        F.array_join(F.transform(names, lambda x: x["ancestor_name"]), " > ")
        .alias("rebuilt_path"))
    out = cats.select(F.col("id").alias("cat_id"), "completename").join(paths, "cat_id")
    return out.withColumn("matches", F.col("completename") == F.col("rebuilt_path"))


def category_subtree_ticket_counts(tables: HelpdeskTables | ReportInputs,
                                   start: object = DEFAULT_START, end: object = DEFAULT_END
                                   ) -> DataFrame:
    """Live tickets of each category alone and with all its descendants."""
    inp = _inputs(tables)
    t = inp.tickets(parse_date(start, "start"), parse_date(end, "end"))
    own = t.groupBy(F.col("itilcategories_id").alias("cat_id")).agg(
        F.count(F.lit(1)).alias("own"))
    closure = hierarchy.category_closure(inp.tables.categories)
    sub = closure.join(own, "cat_id").groupBy(F.col("ancestor_id").alias("cat_id")).agg(
        F.sum("own").alias("subtree_tickets"))
    cats = inp.tables.categories.select(F.col("id").alias("cat_id"), "completename")
    out = cats.join(own, "cat_id", "left").join(sub, "cat_id", "left")
    return out.select("cat_id", "completename",
                      F.coalesce("own", F.lit(0)).cast("bigint").alias("own_tickets"),
                      F.coalesce("subtree_tickets", F.lit(0)).cast("bigint")
                      .alias("subtree_tickets"))


def category_area_status(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Per category: l2_id, whether it is a root, and where its chain ends."""
    inp = _inputs(tables)
    cats = inp.tables.categories.select(F.col("id").alias("cat_id"),
                                        F.col("itilcategories_id").alias("parent"))
    return (cats.join(inp.area_map, "cat_id", "left")
            .join(_chain_ends(inp.tables.categories), "cat_id", "left")
            .select("cat_id", "l2_id", (F.col("parent") == 0).alias("is_root"), "end_parent"))


def uncategorised_tickets_by_reason(tables: HelpdeskTables | ReportInputs,
                                    start: object = DEFAULT_START, end: object = DEFAULT_END
                                    ) -> DataFrame:
    """Live tickets of the range without a level-2 area, counted by why."""
    inp = _inputs(tables)
    t = inp.tickets(parse_date(start, "start"), parse_date(end, "end"))
    status = category_area_status(inp)
    joined = t.join(F.broadcast(status) if inp.broadcast_areas else status,
                    t["itilcategories_id"] == status["cat_id"], "left")
    cat = F.col("itilcategories_id")
    reason = (F.when(cat.isNull(), "null").when(cat == 0, "none")
              .when(F.col("cat_id").isNull(), "unknown")
              .when(F.col("l2_id").isNotNull(), None)
              .when(F.col("is_root"), "root")
              .when(F.col("end_parent") != 0, "orphan")
              .otherwise("no_level2"))
    return (joined.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("tickets")))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    import unicodedata

    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def _collisions(df: DataFrame, mode: str, key: F.Column, id_col: str, text_col: str,
                key_name: str, ids_name: str, texts_name: str) -> DataFrame:
    grouped = df.groupBy(key.alias(key_name)).agg(
        F.array_sort(F.collect_set(id_col)).alias(ids_name),
        F.array_sort(F.collect_set(text_col)).alias(texts_name))
    return grouped.where(F.size(ids_name) >= 2).select(
        F.lit(mode).alias("mode"), key_name, ids_name, texts_name)


def duplicate_area_paths(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Level-2 paths held by several ids, byte-exact or after NFC, lower case and right trim.

    Unicode normalisation has no built-in Spark function, so a vectorised
    pandas UDF applies it to the level-2 rows only.
    """
    inp = _inputs(tables)
    l2 = inp.tables.categories.where(F.col("level") == inp.level).select(
        F.col("id"), F.col("completename")).where(F.col("completename").isNotNull())
    folded = F.regexp_replace(F.lower(_nfc(F.col("completename"))), r"\s+$", "")
    exact = _collisions(l2, "exact", F.col("completename"), "id", "completename",
                        "path_key", "cat_ids", "paths")
    fold = _collisions(l2, "folded", folded, "id", "completename", "path_key", "cat_ids",
                       "paths")
    return exact.unionByName(fold)


def _rows(*ctes: str) -> str:
    return q.with_ctes(*ctes)


CLOSURE_CTE = """up AS (
  SELECT id AS cat_id, id AS ancestor_id, 0 AS distance, level AS ancestor_level,
         name AS ancestor_name, itilcategories_id AS next_parent
  FROM categories
  UNION ALL
  SELECT u.cat_id, p.id, u.distance + 1, p.level, p.name, p.itilcategories_id
  FROM up u JOIN categories p ON p.id = u.next_parent
)"""

ENDS_CTE = """ends AS (
  SELECT cat_id, CAST(max(distance) + 1 AS INTEGER) AS true_depth,
         arg_max(next_parent, distance) AS end_parent
  FROM up GROUP BY cat_id
)"""

CATEGORY_ANCESTOR_WALK_SQL = _rows(q.ANCESTORS) + """
SELECT a.cat_id, node.itilcategories_id AS parent_id, node.level, node.completename,
       CASE WHEN node.level = 2 THEN node.id END AS l2_id,
       CASE WHEN node.level = 2 THEN node.completename END AS l2_name
FROM ancestors a JOIN categories node ON node.id = a.node_id
WHERE NOT EXISTS (
  SELECT 1 FROM ancestors b JOIN categories lower_node ON lower_node.id = b.node_id
  WHERE b.cat_id = a.cat_id AND b.steps < a.steps AND lower_node.level = 2)"""

CATEGORY_AREA_MAP_SQL = _rows(q.ANCESTORS, q.AREA_MAP) + "SELECT * FROM area_map"

AREA_MAP_AT_LEVEL_SQL = _rows(
    q.ANCESTORS, q.AREA_MAP.replace("level = 2", "level = 3")) + """
SELECT cat_id, l2_id AS target_id, l2_name AS target_name FROM area_map"""

CATEGORY_CLOSURE_SQL = _rows(CLOSURE_CTE) + """
SELECT cat_id, ancestor_id, CAST(distance AS INTEGER) AS distance, ancestor_level FROM up"""

ORPHAN_CATEGORIES_SQL = _rows(CLOSURE_CTE, ENDS_CTE) + """
SELECT c.id AS cat_id, c.completename, e.end_parent AS missing_parent_id, e.true_depth AS steps
FROM categories c JOIN ends e ON e.cat_id = c.id WHERE e.end_parent <> 0"""

CATEGORY_LEVEL_MISMATCHES_SQL = _rows(CLOSURE_CTE, ENDS_CTE) + """
SELECT c.id AS cat_id, c.completename, c.level AS stored_level, e.true_depth,
       e.end_parent <> 0 AS chain_broken
FROM categories c JOIN ends e ON e.cat_id = c.id
WHERE c.level IS NULL OR c.level <> e.true_depth"""

CATEGORY_PATH_REBUILD_SQL = _rows(CLOSURE_CTE) + """
SELECT c.id AS cat_id, c.completename, r.rebuilt_path, c.completename = r.rebuilt_path AS matches
FROM categories c JOIN (
  SELECT cat_id, string_agg(ancestor_name, ' > ' ORDER BY distance DESC) AS rebuilt_path
  FROM up GROUP BY cat_id) r ON r.cat_id = c.id"""

CATEGORY_SUBTREE_TICKET_COUNTS_SQL = _rows(
    CLOSURE_CTE,
    f"""own AS (
  SELECT itilcategories_id AS cat_id, count(*) AS n FROM tickets
  WHERE is_deleted = 0 AND {q.in_range('date')} GROUP BY 1
)""",
) + """SELECT c.id AS cat_id, c.completename, coalesce(o.n, 0) AS own_tickets,
       coalesce((SELECT sum(o2.n) FROM up u JOIN own o2 ON o2.cat_id = u.cat_id
                 WHERE u.ancestor_id = c.id), 0) AS subtree_tickets
FROM categories c LEFT JOIN own o ON o.cat_id = c.id"""

UNCATEGORISED_TICKETS_BY_REASON_SQL = _rows(q.ANCESTORS, q.AREA_MAP, CLOSURE_CTE, ENDS_CTE) + f"""
SELECT reason, count(*) AS tickets FROM (
  SELECT CASE WHEN t.itilcategories_id IS NULL THEN 'null'
              WHEN t.itilcategories_id = 0 THEN 'none'
              WHEN c.id IS NULL THEN 'unknown'
              WHEN am.l2_id IS NOT NULL THEN NULL
              WHEN c.itilcategories_id = 0 THEN 'root'
              WHEN e.end_parent <> 0 THEN 'orphan'
              ELSE 'no_level2' END AS reason
  FROM tickets t
  LEFT JOIN categories c ON c.id = t.itilcategories_id
  LEFT JOIN area_map am ON am.cat_id = c.id
  LEFT JOIN ends e ON e.cat_id = c.id
  WHERE t.is_deleted = 0 AND {q.in_range('t.date')}
) x WHERE reason IS NOT NULL GROUP BY reason"""

DUPLICATE_AREA_PATHS_SQL = """
WITH l2 AS (SELECT id, completename FROM categories WHERE level = 2 AND completename IS NOT NULL),
keyed AS (
  SELECT 'exact' AS mode, completename AS path_key, id, completename FROM l2
  UNION ALL
  SELECT 'folded', regexp_replace(lower(nfc_normalize(completename)), '\\s+$', ''), id,
         completename FROM l2
)
SELECT mode, path_key, list(DISTINCT id ORDER BY id) AS cat_ids,
       list(DISTINCT completename ORDER BY completename) AS paths
FROM keyed GROUP BY mode, path_key HAVING count(DISTINCT id) >= 2"""
