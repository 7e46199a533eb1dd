"""Data-quality queries over the raw helpdesk extracts.

The extracts are delivered at least once and never cleaned, so these jobs
measure repeats, dangling references and dropped requesters, and split
surveys into clean and quarantined rows before reporting.  Each one
pre-aggregates per key value before joining, so a hot value (the mail
gateway account, the most used category) travels as one counted row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.constants import DEFAULT_END, DEFAULT_START
from deskpulse.functions.params import parse_date
from deskpulse.functions.scalar import status_label
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.session import materialize
from deskpulse.sources.tables import TABLE_NAMES, HelpdeskTables


def _inputs(tables: HelpdeskTables | ReportInputs) -> ReportInputs:
    return tables if isinstance(tables, ReportInputs) else ReportInputs(tables)


def tickets_by_status(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                      end: object = DEFAULT_END) -> DataFrame:
    """Live tickets of the range per status code (NULL included), with its display name."""
    inp = _inputs(tables)
    t = inp.tickets(parse_date(start, "start"), parse_date(end, "end"), columns=["status"])
    counts = t.groupBy("status").agg(F.count(F.lit(1)).alias("tickets"))
    return counts.select("status", status_label(F.col("status")).alias("status_label"),
                         "tickets")


def duplicate_group_names(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Group names held by several ids, byte-exact and after lower case and trimming."""
    g = _inputs(tables).tables.user_groups.select("id", "name").where(F.col("name").isNotNull())
    folded = F.regexp_replace(F.lower(F.col("name")), r"^\s+|\s+$", "")
    out = []
    for mode, key in (("exact", F.col("name")), ("folded", folded)):
        grouped = g.groupBy(key.alias("name_key")).agg(
            F.array_sort(F.collect_set("id")).alias("group_ids"),
            F.array_sort(F.collect_set("name")).alias("names"))
        out.append(grouped.where(F.size("group_ids") >= 2).select(
            F.lit(mode).alias("mode"), "name_key", "group_ids", "names"))
    return out[0].unionByName(out[1])


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, rows, distinct_rows, repeated_ids, null_ids.

    Exact repeats share their id (the first column) and a digest of all
    columns, in which a NULL differs from every value; only these two are
    shuffled, never the texts.
    """
    id_col = df.columns[0]
    row = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns]))
    copies = (df.select(id_col, F.sha2(row, 256).alias("_row")).groupBy(id_col, "_row")
              .agg(F.count(F.lit(1)).alias("_n")))
    per_id = copies.groupBy(id_col).agg(F.sum("_n").alias("_rows"),
                                        F.count(F.lit(1)).alias("_distinct"))
    is_null = F.col(id_col).isNull()
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(~is_null & (F.col("_rows") > 1), 1)).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(is_null, F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("null_ids"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def repeated_rows_by_table(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Rows, distinct rows, repeated ids and NULL ids of each of the seven tables."""
    t = _inputs(tables).tables
    parts = [repeated_rows(t.table(name), name) for name in TABLE_NAMES]
    return reduce(DataFrame.unionByName, parts)


# child table, column, parent table: the references the reports rely on.  A
# relation is named "child.column -> parent" and checks against parent.id.
RELATIONS = (
    ("participants", "tickets_id", "tickets"),
    ("participants", "users_id", "users"),
    ("surveys", "tickets_id", "tickets"),
    ("memberships", "users_id", "users"),
    ("memberships", "groups_id", "user_groups"),
    ("tickets", "itilcategories_id", "categories"),
    ("categories", "itilcategories_id", "categories"),
)


def dangling_reference(child: DataFrame, column: str, parent: DataFrame, relation: str
                       ) -> DataFrame:
    """One row: relation, rows, nulls, zeros, dangling, dangling_values.

    The child column is first reduced to (value, rows); only distinct values
    meet the parent ids in the join.
    """
    values = child.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ids = parent.select(F.col("id").alias("pid")).where(F.col("pid").isNotNull()).distinct()
    joined = values.join(ids, values["v"] == ids["pid"], "left")
    dangling = F.col("v").isNotNull() & (F.col("v") != 0) & F.col("pid").isNull()

    def total(cond: F.Column | None) -> F.Column:
        col = F.col("n") if cond is None else F.when(cond, F.col("n"))
        return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")

    return joined.agg(
        total(None).alias("rows"), total(F.col("v").isNull()).alias("nulls"),
        total(F.col("v") == 0).alias("zeros"), total(dangling).alias("dangling"),
        F.count(F.when(dangling, 1)).alias("dangling_values"),
    ).select(F.lit(relation).alias("relation"), "*")


def dangling_references(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Counts of references to rows that do not exist, per relation."""
    t = _inputs(tables).tables
    parts = [dangling_reference(t.table(child), col, t.table(parent),
                                f"{child}.{col} -> {parent}")
             for child, col, parent in RELATIONS]
    return reduce(DataFrame.unionByName, parts)


def dropped_requesters_by_reason(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Distinct requester links per first rule of the report that drops them (or 'kept')."""
    from deskpulse.operators.relational import main_group

    inp = _inputs(tables)
    t = inp.tables
    pairs = (t.participants.where(F.col("type") == inp.requester_role)
             .select("tickets_id", "users_id").distinct())
    per_user = pairs.groupBy("users_id").agg(F.count(F.lit(1)).alias("links"))
    users = t.users.select(F.col("id").alias("users_id"), "is_active", "is_deleted",
                           F.lit(True).alias("has_user"))
    groups = t.user_groups.select(F.col("id").alias("groups_id"), F.lit(True).alias("has_group"))
    mg = main_group(t.memberships, inp.excluded_groups)
    joined = (per_user.join(users, "users_id", "left").join(mg, "users_id", "left")
              .join(groups, "groups_id", "left"))
    reason = (F.when(F.col("has_user").isNull(), "no_user")
              .when(~F.coalesce(F.col("is_active") == 1, F.lit(False)), "inactive")
              .when(~F.coalesce(F.col("is_deleted") == 0, F.lit(False)), "deleted")
              .when(F.col("groups_id").isNull(), "no_group")
              .when(F.col("has_group").isNull(), "missing_group")
              .otherwise("kept"))
    return joined.groupBy(reason.alias("reason")).agg(F.sum("links").cast("bigint").alias("links"))


def check_surveys(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Every distinct survey with status 'ok' or the first failed check.

    Checks, in order: 'score_out_of_range' (a score outside 0-5),
    'unknown_ticket' (no ticket has the id).  Deleted tickets, second
    surveys and unanswered surveys are fine.  Copies of a survey share its
    ticket id, so they are removed after the join, within its partitions.
    """
    t = _inputs(tables).tables
    ids = t.tickets.select(F.col("id").alias("known_ticket")).distinct()
    joined = t.surveys.join(ids, t.surveys["tickets_id"] == ids["known_ticket"], "left")
    joined = joined.dropDuplicates(["tickets_id", "id"])
    sat = F.col("satisfaction")
    status = (F.when(sat.isNotNull() & ((sat < 0) | (sat > 5)), "score_out_of_range")
              .when(F.col("known_ticket").isNull(), "unknown_ticket")
              .otherwise("ok"))
    return joined.select(*[F.col(c) for c in t.surveys.columns], status.alias("status"))


def validate_surveys(tables: HelpdeskTables | ReportInputs, clean_path: str,
                     quarantine_path: str) -> DataFrame:
    """Write clean surveys and quarantined ones (with their reason) to two tables.

    The checked rows are materialized once for both writes.  Both paths must be
    new; existing data is never replaced.  The returned frame reads the two
    written tables back: survey_id, status, so clean plus quarantined rows
    are exactly the distinct input ids.
    """
    checked = materialize(check_surveys(tables))
    spark = checked.sparkSession
    checked.where(F.col("status") == "ok").drop("status").write.parquet(clean_path)
    checked.where(F.col("status") != "ok").withColumnRenamed("status", "reason").write.parquet(
        quarantine_path)
    clean = spark.read.parquet(clean_path).select(F.col("id").alias("survey_id"),
                                                  F.lit("ok").alias("status"))
    bad = spark.read.parquet(quarantine_path).select(F.col("id").alias("survey_id"),
                                                     F.col("reason").alias("status"))
    return clean.unionByName(bad)


TICKETS_BY_STATUS_SQL = f"""
SELECT status,
       CASE status WHEN 6 THEN 'Fechado' WHEN 1 THEN 'Novo' WHEN 2 THEN 'Atribuído'
                   WHEN 3 THEN 'Planejado' WHEN 4 THEN 'Pendente' END AS status_label,
       count(*) AS tickets
FROM tickets WHERE is_deleted = 0 AND {q.in_range('date')} GROUP BY status"""

DUPLICATE_GROUP_NAMES_SQL = """
WITH keyed AS (
  SELECT 'exact' AS mode, name AS name_key, id, name FROM user_groups WHERE name IS NOT NULL
  UNION ALL
  SELECT 'folded', regexp_replace(lower(name), '^\\s+|\\s+$', '', 'g'), id, name
  FROM user_groups WHERE name IS NOT NULL
)
SELECT mode, name_key, list(DISTINCT id ORDER BY id) AS group_ids,
       list(DISTINCT name ORDER BY name) AS names
FROM keyed GROUP BY mode, name_key HAVING count(DISTINCT id) >= 2"""


def _repeated_sql(table: str, id_col: str = "id") -> str:
    return f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
  (SELECT count(*) FROM (SELECT {id_col} FROM {table} WHERE {id_col} IS NOT NULL
                         GROUP BY {id_col} HAVING count(*) > 1)) AS repeated_ids,
  (SELECT count(*) FROM {table} WHERE {id_col} IS NULL) AS null_ids"""


REPEATED_ROWS_BY_TABLE_SQL = "\nUNION ALL\n".join(_repeated_sql(n) for n in TABLE_NAMES)


def _dangling_sql(child: str, col: str, parent: str) -> str:
    miss = f"c.{col} IS NOT NULL AND c.{col} <> 0 AND p.id IS NULL"
    return f"""SELECT '{child}.{col} -> {parent}' AS relation, count(*) AS rows,
  count(*) FILTER (WHERE c.{col} IS NULL) AS nulls,
  count(*) FILTER (WHERE c.{col} = 0) AS zeros,
  count(*) FILTER (WHERE {miss}) AS dangling,
  count(DISTINCT c.{col}) FILTER (WHERE {miss}) AS dangling_values
FROM {child} c LEFT JOIN (SELECT DISTINCT id FROM {parent}) p ON p.id = c.{col}"""


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(_dangling_sql(*r) for r in RELATIONS)

DROPPED_REQUESTERS_BY_REASON_SQL = q.with_ctes(q.MAIN_GROUP) + """
SELECT reason, count(*) AS links FROM (
  SELECT CASE WHEN u.id IS NULL THEN 'no_user'
              WHEN u.is_active IS DISTINCT FROM 1 THEN 'inactive'
              WHEN u.is_deleted IS DISTINCT FROM 0 THEN 'deleted'
              WHEN mg.groups_id IS NULL THEN 'no_group'
              WHEN g.id IS NULL THEN 'missing_group'
              ELSE 'kept' END AS reason
  FROM (SELECT DISTINCT tickets_id, users_id FROM participants WHERE type = 1) p
  LEFT JOIN users u ON u.id = p.users_id
  LEFT JOIN main_group mg ON mg.users_id = p.users_id
  LEFT JOIN user_groups g ON g.id = mg.groups_id
) x GROUP BY reason"""

VALIDATE_SURVEYS_SQL = """
SELECT s.id AS survey_id,
       CASE WHEN s.satisfaction IS NOT NULL AND (s.satisfaction < 0 OR s.satisfaction > 5)
              THEN 'score_out_of_range'
            WHEN t.id IS NULL THEN 'unknown_ticket' ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM surveys) s LEFT JOIN tickets t ON t.id = s.tickets_id"""

PARTICIPANTS_ONCE_SQL = "SELECT DISTINCT * FROM participants"

SNAPSHOT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {n}"
    for n in TABLE_NAMES)

TICKETS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS tickets,
       count(*) FILTER (WHERE is_deleted = 1) AS deleted
FROM tickets GROUP BY 1"""
