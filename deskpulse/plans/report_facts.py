"""One stored fact table that answers both reports.

The reports join seven tables for every date range, status and area asked for.
The facts hold the outcome of those joins, one row per live ticket: its area,
the groups of its counted requesters, whether the monitoring bot blocks it, and
its answered surveys.  A report over them is one scan and one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.constants import CLOSED_STATUS, DEFAULT_AREA, DEFAULT_END, DEFAULT_START
from deskpulse.functions.params import parse_date, parse_statuses
from deskpulse.functions.scalar import area_or_fallback, mean_or_zero
from deskpulse.operators.relational import attach_group_name, opened_between, with_status
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.plans.tickets_by_area import REPORT_COLUMNS, sort_ticket_counts
from deskpulse.sources.tables import HelpdeskTables


def _inputs(tables: HelpdeskTables | ReportInputs) -> ReportInputs:
    return tables if isinstance(tables, ReportInputs) else ReportInputs(tables)


def report_facts(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """One row per live ticket, tickets without a date included.

    Columns ticket_id, date, status, area (null if none), group_ids (distinct
    main groups of the counted requesters, ascending), bot_linked, surveys and
    score_sum (distinct answered surveys and their scores added up).  All parts
    meet on the ticket id and are partitioned by it already.
    """
    inp = _inputs(tables)
    tickets = inp.with_area(inp.tickets(columns=["date", "status"]), "left").select(
        "ticket_id", "date", "status", F.col("l2_name").alias("area"))
    groups = inp.counted_links(inp.tickets().select("ticket_id")).groupBy("ticket_id").agg(
        F.sort_array(F.collect_set("groups_id")).alias("group_ids"))
    blocked = inp.blocked().distinct().withColumn("bot_linked", F.lit(True))
    surveys = (inp.surveys().withColumnRenamed("s_ticket", "ticket_id").repartition("ticket_id")
               .groupBy("ticket_id", "survey_id").agg(F.max("satisfaction").alias("score"))
               .groupBy("ticket_id").agg(F.count("*").alias("surveys"),
                                         F.sum("score").alias("score_sum")))
    joined = (tickets.join(groups, "ticket_id", "left").join(blocked, "ticket_id", "left")
              .join(surveys, "ticket_id", "left"))
    return joined.select(
        "ticket_id", "date", "status", "area",
        F.coalesce("group_ids", F.array().cast("array<bigint>")).alias("group_ids"),
        F.coalesce("bot_linked", F.lit(False)).alias("bot_linked"),
        F.coalesce("surveys", F.lit(0)).cast("bigint").alias("surveys"),
        F.coalesce("score_sum", F.lit(0)).cast("bigint").alias("score_sum"))


def build_report_facts(tables: HelpdeskTables | ReportInputs, target: str) -> DataFrame:
    """Write the facts as a new Parquet table at `target` and return it.

    Files are sorted by date within each task, so a date range skips most of a
    file's row groups.
    """
    facts = report_facts(tables)
    facts.sortWithinPartitions("date").write.parquet(target)
    return facts.sparkSession.read.schema(facts.schema).parquet(target)


def tickets_by_area_from_facts(facts: DataFrame, user_groups: DataFrame,
                               start: object = DEFAULT_START, end: object = DEFAULT_END,
                               status: object = CLOSED_STATUS) -> DataFrame:
    """The tickets-by-area report from stored facts; one row per ticket and group, no distinct."""
    chosen = with_status(opened_between(facts, parse_date(start, "start"), parse_date(end, "end")),
                         parse_statuses(status))
    counts = chosen.select(area_or_fallback(F.col("area")).alias("categoria_nivel2"),
                           F.explode("group_ids").alias("groups_id")).groupBy(
        "groups_id", "categoria_nivel2").agg(F.count("*").alias("qtde_chamados"))
    named = attach_group_name(counts, user_groups).withColumnRenamed("group_name",
                                                                     "grupo_requisitante")
    return sort_ticket_counts(named.select(*REPORT_COLUMNS))


def satisfaction_summary_from_facts(facts: DataFrame, start: object = DEFAULT_START,
                                    end: object = DEFAULT_END, area: str = DEFAULT_AREA
                                    ) -> DataFrame:
    """Count and two-decimal mean of an area's answered surveys from stored facts: total, media."""
    chosen = opened_between(facts, parse_date(start, "start"), parse_date(end, "end")).where(
        (F.col("area") == area) & ~F.col("bot_linked"))
    sums = chosen.agg(F.coalesce(F.sum("surveys"), F.lit(0)).alias("total"),
                      F.sum("score_sum").alias("scores"))
    return sums.select("total", mean_or_zero(F.when(
        F.col("total") > 0, F.col("scores") / F.col("total"))).alias("media"))


REPORT_FACTS_SQL = q.with_ctes(*q.REPORT_CTES, q.BLOCKED, q.SURVEYS_ONCE) + """
SELECT t.id AS ticket_id, t.date, t.status, am.l2_name AS area,
       coalesce((SELECT list_sort(list(DISTINCT cu.groups_id))
                 FROM participants p JOIN counted_users cu ON cu.users_id = p.users_id
                 WHERE p.tickets_id = t.id AND p.type = 1), []) AS group_ids,
       EXISTS (SELECT 1 FROM blocked b WHERE b.ticket_id = t.id) AS bot_linked,
       (SELECT count(satisfaction) FROM surveys_once s WHERE s.tickets_id = t.id) AS surveys,
       CAST(coalesce((SELECT sum(satisfaction) FROM surveys_once s WHERE s.tickets_id = t.id), 0)
            AS BIGINT) AS score_sum
FROM tickets t LEFT JOIN area_map am ON am.cat_id = t.itilcategories_id
WHERE t.is_deleted = 0"""
