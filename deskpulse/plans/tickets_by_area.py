"""The tickets-by-area report and its variants.

The report counts, for each requester group and level-2 area, the distinct
live tickets of a status opened in a date range.  A ticket's requesters are
its role-1 participants whose user is active and not deleted; a requester's
group is the lowest-numbered group they belong to other than "everybody",
and it must exist.  Uncategorised tickets are filed under the fallback area.

Plan shape: the ticket scan takes the date, status and deletion filters;
the area comes from a broadcast of the (fixed-size) category area map; the
ticket-to-requester join shuffles both sides on the ticket id, the
requester-to-group join on the user id (adaptive execution splits the
gateway account's hot partition); the distinct count is a two-level
aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.constants import CLOSED_STATUS, DEFAULT_END, DEFAULT_START, OPEN_STATUSES
from deskpulse.functions.params import parse_date, parse_statuses
from deskpulse.functions.scalar import month_start, month_to_date_range
from deskpulse.operators.relational import count_distinct_tickets, report_columns, result_total
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.sources.sql import bound_query
from deskpulse.sources.tables import HelpdeskTables, read_parquet_tables

REPORT_COLUMNS = ("grupo_requisitante", "categoria_nivel2", "qtde_chamados")


def _inputs(tables: HelpdeskTables | ReportInputs) -> ReportInputs:
    return tables if isinstance(tables, ReportInputs) else ReportInputs(tables)


def sort_ticket_counts(report: DataFrame) -> DataFrame:
    """Group name ascending, count descending, then area as a tie-breaker."""
    return report.orderBy(
        F.col("grupo_requisitante").asc(), F.col("qtde_chamados").desc(),
        F.col("categoria_nivel2").asc()
    )


def report_links(tables: HelpdeskTables | ReportInputs, start: dt.date | None,
                 end: dt.date | None, statuses: Iterable[int] | None,
                 whole_end_day: bool = False, require_date: bool = False,
                 ticket_columns: Iterable[str] = ()) -> DataFrame:
    """Counted (ticket, requester) rows: ticket_id, area, users_id, groups_id, group_name."""
    inp = _inputs(tables)
    t = inp.tickets(start, end, statuses, whole_end_day, require_date, ticket_columns)
    t = inp.with_area(t, "left").select(
        "ticket_id", inp.area_text().alias("area"), *ticket_columns
    )
    return inp.counted_links(t)


def group_area_counts(tables: HelpdeskTables | ReportInputs, start: dt.date | None,
                      end: dt.date | None, statuses: Iterable[int] | None,
                      whole_end_day: bool = False, by: Iterable[str] = (),
                      require_date: bool = False, ticket_columns: Iterable[str] = (),
                      approximate: bool = False) -> DataFrame:
    """groups_id, grupo_requisitante, categoria_nivel2, qtde_chamados (+ `by` keys)."""
    keys = [*by, "groups_id", "group_name", "area"]
    rows = report_links(tables, start, end, statuses, whole_end_day, require_date,
                        ticket_columns)
    if approximate:
        alias = "qtde_chamados_est"
        agg = rows.groupBy(*keys).agg(
            F.approx_count_distinct("ticket_id", rsd=0.02).cast("double").alias(alias))
    else:
        alias = "qtde_chamados"
        agg = count_distinct_tickets(rows, keys, "ticket_id", alias)
    names = {**{k: k for k in by}, "groups_id": "groups_id",
             "group_name": "grupo_requisitante", "area": "categoria_nivel2", alias: alias}
    return report_columns(agg, names)


def tickets_by_area(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                    end: object = DEFAULT_END, status: object = CLOSED_STATUS,
                    whole_end_day: bool = False) -> DataFrame:
    """The first report: distinct tickets per requester group and level-2 area.

    Columns grupo_requisitante, categoria_nivel2, qtde_chamados, ordered by
    group name, then count descending.  Two groups sharing a name stay two
    rows; a ticket with requesters in two groups counts in both, so the
    counts do not add up to a ticket total.
    """
    start_d, end_d = parse_date(start, "start"), parse_date(end, "end")
    statuses = parse_statuses(status)
    counts = group_area_counts(tables, start_d, end_d, statuses, whole_end_day)
    return sort_ticket_counts(counts.select(*REPORT_COLUMNS))


def tickets_by_area_whole_day(tables: HelpdeskTables | ReportInputs,
                              start: object = DEFAULT_START, end: object = DEFAULT_END,
                              status: object = CLOSED_STATUS) -> DataFrame:
    """The report with the end date covering the whole last day."""
    return tickets_by_area(tables, start, end, status, whole_end_day=True)


def open_backlog_by_area(tables: HelpdeskTables | ReportInputs,
                         statuses: object = OPEN_STATUSES, start: object = DEFAULT_START,
                         end: object = DEFAULT_END) -> DataFrame:
    """The report over several statuses at once (default: the open backlog).

    A ticket counts once per group and area whatever its status.
    """
    return tickets_by_area(tables, start, end, parse_statuses(statuses))


def month_to_date_tickets_by_area(tables: HelpdeskTables | ReportInputs,
                                  as_of: object | None = None,
                                  status: object = CLOSED_STATUS) -> DataFrame:
    """The report over the first day of `as_of`'s month to `as_of` (today by default).

    'Today' is taken when the function is called, not when it is imported.
    """
    day = dt.date.today() if as_of is None else parse_date(as_of, "as_of")
    start, end = month_to_date_range(day)
    return tickets_by_area(tables, start, end, status)


def tickets_by_area_all_statuses(tables: HelpdeskTables | ReportInputs,
                                 start: object = DEFAULT_START,
                                 end: object = DEFAULT_END) -> DataFrame:
    """One pass over every status: status, grupo_requisitante, categoria_nivel2, qtde_chamados."""
    start_d, end_d = parse_date(start, "start"), parse_date(end, "end")
    inp = _inputs(tables)
    t = inp.tickets(start_d, end_d, columns=["status"]).where(F.col("status").isNotNull())
    t = inp.with_area(t, "left").select("ticket_id", "status", inp.area_text().alias("area"))
    rows = inp.counted_links(t)
    agg = rows.groupBy("status", "groups_id", "group_name", "area").agg(
        F.countDistinct("ticket_id").alias("qtde_chamados"))
    return agg.select("status", F.col("group_name").alias("grupo_requisitante"),
                      F.col("area").alias("categoria_nivel2"), "qtde_chamados")


def tickets_by_area_monthly(tables: HelpdeskTables | ReportInputs,
                            status: object = CLOSED_STATUS) -> DataFrame:
    """Report counts per calendar month of opening over the whole history."""
    statuses = parse_statuses(status)
    inp = _inputs(tables)
    t = inp.tickets(statuses=statuses, require_date=True, columns=["date"])
    t = inp.with_area(t, "left").select(
        "ticket_id", month_start(F.col("date")).alias("month"), inp.area_text().alias("area"))
    rows = inp.counted_links(t)
    agg = rows.groupBy("month", "groups_id", "group_name", "area").agg(
        F.countDistinct("ticket_id").alias("qtde_chamados"))
    return agg.select("month", F.col("group_name").alias("grupo_requisitante"),
                      F.col("area").alias("categoria_nivel2"), "qtde_chamados")


def approx_tickets_by_area(tables: HelpdeskTables | ReportInputs,
                           start: object = DEFAULT_START, end: object = DEFAULT_END,
                           status: object = CLOSED_STATUS) -> DataFrame:
    """The report's rows with HyperLogLog++ estimates (2% relative error) of the counts.

    The set of rows is exact; only the counts are estimated, from sketches
    merged across partitions, so no distinct ticket set is ever gathered.
    """
    counts = group_area_counts(tables, parse_date(start, "start"), parse_date(end, "end"),
                               parse_statuses(status), approximate=True)
    return counts.select("grupo_requisitante", "categoria_nivel2", "qtde_chamados_est")


def approx_distinct_requesters_by_area(tables: HelpdeskTables | ReportInputs,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct requesters per area over all live tickets (any date).

    Requesters are the non-NULL users of role-1 links, without user checks
    (the anonymous user 0 included).  Sketches are built per partition and
    merged, so the gateway account's many links never meet in one task.
    """
    inp = _inputs(tables)
    t = inp.with_area(inp.tickets(), "left").select("ticket_id", inp.area_text().alias("area"))
    links = inp.requester_links()
    rows = t.join(links, t["ticket_id"] == links["tickets_id"], "inner")
    return rows.groupBy("area").agg(
        F.approx_count_distinct("users_id", rsd=rsd).cast("double").alias("requesters_est"))


def area_share_within_group(tables: HelpdeskTables | ReportInputs,
                            start: object = DEFAULT_START, end: object = DEFAULT_END,
                            status: object = CLOSED_STATUS) -> DataFrame:
    """Each report row with its share of the group's summed counts."""
    counts = group_area_counts(tables, parse_date(start, "start"), parse_date(end, "end"),
                               parse_statuses(status))
    group_total = F.sum("qtde_chamados").over(Window.partitionBy("groups_id"))
    return counts.withColumn("share", F.col("qtde_chamados") / group_total)


def top_areas_per_group(tables: HelpdeskTables | ReportInputs,
                        start: object = DEFAULT_START, end: object = DEFAULT_END,
                        status: object = CLOSED_STATUS, k: int = 3) -> DataFrame:
    """The k areas with the most counted tickets per group (ties broken by area)."""
    counts = group_area_counts(tables, parse_date(start, "start"), parse_date(end, "end"),
                               parse_statuses(status))
    order = Window.partitionBy("groups_id").orderBy(
        F.col("qtde_chamados").desc(), F.col("categoria_nivel2").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("groups_id", "grupo_requisitante", F.col("rank").cast("int"),
                         "categoria_nivel2", "qtde_chamados")


def top_requesters_per_group(tables: HelpdeskTables | ReportInputs,
                             start: object = DEFAULT_START, end: object = DEFAULT_END,
                             k: int = 5) -> DataFrame:
    """The k users with the most counted tickets per group, any status.

    The per-(group, user) counts are aggregated first; the top-k filter is
    planned as a window group limit, which keeps only k rows per group in
    each partition before the shuffle, so a large group never reaches one
    task whole.
    """
    inp = _inputs(tables)
    t = inp.tickets(parse_date(start, "start"), parse_date(end, "end"))
    # Dealt out by all three keys, so a hot user's links stay split after the join.
    rows = inp.counted_links(t.select("ticket_id")).repartition(
        "groups_id", "users_id", "ticket_id")
    per_user = rows.groupBy("groups_id", "users_id").agg(
        F.countDistinct("ticket_id").alias("tickets"))
    order = Window.partitionBy("groups_id").orderBy(F.col("tickets").desc(),
                                                    F.col("users_id").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("groups_id", F.col("rank").cast("int"), "users_id", "tickets")


def group_ticket_totals(tables: HelpdeskTables | ReportInputs,
                        start: object = DEFAULT_START, end: object = DEFAULT_END,
                        status: object = CLOSED_STATUS) -> DataFrame:
    """Distinct tickets per requester main group across all areas."""
    inp = _inputs(tables)
    t = inp.tickets(parse_date(start, "start"), parse_date(end, "end"),
                    parse_statuses(status))
    rows = inp.counted_links(t.select("ticket_id"))
    agg = rows.groupBy("groups_id", "group_name").agg(F.countDistinct("ticket_id").alias("tickets"))
    return agg.select("groups_id", F.col("group_name").alias("grupo_requisitante"), "tickets")


def area_ticket_totals(tables: HelpdeskTables | ReportInputs,
                       start: object = DEFAULT_START, end: object = DEFAULT_END,
                       status: object = CLOSED_STATUS) -> DataFrame:
    """Distinct tickets per area with the report's ticket filters, no requester rules."""
    inp = _inputs(tables)
    t = inp.tickets(parse_date(start, "start"), parse_date(end, "end"),
                    parse_statuses(status))
    t = inp.with_area(t, "left")
    return t.groupBy(inp.area_text().alias("categoria_nivel2")).agg(
        F.countDistinct("ticket_id").alias("tickets"))


def counted_requesters(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Distinct requester links the report counts: tickets_id, users_id, groups_id, group_name.

    Tickets are not filtered here (deleted or missing tickets included).
    """
    inp = _inputs(tables)
    links = inp.requester_links().distinct()
    return inp.join_counted_users(links).select(
        "tickets_id", "users_id", "groups_id", "group_name")


def user_main_group(tables: HelpdeskTables | ReportInputs,
                    excluded_groups: Iterable[int] | None = None) -> DataFrame:
    """Each user's smallest group id outside the excluded set: users_id, groups_id."""
    from deskpulse.operators.relational import main_group

    inp = _inputs(tables)
    excluded = inp.excluded_groups if excluded_groups is None else tuple(excluded_groups)
    return main_group(inp.tables.memberships, excluded)


def ticket_area_lookup(tables: HelpdeskTables | ReportInputs) -> DataFrame:
    """Every ticket (deleted ones included) with its level-2 area or the fallback."""
    inp = _inputs(tables)
    t = inp.tables.tickets.select(F.col("id").alias("ticket_id"), "itilcategories_id")
    t = inp.with_area(t, "left")
    return t.select("ticket_id", "itilcategories_id", "l2_id", inp.area_text().alias("area"))


def report_row_total(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                     end: object = DEFAULT_END, status: object = CLOSED_STATUS,
                     area: str | None = None) -> DataFrame:
    """The totals shown above both reports: report, total.

    For the tickets report the total is its number of rows (group/area
    pairs), not a ticket count; for the satisfaction report, its survey rows.
    """
    from deskpulse.constants import DEFAULT_AREA
    from deskpulse.plans.satisfaction import satisfaction_rows

    inp = _inputs(tables)
    start_d, end_d = parse_date(start, "start"), parse_date(end, "end")
    pairs = group_area_counts(inp, start_d, end_d, parse_statuses(status))
    first = result_total(pairs).select(F.lit("tickets_by_area").alias("report"), "total")
    detail = satisfaction_rows(inp, start_d, end_d, area or DEFAULT_AREA)
    second = result_total(detail).select(F.lit("satisfaction_detail").alias("report"), "total")
    return first.unionByName(second)


# The report as one statement whose date and status values are bound as named
# parameters. `links` ties tickets to their requesters, `requesters` holds the
# users whose requests count with their group, `areas` the level-2 path of every
# category.
TICKETS_BY_AREA_BOUND_STATEMENT = """
SELECT group_name AS grupo_requisitante, area AS categoria_nivel2, count(*) AS qtde_chamados
FROM (
  SELECT DISTINCT groups_id, group_name, coalesce(l2_name, :fallback) AS area, tickets_id
  FROM (
    SELECT id AS tickets_id, itilcategories_id AS cat_id FROM {tickets}
    WHERE is_deleted = 0 AND status = try_cast(:status AS INT)
      AND date >= CAST(:start AS TIMESTAMP_NTZ) AND date <= CAST(:end AS TIMESTAMP_NTZ)
  )
  JOIN {links} USING (tickets_id)
  JOIN {requesters} USING (users_id)
  LEFT JOIN {areas} USING (cat_id)
)
GROUP BY groups_id, group_name, area
ORDER BY grupo_requisitante, qtde_chamados DESC, categoria_nivel2
"""


def tickets_by_area_bound_sql(spark: SparkSession, tables: HelpdeskTables,
                              start: object = DEFAULT_START, end: object = DEFAULT_END,
                              status: object = CLOSED_STATUS) -> DataFrame:
    """The report as one SQL statement with start, end and status bound as parameters.

    Values never enter the statement text.  The status is bound as given and
    converted inside the statement, so text such as '6' behaves as 6 while
    text holding quotes or SQL is only a value that matches no status.
    Dates must parse as dates.
    """
    from deskpulse.constants import FALLBACK_AREA

    args = {
        "start": parse_date(start, "start"),
        "end": parse_date(end, "end"),
        "status": status if isinstance(status, int) else str(status),
        "fallback": FALLBACK_AREA,
    }
    inp = _inputs(tables)
    return bound_query(spark, TICKETS_BY_AREA_BOUND_STATEMENT, args, tickets=inp.tables.tickets,
                       links=inp.requester_links(), requesters=inp.counted_users,
                       areas=inp.area_map)


def read_and_report(spark: SparkSession, root: str, **params: object) -> DataFrame:
    """The first report over a Parquet snapshot folder."""
    return tickets_by_area(read_parquet_tables(spark, root), **params)


TICKETS_BY_AREA_SQL = q.with_ctes(
    *q.REPORT_CTES,
    q.report_rows(f"t.status = 6 AND {q.in_range('t.date')}"),
) + """SELECT group_name AS grupo_requisitante, area AS categoria_nivel2,
       count(DISTINCT ticket_id) AS qtde_chamados
FROM report_rows GROUP BY groups_id, group_name, area"""

_REPORT_SELECT = """SELECT group_name AS grupo_requisitante, area AS categoria_nivel2,
       count(DISTINCT ticket_id) AS qtde_chamados
FROM report_rows GROUP BY groups_id, group_name, area"""

TICKETS_BY_AREA_WHOLE_DAY_SQL = q.with_ctes(
    *q.REPORT_CTES,
    q.report_rows("t.status = 6 AND t.date >= TIMESTAMP '2025-01-01 00:00:00' "
                  "AND t.date < TIMESTAMP '2026-01-01 00:00:00'"),
) + _REPORT_SELECT

OPEN_BACKLOG_BY_AREA_SQL = q.with_ctes(
    *q.REPORT_CTES, q.report_rows(f"t.status IN (1, 2, 3, 4) AND {q.in_range('t.date')}")
) + _REPORT_SELECT

MONTH_TO_DATE_TICKETS_BY_AREA_SQL = q.with_ctes(
    *q.REPORT_CTES,
    q.report_rows(f"t.status = 6 AND {q.in_range('t.date', '2026-03-01', '2026-03-15')}"),
) + _REPORT_SELECT

TICKETS_BY_AREA_ALL_STATUSES_SQL = q.with_ctes(
    *q.REPORT_CTES,
    q.report_rows(f"t.status IS NOT NULL AND {q.in_range('t.date')}", ", t.status"),
) + """SELECT status, group_name AS grupo_requisitante, area AS categoria_nivel2,
       count(DISTINCT ticket_id) AS qtde_chamados
FROM report_rows GROUP BY status, groups_id, group_name, area"""

TICKETS_BY_AREA_MONTHLY_SQL = q.with_ctes(
    *q.REPORT_CTES,
    q.report_rows("t.status = 6 AND t.date IS NOT NULL",
                  ", CAST(date_trunc('month', t.date) AS DATE) AS month"),
) + """SELECT month, group_name AS grupo_requisitante, area AS categoria_nivel2,
       count(DISTINCT ticket_id) AS qtde_chamados
FROM report_rows GROUP BY month, groups_id, group_name, area"""

_GROUP_AREA_COUNTS = q.with_ctes(
    *q.REPORT_CTES,
    q.report_rows(f"t.status = 6 AND {q.in_range('t.date')}"),
    """counts AS (
  SELECT groups_id, group_name AS grupo_requisitante, area AS categoria_nivel2,
         count(DISTINCT ticket_id) AS qtde_chamados
  FROM report_rows GROUP BY groups_id, group_name, area
)""",
)

AREA_SHARE_WITHIN_GROUP_SQL = _GROUP_AREA_COUNTS + """
SELECT groups_id, grupo_requisitante, categoria_nivel2, qtde_chamados,
       qtde_chamados / sum(qtde_chamados) OVER (PARTITION BY groups_id) AS share
FROM counts"""

TOP_AREAS_PER_GROUP_SQL = _GROUP_AREA_COUNTS + """
SELECT groups_id, grupo_requisitante, CAST(rank AS INTEGER) AS rank, categoria_nivel2,
       qtde_chamados
FROM (SELECT *, row_number() OVER (PARTITION BY groups_id
             ORDER BY qtde_chamados DESC, categoria_nivel2 ASC) AS rank FROM counts) r
WHERE rank <= 3"""

TOP_REQUESTERS_PER_GROUP_SQL = q.with_ctes(
    *q.REPORT_CTES, q.report_rows(q.in_range("t.date"), ", p.users_id")
) + """SELECT groups_id, CAST(rank AS INTEGER) AS rank, users_id, tickets FROM (
  SELECT groups_id, users_id, tickets,
         row_number() OVER (PARTITION BY groups_id ORDER BY tickets DESC, users_id) AS rank
  FROM (SELECT groups_id, users_id, count(DISTINCT ticket_id) AS tickets
        FROM report_rows GROUP BY groups_id, users_id) x
) r WHERE rank <= 5"""

GROUP_TICKET_TOTALS_SQL = q.with_ctes(
    *q.REPORT_CTES, q.report_rows(f"t.status = 6 AND {q.in_range('t.date')}")
) + """SELECT groups_id, group_name AS grupo_requisitante, count(DISTINCT ticket_id) AS tickets
FROM report_rows GROUP BY groups_id, group_name"""

AREA_TICKET_TOTALS_SQL = q.with_ctes(q.ANCESTORS, q.AREA_MAP) + f"""
SELECT coalesce(am.l2_name, {q.FALLBACK_SQL}) AS categoria_nivel2, count(DISTINCT t.id) AS tickets
FROM tickets t LEFT JOIN area_map am ON am.cat_id = t.itilcategories_id
WHERE t.is_deleted = 0 AND t.status = 6 AND {q.in_range('t.date')}
GROUP BY 1"""

COUNTED_REQUESTERS_SQL = q.with_ctes(q.MAIN_GROUP, q.COUNTED_USERS) + """
SELECT DISTINCT p.tickets_id, p.users_id, cu.groups_id, cu.group_name
FROM participants p JOIN counted_users cu ON cu.users_id = p.users_id
WHERE p.type = 1 AND p.tickets_id IS NOT NULL"""

USER_MAIN_GROUP_SQL = q.with_ctes(q.MAIN_GROUP) + "SELECT users_id, groups_id FROM main_group"

TICKET_AREA_LOOKUP_SQL = q.with_ctes(q.ANCESTORS, q.AREA_MAP) + f"""
SELECT t.id AS ticket_id, t.itilcategories_id, am.l2_id,
       coalesce(am.l2_name, {q.FALLBACK_SQL}) AS area
FROM tickets t LEFT JOIN area_map am ON am.cat_id = t.itilcategories_id"""

REPORT_ROW_TOTAL_SQL = q.with_ctes(
    *q.REPORT_CTES, q.BLOCKED, q.SURVEYS_ONCE,
    q.report_rows(f"t.status = 6 AND {q.in_range('t.date')}"),
    q.selected_surveys(q.in_range("t.date")),
) + """SELECT 'tickets_by_area' AS report,
       (SELECT count(*) FROM (SELECT DISTINCT groups_id, area FROM report_rows)) AS total
UNION ALL
SELECT 'satisfaction_detail',
       (SELECT count(*) FROM selected WHERE area = 'ORVANTE > TECNOLOGIA')"""

BLOCKED_TICKETS_SQL = q.with_ctes(q.BLOCKED) + "SELECT ticket_id FROM blocked"


def tickets_by_area_collated(tables: HelpdeskTables | ReportInputs,
                             start: object = DEFAULT_START, end: object = DEFAULT_END,
                             status: object = CLOSED_STATUS,
                             collation: str = "UNICODE_CI_AI_RTRIM") -> DataFrame:
    """The report with area paths compared under a database-style collation.

    Paths that differ only by case, accents (composed or decomposed) or
    trailing spaces form one row, as they would under a case- and
    accent-insensitive collation.  categoria_nivel2 shows the binary-smallest
    spelling and `variants` lists every spelling merged into the row.  Each
    ticket has one area, so a merged count is the sum of its variants'.
    """
    rows = report_links(tables, parse_date(start, "start"), parse_date(end, "end"),
                        parse_statuses(status))
    binary = F.collate(F.col("area"), "UTF8_BINARY")
    agg = rows.groupBy("groups_id", "group_name",
                       F.collate(F.col("area"), collation).alias("area_key")).agg(
        F.countDistinct("ticket_id").alias("qtde_chamados"),
        F.min(binary).alias("categoria_nivel2"),
        F.array_sort(F.collect_set(binary)).alias("variants"))
    return agg.select(F.col("group_name").alias("grupo_requisitante"), "categoria_nivel2",
                      "qtde_chamados", "variants")
