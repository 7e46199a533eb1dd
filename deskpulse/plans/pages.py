"""Paged views of the two reports, as the web tables show them.

A page is `size` consecutive rows of the fully ordered report.  The page
number is resolved against the row total (a missing or non-integer page is
page 1, any integer out of range is the last page), so the total is
computed first as a scalar.  The report is sorted and written once with its row
numbers, which come from one count per sorted range; a page is a filter on them.
The last page costs no more than the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.constants import (
    CLOSED_STATUS,
    DEFAULT_AREA,
    DEFAULT_BASE_URL,
    DEFAULT_END,
    DEFAULT_START,
    PAGE_SIZE,
    PREVIEW_WIDTH,
)
from deskpulse.functions.params import parse_date, parse_statuses, resolve_page
from deskpulse.functions.scalar import comment_preview, ticket_link
from deskpulse.operators.ordering import numbered_in_order
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.plans.satisfaction import satisfaction_rows
from deskpulse.plans.tickets_by_area import (
    REPORT_COLUMNS,
    REPORT_ROW_TOTAL_SQL,
    group_area_counts,
    report_row_total,
)
from deskpulse.sources.tables import HelpdeskTables


def _inputs(tables: HelpdeskTables | ReportInputs) -> ReportInputs:
    return tables if isinstance(tables, ReportInputs) else ReportInputs(tables)


def page_rows(df: DataFrame, order: list[Column], page: object, size: int = PAGE_SIZE
              ) -> tuple[DataFrame, int, int, int]:
    """(rows of the page with row_number, page number, page count, total).

    The result is written once to the checkpoint folder; the total and the
    page both read the written rows, so the report is computed only once.
    """
    numbered = numbered_in_order(df, *order)
    total = numbered.count()
    number, num_pages = resolve_page(page, total, size)
    last = number * size
    rows = numbered.where(F.col("row_number").between(last - size + 1, last))
    return rows.orderBy("row_number"), number, num_pages, total


def page_info(df: DataFrame, page: object, size: int = PAGE_SIZE) -> DataFrame:
    """One row: number, num_pages, has_previous, has_next, total."""
    total = df.count()
    number, num_pages = resolve_page(page, total, size)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(number, num_pages, number > 1, number < num_pages, total)],
        "number int, num_pages int, has_previous boolean, has_next boolean, total bigint")


def ticket_order() -> list[Column]:
    """Group name, count descending, area: the tickets report's page order."""
    return [F.col("grupo_requisitante").asc(), F.col("qtde_chamados").desc(),
            F.col("categoria_nivel2").asc()]


def survey_order() -> list[Column]:
    """Area, ticket id, score, comment: the satisfaction report's page order."""
    return [F.col("categoria_nivel2").asc(), F.col("ticket_id").asc(),
            F.col("nota_satisfacao").asc(), F.col("comentario_satisfacao").asc()]


def tickets_by_area_page(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                         end: object = DEFAULT_END, status: object = CLOSED_STATUS,
                         page: object = 2, size: int = PAGE_SIZE) -> DataFrame:
    """One page of the ordered tickets-by-area report with its position columns."""
    report = group_area_counts(_inputs(tables), parse_date(start, "start"),
                               parse_date(end, "end"), parse_statuses(status))
    report = report.select(*REPORT_COLUMNS)
    rows, number, num_pages, total = page_rows(report, ticket_order(), page, size)
    return rows.select(
        "row_number", F.lit(number).cast("int").alias("page_number"),
        F.lit(num_pages).cast("int").alias("num_pages"), F.lit(total).cast("bigint").alias("total"),
        *REPORT_COLUMNS)


def satisfaction_page(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                      end: object = DEFAULT_END, area: str = DEFAULT_AREA, page: object = 1,
                      size: int = PAGE_SIZE, base_url: str = DEFAULT_BASE_URL,
                      width: int = PREVIEW_WIDTH) -> DataFrame:
    """One page of an area's selected surveys with the web table's display columns."""
    detail = satisfaction_rows(_inputs(tables), parse_date(start, "start"),
                               parse_date(end, "end"), area)
    rows, number, num_pages, _ = page_rows(detail, survey_order(), page, size)
    return rows.select(
        "row_number", F.lit(number).cast("int").alias("page_number"),
        F.lit(num_pages).cast("int").alias("num_pages"), "ticket_id", "nota_satisfacao",
        comment_preview(F.col("comentario_satisfacao"), width).alias("comentario_exibido"),
        ticket_link(F.col("ticket_id"), base_url).alias("ticket_link"))


def satisfaction_page_info(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                           end: object = DEFAULT_END, area: str = DEFAULT_AREA,
                           page: object = 1, size: int = PAGE_SIZE) -> DataFrame:
    """Where a page of an area's surveys stands: number, page count, neighbours, row total."""
    detail = satisfaction_rows(_inputs(tables), parse_date(start, "start"),
                               parse_date(end, "end"), area)
    return page_info(detail, page, size)


def report_page_info(tables: HelpdeskTables | ReportInputs, start: object = DEFAULT_START,
                     end: object = DEFAULT_END, status: object = CLOSED_STATUS,
                     area: str = DEFAULT_AREA, page: object = 2, size: int = PAGE_SIZE
                     ) -> DataFrame:
    """Where a page stands within each of the two reports, one row per report.

    Columns report, total, page_number, num_pages, previous_page and next_page
    (null where there is none).
    """
    places = []
    for report, total in report_row_total(tables, start, end, status, area).collect():
        number, num_pages = resolve_page(page, total, size)
        places.append((report, total, number, num_pages, number - 1 if number > 1 else None,
                       number + 1 if number < num_pages else None))
    spark = _inputs(tables).tables.tickets.sparkSession
    return spark.createDataFrame(places, "report string, total bigint, page_number int, "
                                         "num_pages int, previous_page int, next_page int")


def _page_sql(ctes: str, rows: str, order: str, requested: int, columns: str) -> str:
    return ctes + f""",
ordered AS (SELECT *, row_number() OVER (ORDER BY {order}) AS rn FROM ({rows}) r),
info AS (
  SELECT count(*) AS total, CAST(greatest(1, ceil(count(*) / 100.0)) AS INTEGER) AS num_pages
  FROM ordered
),
chosen AS (
  SELECT total, num_pages,
         CASE WHEN {requested} < 1 OR {requested} > num_pages THEN num_pages
              ELSE {requested} END AS page
  FROM info
)
SELECT o.rn AS row_number, CAST(c.page AS INTEGER) AS page_number, c.num_pages, {columns}
FROM ordered o, chosen c
WHERE o.rn > (c.page - 1) * 100 AND o.rn <= c.page * 100"""


TICKETS_BY_AREA_PAGE_SQL = _page_sql(
    q.with_ctes(*q.REPORT_CTES, q.report_rows(f"t.status = 6 AND {q.in_range('t.date')}")
                ).rstrip("\n"),
    """SELECT group_name AS grupo_requisitante, area AS categoria_nivel2,
              count(DISTINCT ticket_id) AS qtde_chamados
       FROM report_rows GROUP BY groups_id, group_name, area""",
    "grupo_requisitante, qtde_chamados DESC, categoria_nivel2",
    2,
    "c.total, o.grupo_requisitante, o.categoria_nivel2, o.qtde_chamados",
)

SATISFACTION_PAGE_SQL = _page_sql(
    q.with_ctes(*q.SURVEY_CTES, q.selected_surveys(q.in_range("t.date"))).rstrip("\n"),
    """SELECT ticket_id, area AS categoria_nivel2, satisfaction AS nota_satisfacao,
              comment AS comentario_satisfacao
       FROM selected WHERE area = 'ORVANTE > TECNOLOGIA'""",
    "categoria_nivel2 NULLS FIRST, ticket_id NULLS FIRST, nota_satisfacao NULLS FIRST, "
    "comentario_satisfacao NULLS FIRST",
    1,
    """o.ticket_id, o.nota_satisfacao,
       CASE WHEN o.comentario_satisfacao IS NULL OR o.comentario_satisfacao = '' THEN '—'
            WHEN length(o.comentario_satisfacao) > 50
              THEN substring(o.comentario_satisfacao, 1, 49) || '…'
            ELSE o.comentario_satisfacao END AS comentario_exibido,
       'https://helpdesk.invalid/ticket?id=' || CAST(o.ticket_id AS VARCHAR) AS ticket_link""",
)


# Page 2 of both reports.
REPORT_PAGE_INFO_SQL = f"""
SELECT report, total, page AS page_number, num_pages,
       CASE WHEN page > 1 THEN page - 1 END AS previous_page,
       CASE WHEN page < num_pages THEN page + 1 END AS next_page
FROM (SELECT *, least(2, num_pages) AS page
      FROM (SELECT *, CAST(greatest(1, ceil(total / 100.0)) AS INTEGER) AS num_pages
            FROM ({REPORT_ROW_TOTAL_SQL})))"""
