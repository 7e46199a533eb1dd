"""Report exports: the CSV files users download."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.constants import CLOSED_STATUS, DEFAULT_AREA, DEFAULT_END, DEFAULT_START
from deskpulse.functions.params import parse_date
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.plans.satisfaction import level2_areas, satisfaction_rows, summarize
from deskpulse.plans.tickets_by_area import tickets_by_area
from deskpulse.session import materialize
from deskpulse.sources import export
from deskpulse.sources.tables import HelpdeskTables

# The range of a full export: the whole ticket history.
WHOLE_START = dt.date(2023, 1, 1)
WHOLE_END = dt.date(2026, 12, 31)


def _inputs(tables: HelpdeskTables | ReportInputs) -> ReportInputs:
    return tables if isinstance(tables, ReportInputs) else ReportInputs(tables)


def export_tickets_by_area(tables: HelpdeskTables | ReportInputs, folder: str,
                           start: object = DEFAULT_START, end: object = DEFAULT_END,
                           status: object = CLOSED_STATUS) -> str:
    """Write the whole tickets-by-area report as `<folder>/chamados_por_area_<start>_<end>.csv/`.

    The report has at most one row per group and area, a size set by the
    dimensions rather than the ticket history, so it is written as one file.
    """
    start_d, end_d = parse_date(start, "start"), parse_date(end, "end")
    report = tickets_by_area(tables, start_d, end_d, status)
    path = f"{folder.rstrip('/')}/{export.tickets_csv_name(start_d, end_d)}"
    return export.export_tickets_csv(report, path, single_file=True)


def export_satisfaction(tables: HelpdeskTables | ReportInputs, folder: str,
                        start: object = DEFAULT_START, end: object = DEFAULT_END,
                        area: str = DEFAULT_AREA, labels: Mapping[str, str] | None = None,
                        single_file: bool = False) -> str:
    """Write an area's satisfaction detail with its footer line."""
    start_d, end_d = parse_date(start, "start"), parse_date(end, "end")
    detail = satisfaction_rows(_inputs(tables), start_d, end_d, area)
    summary = summarize(detail, area, start_d, end_d, labels)
    path = f"{folder.rstrip('/')}/{export.satisfaction_csv_name(start_d, end_d)}"
    return export.export_satisfaction_csv(detail, summary, path, single_file)


def satisfaction_export_bytes(tables: HelpdeskTables | ReportInputs, folder: str,
                              start: object = WHOLE_START, end: object = WHOLE_END,
                              area: str = DEFAULT_AREA) -> DataFrame:
    """Write an area's satisfaction CSV and return its exact records.

    The file lies in `folder` as part files, each of them a range of the records.
    Columns record_number (from 1, in file order) and record, line end included.
    """
    start_d, end_d = parse_date(start, "start"), parse_date(end, "end")
    detail = materialize(satisfaction_rows(_inputs(tables), start_d, end_d, area))
    records = export.satisfaction_records(detail, summarize(detail, area, start_d, end_d))
    export.write_records(records, f"{folder.rstrip('/')}/"
                         f"{export.satisfaction_csv_name(start_d, end_d)}")
    return records


def export_satisfaction_all_areas(tables: HelpdeskTables | ReportInputs, folder: str,
                                  start: object = DEFAULT_START, end: object = DEFAULT_END,
                                  labels: Mapping[str, str] | None = None) -> DataFrame:
    """One satisfaction CSV per level-2 area in one run: `folder/area=<path>/part-*.csv`.

    Every level-2 path gets a file, empty areas with header and footer only.
    Returns area, rows_written, footer.
    """
    inp = _inputs(tables)
    sel = inp.selected_surveys(parse_date(start, "start"), parse_date(end, "end"),
                               survey_columns=["comment"])
    detail = sel.select("ticket_id", F.col("l2_name").alias("categoria_nivel2"),
                        F.col("satisfaction").alias("nota_satisfacao"),
                        F.col("comment").alias("comentario_satisfacao"))
    areas = level2_areas(inp.tables.categories, inp.level)
    return export.export_satisfaction_by_area(detail, areas, folder, labels)


def _csv_field(col: str) -> str:
    """DuckDB expression writing one text field in the export dialect."""
    special = (f"strpos({col}, ';') > 0 OR strpos({col}, '\"') > 0 "
               f"OR strpos({col}, chr(10)) > 0 OR strpos({col}, chr(13)) > 0")
    return (f"CASE WHEN {col} IS NULL THEN '' WHEN {special} "
            f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE {col} END")


# The lines of the tickets-by-area export as Spark's text reader returns them
# (it drops the byte-order mark): the header, then one line per report row.
EXPORT_TICKETS_BY_AREA_SQL = q.with_ctes(
    *q.REPORT_CTES, q.report_rows(f"t.status = 6 AND {q.in_range('t.date')}"),
    """counts AS (
  SELECT group_name AS g, area AS a, count(DISTINCT ticket_id) AS n
  FROM report_rows GROUP BY groups_id, group_name, area
)""",
) + f"""SELECT 'Grupo requisitante;Área do chamado;Quantidade de chamados' AS value
UNION ALL
SELECT {_csv_field('g')} || ';' || {_csv_field('a')} || ';' || CAST(n AS VARCHAR) FROM counts"""


def _footer_number(x: str) -> str:
    return f"CASE WHEN {x} = floor({x}) THEN format('{{:.1f}}', {x}) ELSE CAST({x} AS VARCHAR) END"


# The satisfaction export's records over the whole history.
SATISFACTION_EXPORT_RECORDS_SQL = q.with_ctes(
    *q.SURVEY_CTES, q.selected_surveys(q.in_range("t.date", "2023-01-01", "2026-12-31")),
    """detail AS (
  SELECT CAST(ticket_id AS VARCHAR) AS id, area, CAST(satisfaction AS VARCHAR) AS score, comment,
         row_number() OVER (ORDER BY ticket_id, satisfaction, coalesce(comment, '')) AS place
  FROM selected WHERE area = 'ORVANTE > TECNOLOGIA'
), stats AS (
  SELECT count(*) AS n, coalesce(round(avg(satisfaction), 2), 0.0) AS media
  FROM selected WHERE area = 'ORVANTE > TECNOLOGIA'
)""") + f"""
SELECT 1 AS record_number,
       chr(65279) || 'Chamado;Área Responsável;Avaliação da pesquisa;Comentário' || chr(10) AS record
UNION ALL
SELECT place + 1, id || ';' || {_csv_field('area')} || ';' || score || ';' ||
       {_csv_field('comment')} || chr(10) FROM detail
UNION ALL
SELECT n + 2, 'Total chamados: ' || n || ';ORVANTE > TECNOLOGIA;Média: ' ||
       {_footer_number('media')} || ';' || chr(10) FROM stats"""
