"""Spreadsheet-ready CSV exports of the two reports.

The dialect is the one spreadsheets open directly: UTF-8 with a byte-order
mark, ';' between fields, '\\n' line ends, fields quoted only when they hold
';', a quote or a line break, quotes doubled, and NULL written as an empty
field.  Comments are written verbatim, so a comment starting with '=' may be
taken for a formula by a spreadsheet.

Header and footer lines travel as ordinary rows with a section number, so a
globally sorted write puts the header in the first part file and the footer
in the last: the part files, concatenated in name order, are the export.
`single_file=True` writes one file (the layout spreadsheets expect) through a single
final task; it is meant for results whose size does not grow with the
ticket history, such as the tickets-by-area report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.constants import SATISFACTION_CSV_HEADERS, TICKETS_CSV_HEADERS
from deskpulse.functions.scalar import area_label, mean_or_zero, shortest_number, summary_text
from deskpulse.operators.ordering import numbered_in_order
from deskpulse.session import materialize

BOM = "\ufeff"

CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "header": "false",
}


def tickets_csv_name(start: dt.date, end: dt.date) -> str:
    return f"chamados_por_area_{start.isoformat()}_{end.isoformat()}.csv"


def satisfaction_csv_name(start: dt.date, end: dt.date) -> str:
    return f"media_satisfacao{start.isoformat()}_{end.isoformat()}.csv"


def _string_cols(n: int) -> list[str]:
    return [f"c{i}" for i in range(n)]


def header_row(spark, headers: Sequence[str]) -> DataFrame:
    """The header line as a one-row frame of strings, BOM before the first name."""
    cols = _string_cols(len(headers))
    values = [BOM + headers[0], *headers[1:]]
    return spark.createDataFrame([values], ", ".join(f"{c} string" for c in cols))


def write_csv_rows(rows: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a frame of string columns c0..cn with columns `_section`, `_k*` as sort keys.

    Rows are ordered globally by section and the keys.  `path` must be new;
    existing data is never replaced.
    """
    keys = [c for c in rows.columns if c.startswith("_")]
    data = [c for c in rows.columns if not c.startswith("_")]
    ordered = rows.orderBy(*keys).select(*data)
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.write.options(**CSV_OPTIONS).csv(path)
    return path


def _sections(header: DataFrame, body: DataFrame, footer: DataFrame | None,
              key_types: Sequence[str]) -> DataFrame:
    """Union the header, body and optional footer with section and key columns."""
    nulls = [F.lit(None).cast(t).alias(f"_k{i}") for i, t in enumerate(key_types)]
    head = header.select(F.lit(0).alias("_section"), *nulls, *header.columns)
    parts = [head, body.select(F.lit(1).alias("_section"), *body.columns)]
    if footer is not None:
        parts.append(footer.select(F.lit(2).alias("_section"), *nulls, *footer.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tickets_export_rows(report: DataFrame) -> DataFrame:
    """The tickets export as ordered string rows (header first)."""
    spark = report.sparkSession
    header = header_row(spark, TICKETS_CSV_HEADERS)
    body = report.select(
        F.col("grupo_requisitante").alias("_k0"), (-F.col("qtde_chamados")).alias("_k1"),
        F.col("categoria_nivel2").alias("_k2"),
        F.col("grupo_requisitante").alias("c0"), F.col("categoria_nivel2").alias("c1"),
        F.col("qtde_chamados").cast("string").alias("c2"))
    return _sections(header, body, None, ["string", "bigint", "string"])


def export_tickets_csv(report: DataFrame, path: str, single_file: bool = True) -> str:
    """Write the whole tickets-by-area report in the export dialect."""
    return write_csv_rows(tickets_export_rows(report), path, single_file)


def footer_cells(total: Column, label: Column, media: Column) -> list[Column]:
    """'Total chamados: N', the area label, 'Média: M' and an empty last cell."""
    return [
        summary_text("Total chamados: {}", total).alias("c0"),
        label.alias("c1"),
        summary_text("Média: {}", shortest_number(media)).alias("c2"),
        F.lit("").alias("c3"),
    ]


def satisfaction_body(detail: DataFrame) -> DataFrame:
    return detail.select(
        F.col("ticket_id").alias("_k0"), F.col("nota_satisfacao").alias("_k1"),
        F.col("comentario_satisfacao").alias("_k2"),
        F.col("ticket_id").cast("string").alias("c0"), F.col("categoria_nivel2").alias("c1"),
        F.col("nota_satisfacao").cast("string").alias("c2"),
        F.col("comentario_satisfacao").alias("c3"))


def satisfaction_export_rows(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """The satisfaction export as ordered string rows: header, detail, footer."""
    spark = detail.sparkSession
    header = header_row(spark, SATISFACTION_CSV_HEADERS)
    footer = summary.select(*footer_cells(F.col("total"), F.col("area_label"), F.col("media")))
    return _sections(header, satisfaction_body(detail), footer, ["bigint", "int", "string"])


def export_satisfaction_csv(detail: DataFrame, summary: DataFrame, path: str,
                            single_file: bool = False) -> str:
    """Write an area's detail rows and its footer line; an empty detail writes header and footer."""
    return write_csv_rows(satisfaction_export_rows(detail, summary), path, single_file)


def csv_field(text: Column) -> Column:
    """One field of the export dialect: quoted only if it holds ';', a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[;"\n\r]'), quoted).otherwise(text)


def satisfaction_records(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """The satisfaction export's exact records in file order: record_number, record.

    A record holds its line end; the first begins with the byte-order mark.
    Comments sort by their bytes, a missing one like an empty one.
    """
    rows = satisfaction_export_rows(detail, summary)
    ordered = numbered_in_order(rows, "_section", "_k0", "_k1", F.coalesce("_k2", F.lit("")),
                                name="record_number")
    fields = F.concat_ws(";", *(csv_field(F.col(c)) for c in _string_cols(4)))
    return ordered.select("record_number", F.concat(fields, F.lit("\n")).alias("record"))


def write_records(records: DataFrame, path: str) -> str:
    """Write numbered records as text part files that are the export when joined in name order."""
    lines = records.select(F.col("record").substr(F.lit(1), F.length("record") - 1))
    lines.write.option("lineSep", "\n").text(path)
    return path


def export_satisfaction_by_area(selected: DataFrame, areas: DataFrame, path: str,
                                labels: Mapping[str, str] | None = None) -> DataFrame:
    """One satisfaction CSV per area under `path/area=<area>/`, each with header and footer.

    `selected` holds detail rows (ticket_id, categoria_nivel2,
    nota_satisfacao, comentario_satisfacao); `areas` lists every area that
    gets a file (column area), including those without rows.  Each area's
    rows go to one task so the area has exactly one file; rows stream
    through the writer after an external sort, so a large area costs time,
    not memory.  The detail rows are written once to the checkpoint folder
    and read from there by both the files and the footers.  Returns area,
    rows_written, footer.
    """
    selected = materialize(selected)
    stats = selected.groupBy(F.col("categoria_nivel2").alias("area")).agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(F.col("nota_satisfacao").cast("double")).alias("m"))
    summary = areas.join(stats, "area", "left").select(
        "area", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        mean_or_zero(F.col("m")).alias("media"),
        area_label(F.col("area"), labels).alias("label"))
    body = satisfaction_body(selected).withColumn("_area", F.col("c1"))
    footer = summary.select(F.col("area").alias("_area"),
                            *footer_cells(F.col("total"), F.col("label"), F.col("media")))
    nulls = [F.lit(None).cast(t).alias(f"_k{i}") for i, t in
             enumerate(["bigint", "int", "string"])]
    rows = body.select(F.lit(1).alias("_section"), "*").unionByName(
        footer.select(F.lit(2).alias("_section"), *nulls, *footer.columns))
    cols = ["c0", "c1", "c2", "c3"]
    header = dict(zip(cols, [BOM + SATISFACTION_CSV_HEADERS[0], *SATISFACTION_CSV_HEADERS[1:]]))
    out = (rows.repartition("_area")
           .sortWithinPartitions("_area", "_section", "_k0", "_k1", "_k2")
           .select(F.col("_area").alias("area"),
                   *[F.col(c).alias(header[c]) for c in cols]))
    opts = {**CSV_OPTIONS, "header": "true"}
    out.write.partitionBy("area").options(**opts).csv(path)
    return summary.select(
        "area", F.col("total").alias("rows_written"),
        F.concat_ws(";", *[c for c in footer_cells(F.col("total"), F.col("label"),
                                                    F.col("media"))]).alias("footer"))
