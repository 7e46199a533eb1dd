"""Moving long-closed tickets, with everything that belongs to them, into an archive."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.constants import CLOSED_STATUS
from deskpulse.functions.params import parse_date
from deskpulse.functions.scalar import day_start, month_start
from deskpulse.sources.tables import HelpdeskTables

ARCHIVED_TABLES = ("tickets", "participants", "surveys", "status_log")
MONTH = "archive_month"


def archive_old_tickets(tables: HelpdeskTables, target: str,
                        before: object = dt.date(2024, 1, 1)) -> DataFrame:
    """Split four tables into `target/archive/<table>` and `target/kept/<table>`.

    Tickets closed before the day `before` are archived, partitioned by the month
    they were closed in; participants, surveys and log entries follow their
    ticket.  Rows without a known ticket are kept.  Every row lands unchanged in
    exactly one place, and the source stays as it is.  `target` must be new: after
    a stop, run again into another folder, and use a folder only once this
    function has returned.

    Returns table_name, month (null for kept rows), rows and tickets (distinct
    ids), counted in the written files.
    """
    old = (F.col("status") == CLOSED_STATUS) & (
        F.col("closedate") < day_start(parse_date(before, "before")))
    tickets = tables.tickets.withColumn(MONTH, F.when(old, month_start(F.col("closedate"))))
    months = (tickets.where(F.col(MONTH).isNotNull()).groupBy(F.col("id").alias("tickets_id"))
              .agg(F.min(MONTH).alias(MONTH)))
    counts = []
    for name in ARCHIVED_TABLES:
        rows, ticket = tickets, "id"
        if name != "tickets":
            source, ticket = getattr(tables, name), "tickets_id"
            rows = source.join(months, ticket, "left").select(*source.columns, MONTH)
        archived = rows.where(F.col(MONTH).isNotNull()).hint("rebalance", MONTH)
        kept = rows.where(F.col(MONTH).isNull()).drop(MONTH)
        archived.write.partitionBy(MONTH).parquet(f"{target}/archive/{name}")
        kept.write.parquet(f"{target}/kept/{name}")
        read = rows.sparkSession.read
        written = (read.schema(rows.schema).parquet(f"{target}/archive/{name}").select(MONTH, ticket)
                   .unionByName(read.schema(kept.schema).parquet(f"{target}/kept/{name}")
                                .select(F.lit(None).cast("date").alias(MONTH), ticket)))
        counts.append(written.groupBy(F.lit(name).alias("table_name"), F.col(MONTH).alias("month"))
                      .agg(F.count("*").alias("rows"), F.count_distinct(ticket).alias("tickets")))
    return reduce(DataFrame.unionByName, counts)


ARCHIVE_OLD_TICKETS_SQL = """WITH old AS (
  SELECT id, CAST(date_trunc('month', min(closedate)) AS DATE) AS month FROM tickets
  WHERE status = 6 AND closedate < TIMESTAMP '2024-01-01' GROUP BY id
), every_row AS (
  SELECT 'tickets' AS table_name, id AS ticket FROM tickets
  UNION ALL SELECT 'participants', tickets_id FROM participants
  UNION ALL SELECT 'surveys', tickets_id FROM surveys
  UNION ALL SELECT 'status_log', tickets_id FROM status_log
)
SELECT table_name, month, count(*) AS rows, count(DISTINCT ticket) AS tickets
FROM every_row LEFT JOIN old ON old.id = ticket GROUP BY table_name, month"""
