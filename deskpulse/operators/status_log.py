"""Reading the log of status changes: which entry came before and after each one.

Entries of a ticket are ordered by time, those of one instant by id.  Every
function here leans on one property of that order: repeated deliveries of an
entry stand next to each other and agree in everything, so they begin no new
status and last no time.  No report needs to remove them first.

The order is built per ticket.  A ticket has a handful of entries, a flapping
one some hundreds; Spark sorts them on disk if they outgrow memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskpulse.constants import OPEN_STATUSES, SOLVED_STATUSES
from deskpulse.functions.scalar import instant


def in_order() -> WindowSpec:
    """A ticket's entries from the first to the last."""
    return Window.partitionBy("ticket_id").orderBy("date_mod", "id")


def log_entries(status_log: DataFrame, before: dt.datetime | None = None,
                columns: tuple[str, ...] = ()) -> DataFrame:
    """ticket_id, id, date_mod, status and `columns` of the entries before an instant."""
    if before is not None:
        status_log = status_log.where(F.col("date_mod") < instant(before))
    return status_log.select(F.col("tickets_id").alias("ticket_id"), "id", "date_mod",
                             F.col("new_status").alias("status"), *columns)


def status_before() -> Column:
    """The status that the ticket's entry before put it into; null on the first."""
    return F.lag("status").over(in_order())


def is_open(status: Column) -> Column:
    return status.isin(*OPEN_STATUSES)


def is_solved(status: Column) -> Column:
    return status.isin(*SOLVED_STATUSES)


def only_changes(entries: DataFrame) -> DataFrame:
    """Entries without those that leave the ticket in the status it had."""
    return (entries.withColumn("before", status_before())
            .where(~F.col("status").eqNullSafe(F.col("before"))).drop("before"))


def latest_status(entries: DataFrame) -> DataFrame:
    """ticket_id, status of each ticket's last entry (pre-aggregated before the shuffle)."""
    return entries.groupBy("ticket_id").agg(
        F.max_by("status", F.struct("date_mod", "id")).alias("status"))
