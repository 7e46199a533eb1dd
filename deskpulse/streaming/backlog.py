"""The open backlog per area, kept current while status changes stream in.

Entries of the status log arrive late, out of order and more than once.  The
stream's state keeps, for every ticket, the newest entry seen so far; an entry
changes something only if it is newer.  Tickets with neighbouring ids share one
piece of state, so that a batch is worked off by arrays and not ticket by ticket.
What leaves the state is not the entries
but the few tickets that opened or were solved, so a batch costs what it changes:
these tickets meet their rows of the ticket snapshot, of which only the touched
range of ids is read, and add to or take from their area's number.

A batch may run again after a stop.  The state then starts from the batch before,
and so do the totals: every batch has a folder of its own, in one file.  A batch
that runs twice leaves the same rows twice, which count once.  Nothing is ever
replaced; folders of earlier batches show how the backlog moved, and may go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from deskpulse.constants import OPEN_STATUSES
from deskpulse.plans import sql_fragments as q
from deskpulse.plans.common import ReportInputs
from deskpulse.sources.schemas import STATUS_LOG
from deskpulse.sources.tables import HelpdeskTables

TOTALS = "area string, open_tickets bigint"


# Neighbouring ticket ids that share one piece of state.
TICKETS_TOGETHER = 1_000

ENTRY = ["ticket_id", "time", "id", "status"]


def newest_of_each(entries: np.ndarray) -> np.ndarray:
    """Of rows (ticket, time, id, status) the newest of each ticket, by ticket."""
    entries = entries[np.lexsort(entries.T[::-1])]
    return entries[np.append(entries[1:, 0] != entries[:-1, 0], True)[:len(entries)]]


def newest_entries(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
                   ) -> Iterator[pd.DataFrame]:
    """Keep the tickets' newest entries; say +1 for one that opened, -1 for one no longer open."""
    before = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, len(ENTRY))
    newest = before
    for rows in batches:
        newest = newest_of_each(np.concatenate([newest, rows[ENTRY].to_numpy(np.int64)]))
    if not np.array_equal(newest, before):
        state.update((newest.tobytes(),))
        change = np.isin(newest[:, 3], OPEN_STATUSES).astype(np.int32)
        change[np.searchsorted(newest[:, 0], before[:, 0])] -= np.isin(before[:, 3], OPEN_STATUSES)
        moved = change != 0
        yield pd.DataFrame({"ticket_id": newest[moved, 0], "change": change[moved]})


def _folder(result_path: str, batch_id: int) -> str:
    return f"{result_path.rstrip('/')}/batch_id={batch_id}"


def _totals(spark: SparkSession, result_path: str, batch_id: int) -> DataFrame:
    """The totals that a batch left; before the first batch there are none."""
    if batch_id < 0:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(_folder(result_path, batch_id)).distinct()


def add_changes(changes: DataFrame, batch_id: int, inp: ReportInputs, result_path: str) -> None:
    """Write the totals after a batch: those of the batch before plus its tickets' changes."""
    spark = changes.sparkSession
    changes = changes.persist()
    low, high = changes.agg(F.min("ticket_id"), F.max("ticket_id")).first()
    tickets = inp.with_area(inp.tickets().where(F.col("ticket_id").between(low, high)), "left")
    moved = changes.join(tickets, "ticket_id").select(
        inp.area_text().alias("area"), F.col("change").alias("open_tickets"))
    totals = moved.unionByName(_totals(spark, result_path, batch_id - 1)).groupBy("area").agg(
        F.sum("open_tickets").alias("open_tickets"))
    totals.coalesce(1).write.mode("append").parquet(_folder(result_path, batch_id))
    changes.unpersist()


def open_tickets_stream(spark: SparkSession, tables: HelpdeskTables, source: str,
                        checkpoint: str, result_path: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> DataFrame:
    """Open live tickets per area as status changes stream in: area, open_tickets.

    A ticket has the status of its newest log entry (by time, then id); the
    snapshot's own status is ignored.  There is no watermark: an entry counts
    however late it is.  A run on the same `checkpoint` goes on where the last one
    stopped.  Returns the numbers after the last batch; an area without open
    tickets has no row.
    """
    inp = ReportInputs(tables)
    reader = spark.readStream.schema(STATUS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    known = reader.parquet(source).where(F.col("tickets_id").isNotNull())
    entries = known.select(
        F.floor(F.col("tickets_id") / TICKETS_TOGETHER).alias("together"),
        F.col("tickets_id").alias("ticket_id"), F.coalesce("id", F.lit(-1)).alias("id"),
        F.coalesce("new_status", F.lit(0)).cast("long").alias("status"),
        F.coalesce(F.timestamp_diff("MICROSECOND", epoch, F.col("date_mod")), F.lit(-2 ** 63))
        .alias("time"))
    changes = entries.groupBy("together").applyInPandasWithState(
        newest_entries, "ticket_id long, change int", "newest binary", "update",
        GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(
        lambda batch, batch_id: add_changes(batch, batch_id, inp, result_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return current_totals(spark, result_path)


def current_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The open tickets per area after the newest batch: area, open_tickets."""
    newest = spark.read.schema(f"{TOTALS}, batch_id bigint").parquet(result_path).agg(
        F.max("batch_id")).first()[0]
    return _totals(spark, result_path, -1 if newest is None else newest).where("open_tickets > 0")


# Open tickets per area by each ticket's newest log entry.
OPEN_TICKETS_SQL = q.with_ctes(q.ANCESTORS, q.AREA_MAP, q.LIVE_AREAS) + """
SELECT area, count(*) AS open_tickets FROM (
  SELECT l.ticket_id, l.area, arg_max(s.new_status, (s.date_mod, s.id)) AS status
  FROM status_log s JOIN live l ON l.ticket_id = s.tickets_id GROUP BY ALL
) WHERE status IN (1, 2, 3, 4) GROUP BY area"""
