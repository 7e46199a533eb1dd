"""Streaming versions of the reports.

Fact rows (tickets or surveys) arrive as files in a landing folder; the
other tables are fixed snapshots.  Each job keeps its progress and state in
a checkpoint folder, so a restart resumes after the last committed batch
without losing or double-counting rows, and writes its current result to a
result table, replaced as a whole on every batch (the result is one row per
group and area, so the rewrite is small and idempotent).

The snapshot side of each stream-static join is reduced once per query to
what the stream needs (one row per ticket and group, or per selected
ticket) and cached; the streamed rows are joined to it batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.constants import CLOSED_STATUS, DEFAULT_END, DEFAULT_START
from deskpulse.functions.params import parse_date, parse_statuses
from deskpulse.functions.scalar import opened_in_range
from deskpulse.operators.relational import without_tickets
from deskpulse.plans.common import ReportInputs
from deskpulse.sources.schemas import PARTICIPANTS, SURVEYS, TICKETS
from deskpulse.sources.tables import HelpdeskTables


def _stream(spark: SparkSession, schema, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _run(query_df: DataFrame, mode: str, checkpoint: str, result_path: str,
         available_now: bool = True) -> None:
    """Run a streaming aggregate, rewriting the result table after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()


def ticket_groups(inp: ReportInputs) -> DataFrame:
    """One row per (ticket, counted requester group): tickets_id, groups_id, group_name."""
    return inp.join_counted_users(inp.requester_links()).select(
        "tickets_id", "groups_id", "group_name").distinct()


def tickets_by_area_stream(spark: SparkSession, tables: HelpdeskTables, source: str,
                           checkpoint: str, result_path: str, start: object = DEFAULT_START,
                           end: object = DEFAULT_END, status: object = CLOSED_STATUS,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> DataFrame:
    """Keep the tickets-by-area counts current while ticket rows stream in.

    Each ticket id arrives once; the snapshot side has one row per
    (ticket, group), so every streamed (ticket, group, area) row is distinct
    and a running count equals the distinct count of the batch report,
    whatever the order or split of the batches.  Back-dated tickets count
    like any other (there is no lateness cut-off).  Returns the result table.
    """
    start_d, end_d = parse_date(start, "start"), parse_date(end, "end")
    statuses = parse_statuses(status)
    inp = ReportInputs(tables)
    groups = ticket_groups(inp).persist()
    t = _stream(spark, TICKETS, source, max_files_per_trigger)
    t = t.where((F.col("is_deleted") == 0) & F.col("status").isin(*statuses)
                & opened_in_range(F.col("date"), start_d, end_d))
    t = t.select(F.col("id").alias("ticket_id"), "itilcategories_id")
    t = inp.with_area(t, "left").select("ticket_id", inp.area_text().alias("area"))
    rows = t.join(groups, t["ticket_id"] == groups["tickets_id"], "inner")
    counts = rows.groupBy("groups_id", "group_name", "area").agg(
        F.count(F.lit(1)).alias("qtde_chamados"))
    _run(counts, "complete", checkpoint, result_path, available_now)
    groups.unpersist()
    return spark.read.parquet(result_path).select(
        F.col("group_name").alias("grupo_requisitante"),
        F.col("area").alias("categoria_nivel2"), "qtde_chamados")


def selected_tickets(inp: ReportInputs) -> DataFrame:
    """Live dated tickets with an area and no blocking participant: ticket_id, area."""
    t = inp.tickets(require_date=True)
    t = without_tickets(inp.with_area(t, "inner"), inp.blocked())
    return t.select("ticket_id", F.col("l2_name").alias("area"))


def satisfaction_stream_by_area(spark: SparkSession, tables: HelpdeskTables, source: str,
                                checkpoint: str, result_path: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> DataFrame:
    """Per-area survey count and mean as surveys stream in, each survey id counted once.

    Repeated deliveries are removed by a streaming de-duplication on the
    survey id, whose state lives in the checkpoint; there is no watermark,
    because answers may arrive months late and still count.
    """
    inp = ReportInputs(tables)
    selected = selected_tickets(inp).persist()
    s = _stream(spark, SURVEYS, source, max_files_per_trigger)
    s = s.where(F.col("satisfaction").isNotNull()).select("id", "tickets_id", "satisfaction")
    s = s.join(selected, s["tickets_id"] == selected["ticket_id"], "inner")
    s = s.dropDuplicates(["id"])
    agg = s.groupBy("area").agg(F.count(F.lit(1)).alias("total"),
                                F.sum(F.col("satisfaction").cast("double")).alias("score_sum"))
    _run(agg, "complete", checkpoint, result_path, available_now)
    selected.unpersist()
    return spark.read.parquet(result_path).select(
        "area", "total", (F.col("score_sum") / F.col("total")).alias("media"))


def daily_answered_surveys_stream(spark: SparkSession, source: str, checkpoint: str,
                                  result_path: str, max_files_per_trigger: int | None = None,
                                  available_now: bool = True) -> DataFrame:
    """Daily count and mean of answers by answer date, late answers included."""
    s = _stream(spark, SURVEYS, source, max_files_per_trigger)
    s = s.where(F.col("satisfaction").isNotNull() & F.col("date_answered").isNotNull())
    s = s.select("id", "satisfaction", F.to_date("date_answered").alias("day"))
    s = s.dropDuplicates(["id"])
    agg = s.groupBy("day").agg(F.count(F.lit(1)).alias("answered"),
                               F.sum(F.col("satisfaction").cast("double")).alias("score_sum"))
    _run(agg, "complete", checkpoint, result_path, available_now)
    return spark.read.parquet(result_path).select(
        "day", "answered", (F.col("score_sum") / F.col("answered")).alias("media"))


def participants_dedup_stream(spark: SparkSession, source: str, checkpoint: str,
                              table_path: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> DataFrame:
    """Append each participant link id once to a clean link table.

    The de-duplication state (seen ids) and the file sink's commit log both
    live under the checkpoint, so a restart neither loses nor repeats links.
    """
    p = _stream(spark, PARTICIPANTS, source, max_files_per_trigger).dropDuplicates(["id"])
    writer = (p.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return spark.read.schema(PARTICIPANTS).parquet(table_path)

