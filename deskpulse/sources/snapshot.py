"""Writing consistent Parquet snapshots of the helpdesk tables.

A snapshot is what the reports read: the seven tables conformed to their
declared schemas, one Parquet folder each.  Every load writes a new folder, so a
stopped or repeated load never touches a snapshot that reports are reading.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.scalar import month_start
from deskpulse.sources.tables import TABLE_NAMES, HelpdeskTables, table_path


def load_helpdesk_snapshot(tables: HelpdeskTables, target: str,
                           names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """Copy each table, conformed to its declared schema, to `target/<name>.parquet`, where the reports read it.

    A source with a missing or mistyped column fails before anything is
    written.  A target that already holds the tables is refused: a rerun takes a
    new one, and never appends to data or replaces it.  Rows read are counted on
    the source (for Parquet the count reads only file footers); rows written are
    counted from the written files.  Returns table_name, rows_read, rows_written.
    """
    names = list(names)
    frames = {name: tables.table(name) for name in names}
    spark = next(iter(frames.values())).sparkSession
    counts = []
    for name, df in frames.items():
        path = table_path(target, name)
        rows_read = df.count()
        df.write.parquet(path)
        rows_written = spark.read.parquet(path).count()
        counts.append((name, rows_read, rows_written))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def partition_tickets_by_month(tables: HelpdeskTables, target: str) -> DataFrame:
    """Write tickets partitioned by the first day of their opening month.

    Written as a snapshot's `tickets.parquet`, the table lets date-range reports
    read only the months they need.  Rows are rebalanced by month before the
    write: adaptive execution gives a busy month several tasks and joins small
    ones.  Only the months present in this run are replaced
    (dynamic partition overwrite); tickets without a date go to the NULL
    month.  Returns month, tickets, deleted, read back from the written table.
    """
    tickets = tables.tickets
    spark = tickets.sparkSession
    out = tickets.withColumn("month", month_start(F.col("date")))
    (out.hint("rebalance", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target))
    written = spark.read.parquet(target)
    return written.groupBy("month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("is_deleted") == 1, 1)).alias("deleted"))
