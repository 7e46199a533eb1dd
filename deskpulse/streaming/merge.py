"""Upserting ticket change batches into a current-ticket table.

Change files land in a folder; a streaming query hands each batch to
`merge_batch`.  The current table is partitioned by id range, so a batch
rewrites only the ranges it touches (recent tickets change most, and they
share the high ranges).  Merge rule: per id, an incoming row replaces the
stored one only when its `date_mod` is later; an equal `date_mod` keeps the
stored row, so replaying a batch changes nothing.

Each batch's merged ranges are first written to a staging folder named by
the batch id, then a marker says that they are whole, and only then are they
published into the table.  A restart replays the last uncommitted batch: with
its marker the staged ranges are published again as they are, without it the
table is still untouched and they are staged anew.  A stop at any point loses
no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from deskpulse.sources.schemas import TICKETS

COLUMNS = [f.name for f in TICKETS.fields]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def newest_rows(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per id, the row with the latest date_mod; stored rows win ties.

    Incoming rows of one id are compared among themselves the same way
    (the first-ranked copy of a repeated row wins).
    """
    parts = [incoming.select(*COLUMNS, F.lit(1).alias("_src"))]
    if existing is not None:
        parts.insert(0, existing.select(*COLUMNS, F.lit(0).alias("_src")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    rank = F.struct(F.col("date_mod"), (-F.col("_src")).alias("pref"))
    best = rows.groupBy("id").agg(F.max_by(F.struct(*COLUMNS), rank).alias("row"))
    return best.select("row.*")


def merge_batch(batch: DataFrame, batch_id: int, table_path: str, staging_root: str,
                range_width: int = 100_000) -> None:
    """Merge one batch of ticket versions into the table at `table_path`."""
    spark = batch.sparkSession
    staging = f"{staging_root.rstrip('/')}/batch_id={batch_id}"
    marker = f"{staging_root.rstrip('/')}/staged/batch_id={batch_id}"
    if _read_or_none(spark, marker) is None:
        incoming = batch.select(*COLUMNS)
        current = _read_or_none(spark, table_path)
        if current is not None:
            # One value per touched range, given as literals so that the scan
            # opens only those partitions.
            touched = incoming.select(F.floor(F.col("id") / range_width).alias("r")).distinct()
            current = current.where(F.col("id_range").isin([r.r for r in touched.collect()]))
        merged = newest_rows(current, incoming)
        merged = merged.withColumn("id_range", F.floor(F.col("id") / range_width))
        merged.write.mode("overwrite").parquet(staging)
        spark.range(1).write.mode("overwrite").parquet(marker)
    staged = spark.read.parquet(staging)
    (staged.repartition("id_range").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("id_range").parquet(table_path))


def incremental_ticket_merge(spark: SparkSession, source: str, checkpoint: str,
                             table_path: str, range_width: int = 100_000,
                             max_files_per_trigger: int | None = 1,
                             available_now: bool = True) -> DataFrame:
    """Stream change files from `source` into the current-ticket table.

    Progress lives in `checkpoint`, staging in `checkpoint/merge_staging`.
    Returns the current table (all ticket columns).
    """
    staging_root = f"{checkpoint.rstrip('/')}/merge_staging"
    reader = spark.readStream.schema(TICKETS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    changes = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_path, staging_root, range_width)

    writer = (changes.writeStream.option("checkpointLocation", f"{checkpoint}/progress")
              .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(table_path).select(*COLUMNS)

# After every change batch is merged, the current table equals the ticket
# snapshot the feed was built from.
CURRENT_TICKETS_SQL = """
SELECT id, date_mod, status, closedate, itilcategories_id, is_deleted FROM tickets"""
