"""Streaming jobs: a stop and restart neither loses nor double-counts rows.

Each test lands part of a snapshot table as files, runs the stream until the
landed files are processed, lands the rest (with some rows delivered again),
restarts from the same checkpoint and compares with the batch report.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from deskpulse.plans import satisfaction
from deskpulse.plans import tickets_by_area as tba
from deskpulse.sources.tables import read_parquet_tables
from deskpulse.streaming import merge, reports
from tests.conftest import normalise


def land(df, folder, part, parts=4):
    """Append the rows whose hash slot is `part` as new files."""
    (df.where(F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts)) == part).coalesce(1)
     .write.mode("append").parquet(folder))


def test_tickets_stream_survives_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    tables = read_parquet_tables(spark, root)
    landing, ck, out = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out"
    for part in (2, 0):
        land(tables.tickets, landing, part)
    first = reports.tickets_by_area_stream(spark, tables, landing, ck, out).collect()
    for part in (3, 1):
        land(tables.tickets, landing, part)
    final = reports.tickets_by_area_stream(spark, tables, landing, ck, out).collect()
    assert 0 < len(first) <= len(final)
    assert normalise(final) == normalise(tba.tickets_by_area(tables).collect())


def test_satisfaction_stream_counts_repeats_once(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    tables = read_parquet_tables(spark, root)
    landing, ck, out = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out"
    land(tables.surveys, landing, 0)
    land(tables.surveys, landing, 1)
    reports.satisfaction_stream_by_area(spark, tables, landing, ck, out)
    for part in (1, 2, 3):
        land(tables.surveys, landing, part)
    got = reports.satisfaction_stream_by_area(spark, tables, landing, ck, out).collect()
    sel = satisfaction._inputs(tables).selected_surveys(require_date=True)
    want = sel.groupBy(F.col("l2_name").alias("area")).agg(
        F.count(F.lit(1)).alias("total"), F.avg("satisfaction").alias("media")).collect()
    assert normalise(got) == normalise(want)


def test_participant_links_appended_once(spark, data_dir, scratch):
    tables = read_parquet_tables(spark, f"{data_dir}/odd")
    landing, ck, out = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/links"
    land(tables.participants, landing, 0)
    reports.participants_dedup_stream(spark, landing, ck, out)
    for part in (0, 1, 2, 3):
        land(tables.participants, landing, part)
    got = reports.participants_dedup_stream(spark, landing, ck, out)
    assert got.count() == tables.participants.select("id").distinct().count()
    assert normalise(got.collect()) == normalise(tables.participants.distinct().collect())


def test_ticket_merge_replays_and_restarts(spark, data_dir, scratch):
    tickets = read_parquet_tables(spark, f"{data_dir}/sf0.01").tickets
    older = tickets.where(F.col("status") == 6).withColumn("status", F.lit(2)).withColumn(
        "closedate", F.lit(None).cast("timestamp_ntz")).withColumn("date_mod",
                                                                    F.col("date_creation"))
    landing, ck, table = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/current"
    land(tickets, landing, 1)
    land(older, landing, 2)
    merge.incremental_ticket_merge(spark, landing, ck, table, range_width=500)
    for part in (0, 3, 2):
        land(tickets, landing, part)
    land(older, landing, 1)
    land(tickets, landing, 1)
    current = merge.incremental_ticket_merge(spark, landing, ck, table, range_width=500)
    assert normalise(current.collect()) == normalise(tickets.collect())


def test_daily_answers_stream_survives_restart(spark, data_dir, scratch):
    tables = read_parquet_tables(spark, f"{data_dir}/odd")
    landing, ck, out = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out"
    land(tables.surveys, landing, 3)
    reports.daily_answered_surveys_stream(spark, landing, ck, out)
    for part in (0, 3, 1, 2):
        land(tables.surveys, landing, part)
    got = reports.daily_answered_surveys_stream(spark, landing, ck, out).collect()
    once = tables.surveys.dropDuplicates(["id"]).where(
        F.col("satisfaction").isNotNull() & F.col("date_answered").isNotNull())
    want = once.groupBy(F.to_date("date_answered").alias("day")).agg(
        F.count(F.lit(1)).alias("answered"), F.avg("satisfaction").alias("media")).collect()
    assert normalise(got) == normalise(want)


def test_merge_stages_again_after_a_stop_within_staging(spark, data_dir, scratch):
    tickets = read_parquet_tables(spark, f"{data_dir}/sf0.001").tickets
    table, staging = f"{scratch}/table", f"{scratch}/staging"
    # What a stop during the write leaves: some of the batch's rows, no marker.
    tickets.where("id % 4 = 0").selectExpr("*", "0L AS id_range").write.parquet(
        f"{staging}/batch_id=0")
    merge.merge_batch(tickets, 0, table, staging)
    merge.merge_batch(tickets, 0, table, staging)
    assert spark.read.parquet(table).count() == tickets.count()
