"""Snapshot loading checks schemas and leaves earlier output alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from deskpulse.operators.relational import opened_between
from deskpulse.plans.tickets_by_area import tickets_by_area
from deskpulse.sources import snapshot
from deskpulse.sources.tables import SchemaMismatchError, read_parquet_tables


def test_snapshot_copies_every_row_and_rerun_leaves_the_first_alone(spark, data_dir, scratch):
    tables = read_parquet_tables(spark, f"{data_dir}/odd")
    first = {r.table_name: tuple(r)[1:] for r in
             snapshot.load_helpdesk_snapshot(tables, scratch).collect()}
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        snapshot.load_helpdesk_snapshot(tables, scratch)
    again = {r.table_name: tuple(r)[1:] for r in
             snapshot.load_helpdesk_snapshot(tables, f"{scratch}-again").collect()}
    assert first == again
    for name, (read, written) in first.items():
        assert read == written == spark.read.parquet(f"{data_dir}/odd/{name}.parquet").count()
        assert spark.read.parquet(f"{scratch}/{name}.parquet").count() == read


def test_missing_or_mistyped_column_fails(spark, data_dir, scratch):
    src = f"{scratch}/src"
    users = spark.read.parquet(f"{data_dir}/sf0.001/users.parquet")
    users.drop("is_active").write.parquet(f"{src}/users.parquet")
    with pytest.raises(SchemaMismatchError, match="is_active"):
        read_parquet_tables(spark, src).users
    bad = f"{scratch}/bad"
    users.withColumn("id", F.concat(F.lit("u"), F.col("id"))).write.parquet(f"{bad}/users.parquet")
    with pytest.raises(SchemaMismatchError, match="id"):
        read_parquet_tables(spark, bad).users


def test_month_partitions_rewrite_only_their_months(spark, data_dir, scratch):
    tables = read_parquet_tables(spark, f"{data_dir}/sf0.01")
    full = {r.month: r.tickets for r in
            snapshot.partition_tickets_by_month(tables, scratch).collect()}
    assert sum(full.values()) == tables.tickets.count()
    one_month = tables.tickets.where(F.col("date") < F.lit("2023-02-01").cast("timestamp_ntz"))
    from deskpulse.sources.tables import HelpdeskTables
    again = {r.month: r.tickets for r in snapshot.partition_tickets_by_month(
        HelpdeskTables(tickets=one_month), scratch).collect()}
    assert again == full


def test_reports_read_a_loaded_snapshot(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    snapshot.load_helpdesk_snapshot(read_parquet_tables(spark, source), scratch)
    got = tickets_by_area(read_parquet_tables(spark, scratch)).collect()
    assert got and got == tickets_by_area(read_parquet_tables(spark, source)).collect()


def test_one_month_report_opens_one_month(spark, data_dir, scratch):
    source = read_parquet_tables(spark, f"{data_dir}/sf0.001")
    snapshot.partition_tickets_by_month(source, f"{scratch}/tickets.parquet")
    tickets = read_parquet_tables(spark, scratch).tickets
    march = (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    cut = opened_between(tickets, *march)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert cut.count() == opened_between(source.tickets, *march).count()
