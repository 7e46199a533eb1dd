"""The streamed backlog: late, repeated and restarted deliveries give the log's final state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskpulse.plans.common import ReportInputs
from deskpulse.sources.schemas import STATUS_LOG
from deskpulse.sources.tables import read_parquet_tables
from deskpulse.streaming import backlog
from tests.conftest import duck_over, make_tables, normalise


def land(spark, folder, entries):
    """Append one file of (id, ticket, day of May 2025, new status) entries."""
    rows = [(i, t, None, dt.datetime(2025, 5, day), None, status) for i, t, day, status in entries]
    spark.createDataFrame(rows, STATUS_LOG).coalesce(1).write.mode("append").parquet(folder)


def test_late_entries_and_counts_that_go_down(spark, scratch):
    tables = make_tables(spark, {
        "categories": [dict(id=1, itilcategories_id=0, level=2, completename="ORG > IT")],
        "tickets": [dict(id=1, is_deleted=0, itilcategories_id=1, status=6),
                    dict(id=2, is_deleted=0, itilcategories_id=1),
                    dict(id=3, is_deleted=1, itilcategories_id=1),
                    dict(id=4, is_deleted=0)]})
    landing, result = f"{scratch}/in", f"{scratch}/out"

    def after(*entries):
        land(spark, landing, entries)
        got = backlog.open_tickets_stream(spark, tables, landing, f"{scratch}/ck", result)
        return dict(map(tuple, got.collect()))

    other = "Sem categoria (nível 2)"
    assert after((1, 1, 5, 1), (2, 2, 5, 1), (3, 3, 5, 1), (4, 4, 5, 2), (5, 99, 5, 1)) == {
        "ORG > IT": 2, other: 1}
    assert after((10, 1, 9, 5), (11, 4, 9, 6)) == {"ORG > IT": 1}
    # Older entries come late, others a second time: nothing changes.
    assert after((6, 1, 6, 2), (4, 4, 5, 2), (11, 4, 9, 6)) == {"ORG > IT": 1}
    # Of one instant's entries the one with the highest id holds.
    assert after((13, 4, 12, 2), (12, 4, 12, 5)) == {"ORG > IT": 1, other: 1}
    assert after((14, 2, 12, 6), (15, 4, 13, 6)) == {}


def test_tickets_are_not_worked_off_one_by_one(spark, scratch, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    work = backlog.newest_entries

    def counted(key, batches, state):
        calls.add(1)
        yield from work(key, batches, state)

    monkeypatch.setattr(backlog, "newest_entries", counted)
    tables = make_tables(spark, {"tickets": [dict(id=i, is_deleted=0) for i in range(3000)]})
    land(spark, f"{scratch}/in", [(i, i, 5, 1 + i % 6) for i in range(3000)])
    got = backlog.open_tickets_stream(spark, tables, f"{scratch}/in", f"{scratch}/ck",
                                      f"{scratch}/out")
    assert [r.open_tickets for r in got.collect()] == [2000]
    assert calls.value <= 10


def test_a_batch_that_runs_again_counts_once(spark, scratch):
    tables = make_tables(spark, {"tickets": [dict(id=i, is_deleted=0) for i in (1, 2, 3)]})
    inp = ReportInputs(tables)
    changes = [spark.createDataFrame(rows, "ticket_id long, change int")
               for rows in ([(1, 1), (2, 1)], [(3, 1), (1, -1)], [])]
    for batch_id in (0, 0, 1, 1, 2):
        backlog.add_changes(changes[batch_id], batch_id, inp, scratch)
    assert [r.open_tickets for r in backlog.current_totals(spark, scratch).collect()] == [2]


def test_restarts_end_at_the_batch_result(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    tables = read_parquet_tables(spark, root)
    landing = f"{scratch}/in"
    for parts in ([3], [0, 3], [2, 1]):
        for part in parts:
            (tables.status_log.where(F.pmod(F.xxhash64("id"), F.lit(4)) == part).coalesce(1)
             .write.mode("append").parquet(landing))
        got = backlog.open_tickets_stream(spark, tables, landing, f"{scratch}/ck",
                                          f"{scratch}/out", max_files_per_trigger=1)
    want = duck_over(root).execute(backlog.OPEN_TICKETS_SQL).fetchall()
    assert normalise(got.collect()) == normalise(want)
