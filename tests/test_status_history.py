"""Hand-derived answers of the reports over the status log. All rows are invented for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.plans import status_history as history
from tests.conftest import make_tables, normalise

OTHER = "Sem categoria (nível 2)"


def at(day, hour=0):
    return dt.datetime(2025, 5, day, hour)


# ticket, time, status, who; ids follow the order given here.
LOG = [
    (1, at(1, 9), 1, 7), (1, at(1, 10), 2, 7), (1, at(2, 10), 2, 7), (1, at(3, 10), 5, 7),
    (1, at(4, 10), 2, 8), (1, at(6, 10), 5, 8), (1, at(6, 10), 6, 0),
    (2, at(2, 12), 1, None), (2, at(2, 18), 6, 8),
    (3, at(3, 8), 4, 7),
    (4, at(1, 8), 1, 7),    # deleted
    (99, at(1, 8), 1, 7),   # purged
    (5, at(4, 0), 6, 0), (5, at(9, 0), 5, 7),
]


@pytest.fixture(scope="module")
def tables(spark):
    log = [dict(id=i, tickets_id=t, date_mod=when, new_status=status, users_id=who)
           for i, (t, when, status, who) in enumerate(LOG, 1)]
    return make_tables(spark, {
        "categories": [dict(id=1, itilcategories_id=0, level=2, completename="ORG > IT")],
        "tickets": [dict(id=i, is_deleted=int(i == 4), itilcategories_id=1 if i < 3 else 0)
                    for i in (1, 2, 3, 4, 5)],
        "surveys": [dict(id=1, tickets_id=1, satisfaction=3), dict(id=2, tickets_id=2, satisfaction=0),
                    dict(id=2, tickets_id=2, satisfaction=0), dict(id=3, tickets_id=5, satisfaction=5),
                    dict(id=4, tickets_id=1)],
        "participants": [dict(id=1, tickets_id=5, users_id=233, type=2)],
        "status_log": log + log[2:9]})  # some entries come twice


def test_stays(spark, tables, scratch):
    got = normalise(history.build_status_history(tables, scratch).where("ticket_id = 1").collect())
    times = [at(1, 9), at(1, 10), at(3, 10), at(4, 10), at(6, 10), at(6, 10), None]
    assert got == [(1, n, status, times[n - 1], times[n])
                   for n, status in enumerate([1, 2, 5, 2, 5, 6], 1)]
    assert spark.read.parquet(scratch).select("ticket_id").distinct().count() == 6


def test_daily_backlog(tables):
    got = normalise(history.daily_backlog_by_area(tables, "2025-05-02", "2025-05-05").collect())
    assert got == normalise([(dt.date(2025, 5, day), area, 1) for day, area in [
        (2, "ORG > IT"), (4, "ORG > IT"), (5, "ORG > IT"), (3, OTHER), (4, OTHER), (5, OTHER)]])
    assert history.daily_backlog_by_area(tables, "2025-05-05", "2025-05-02").count() == 0


def test_time_in_status(tables):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in
           history.time_in_status_by_area(tables, "2025-05-05 10:00:00").collect()}
    assert got == {("ORG > IT", 1): (2, 7.0, 3.5), ("ORG > IT", 2): (1, 72.0, 72.0),
                   ("ORG > IT", 5): (1, 24.0, 24.0), ("ORG > IT", 6): (1, 64.0, 64.0),
                   (OTHER, 4): (1, 50.0, 50.0), (OTHER, 6): (1, 34.0, 34.0)}


def test_times_whose_sum_exceeds_a_long(spark):
    count, first = 60, dt.datetime(1, 1, 2)
    log = [dict(id=2 * i + n, tickets_id=i, date_mod=when, new_status=status)
           for i in range(count) for n, (when, status) in enumerate(
               [(first, 1), (dt.datetime(9998, 1, 1), 6)])]
    tables = make_tables(spark, {
        "tickets": [dict(id=i, is_deleted=0) for i in range(count)], "status_log": log})
    hours = (dt.datetime(9998, 1, 1) - first) / dt.timedelta(hours=1)
    [new, _] = normalise(history.time_in_status_by_area(tables, "9999-01-01").collect())
    assert new == (OTHER, 1, count, pytest.approx(count * hours), pytest.approx(hours))
    [journey] = history.ticket_status_journeys(tables).collect()
    assert tuple(journey) == ("1 > 6", count, 1.0, pytest.approx(hours))


def test_reopened(tables):
    assert normalise(history.reopened_tickets_by_area(tables).collect()) == normalise(
        [("ORG > IT", 2, 1, 1, 0.5), (OTHER, 1, 0, 0, 0.0)])


def test_journeys(tables):
    got = normalise(history.ticket_status_journeys(tables).collect())
    assert got == [("1 > 2 > 5 > 2 > 5 > 6", 1, 0.5, 121.0), ("1 > 6", 1, 0.5, 6.0)]


def test_technicians(tables):
    # 7 solved ticket 1 first; 8 solved it last, and ticket 2. Ticket 5 solved itself.
    assert normalise(history.technician_outcomes(tables).collect()) == [
        (7, 1, 1, 0, None), (8, 2, 0, 2, 1.5)]


def test_empty_log(spark):
    nothing = make_tables(spark, {})
    for report in (history.status_history, history.daily_backlog_by_area,
                   history.time_in_status_by_area, history.reopened_tickets_by_area,
                   history.ticket_status_journeys, history.technician_outcomes):
        assert report(nothing).count() == 0
