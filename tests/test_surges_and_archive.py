"""Hand-derived answers: ticket surges, changed figures, the archive. All rows are invented for the test."""

from __future__ import annotations

import datetime as dt

from deskpulse.plans.status_history import published_report_changes
from deskpulse.plans.trends import ticket_surge_alerts
from deskpulse.sources.archive import ARCHIVED_TABLES, archive_old_tickets
from deskpulse.sources.tables import HelpdeskTables
from tests.conftest import make_tables, normalise

AREA = [dict(id=1, itilcategories_id=0, level=2, completename="ORG > IT")]
MONDAY = dt.datetime(2025, 1, 6, 9)


def opened(counts: dict[int, int], category: int = 1) -> list[dict]:
    """Tickets by the number of days after a Monday."""
    return [dict(is_deleted=0, itilcategories_id=category, date=MONDAY + dt.timedelta(days=day))
            for day, count in counts.items() for _ in range(count)]


def surges(spark, rows: list[dict], **parameters) -> list[tuple]:
    tickets = [dict(row, id=k) for k, row in enumerate(rows)]
    return normalise(ticket_surge_alerts(make_tables(spark, {"categories": AREA, "tickets": tickets}),
                                         **parameters).collect())


def test_surges(spark):
    # Four weeks of 2 and four of 4: mean 3, deviation 1. Six is exactly three deviations above.
    usual = {7 * k: 2 if k % 2 else 4 for k in range(8)}
    day = (MONDAY + dt.timedelta(days=56)).date()
    assert surges(spark, opened({**usual, 56: 6})) == []
    assert surges(spark, opened({**usual, 56: 7})) == [(day, "ORG > IT", 7, 3.0)]
    # Other weekdays and areas are no measure; a day with no history has a mean of zero.
    other = opened({57: 3, 58: 2, 50: 9}, category=0)
    next_day = day + dt.timedelta(days=1)
    assert surges(spark, opened({**usual, 56: 6}) + other[:3]) == [
        (next_day, "Sem categoria (nível 2)", 3, 0.0)]
    assert len(surges(spark, opened(usual) + other, least=2)) == 1  # day 50 is too early and calms 57
    assert surges(spark, []) == []


def test_changed_figures(spark):
    old, new = dt.datetime(2025, 5, 2), dt.datetime(2026, 2, 1)
    # Ticket: recorded, status now, status changes.
    cases = {1: (old, 6, [(old, 6)]), 2: (new, 6, [(new, 6)]), 3: (old, 6, [(old, 2), (new, 6)]),
             4: (old, 2, [(old, 6), (new, 2)]), 5: (old, 2, [(old, 2)]), 6: (old, 6, []),
             7: (None, 6, [(old, 6)])}
    log = [dict(tickets_id=t, date_mod=when, new_status=status)
           for t, (_, _, changes) in cases.items() for when, status in changes]
    links = [dict(id=t, tickets_id=t, users_id=9, type=1) for t in cases]
    tables = make_tables(spark, {
        "categories": AREA, "participants": links + links,
        "tickets": [dict(id=t, is_deleted=0, itilcategories_id=1, date=old, date_creation=recorded,
                         status=now) for t, (recorded, now, _) in cases.items()],
        "status_log": [dict(row, id=k) for k, row in enumerate(log)],
        "users": [dict(id=9, is_active=1, is_deleted=0)],
        "memberships": [dict(id=1, users_id=9, groups_id=3)],
        "user_groups": [dict(id=3, name="GRUPO")]})
    # Then 1 and 4; now 1, 2, 3, 6 and 7.
    assert normalise(published_report_changes(tables).collect()) == [
        (3, "GRUPO", "ORG > IT", 2, 5, 1, 3, 1)]


def test_archive_splits_every_row_once(spark, scratch):
    closed = dt.datetime(2023, 12, 31, 23, 59)
    tickets = [dict(id=1, status=6, closedate=closed), dict(id=2, status=6, closedate=dt.datetime(2024, 1, 1)),
               dict(id=3, status=5, closedate=closed), dict(id=4, status=6), dict(id=5, closedate=closed)]
    links = [dict(id=k, tickets_id=t) for k, t in enumerate([1, 1, 2, None, 99])]
    tables = make_tables(spark, {"tickets": tickets, "participants": links + links[:1]})
    month = dt.date(2023, 12, 1)
    got = normalise(archive_old_tickets(tables, scratch).collect())
    assert got == normalise([("tickets", month, 1, 1), ("tickets", None, 4, 4),
                             ("participants", month, 3, 1), ("participants", None, 3, 2)])
    kept = {name: spark.read.parquet(f"{scratch}/kept/{name}") for name in ARCHIVED_TABLES}
    moved = spark.read.parquet(f"{scratch}/archive/participants").drop("archive_month")
    assert normalise(moved.unionByName(kept["participants"]).collect()) == normalise(
        tables.participants.collect())
    others = {name: getattr(tables, name) for name in ("categories", "users", "memberships", "user_groups")}
    again = archive_old_tickets(HelpdeskTables(**kept, **others), f"{scratch}-again")
    assert again.where("month IS NOT NULL").count() == 0
