"""Hand-derived answers of the data-quality counts and two satisfaction reports.

All rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.plans import categories, quality, satisfaction
from tests.conftest import make_tables, normalise

IN_2025 = dt.datetime(2025, 5, 1)
TREE = [(1, 0, 1, "ORG"), (2, 1, 2, "ORG > IT"), (3, 2, 3, "ORG > IT > Net"),
        (4, 99, 3, "LOST > X > Y"), (5, 0, 1, "MISC"), (6, 5, 3, "MISC > A > B")]


def numbered(rows: list[dict]) -> list[dict]:
    return [{"id": k, **row} for k, row in enumerate(rows, 1)]


def tree() -> list[dict]:
    return [dict(id=a, itilcategories_id=b, level=c, completename=d) for a, b, c, d in TREE]


@pytest.fixture(scope="module")
def dirty(spark):
    """References to nothing, users of every kind, tickets filed nowhere."""
    filed = [None, 0, 77, 1, 4, 6, 3, 6]
    tickets = numbered([dict(date=IN_2025, is_deleted=0, itilcategories_id=c) for c in filed])
    tickets += [dict(id=9, date=IN_2025, is_deleted=1, itilcategories_id=6),
                dict(id=10, date=dt.datetime(2024, 5, 1), is_deleted=0)]
    links = [(1, None, 1), (1, 50, 1), (2, 50, 2), (2, 10, 1), (2, 10, 1), (3, 11, 1), (3, 12, 1),
             (4, 13, 1), (4, 14, 1), (5, 15, 1), (5, 10, 2), (6, 0, 1)]
    users = [(10, 1, 0), (11, 0, 0), (12, None, 0), (13, 1, 1), (14, 1, 0), (15, 1, 0)]
    return make_tables(spark, {
        "categories": tree(), "tickets": tickets,
        "participants": numbered([dict(tickets_id=t, users_id=u, type=k) for t, u, k in links]),
        "users": [dict(id=u, is_active=a, is_deleted=d) for u, a, d in users],
        "memberships": numbered([dict(users_id=u, groups_id=g) for u, g in [
            (10, 41), (11, 41), (12, 41), (13, 41), (14, 23), (14, None), (15, 40), (15, 41)]]),
        "user_groups": [dict(id=23, name="Everybody"), dict(id=41, name="Sales")]})


def test_why_requesters_are_dropped(dirty):
    assert dict(map(tuple, quality.dropped_requesters_by_reason(dirty).collect())) == {
        "no_user": 3, "inactive": 2, "deleted": 1, "no_group": 1, "missing_group": 1, "kept": 1}


def test_why_tickets_have_no_area(dirty):
    assert dict(map(tuple, categories.uncategorised_tickets_by_reason(dirty).collect())) == {
        "null": 1, "none": 1, "unknown": 1, "root": 1, "orphan": 1, "no_level2": 2}


def test_references_to_nothing(dirty):
    # rows, nulls, zeros, dangling rows, distinct dangling values
    assert {r[0]: tuple(r[1:]) for r in quality.dangling_references(dirty).collect()} == {
        "participants.tickets_id -> tickets": (12, 0, 0, 0, 0),
        "participants.users_id -> users": (12, 1, 1, 2, 1),
        "surveys.tickets_id -> tickets": (0, 0, 0, 0, 0),
        "memberships.users_id -> users": (8, 0, 0, 0, 0),
        "memberships.groups_id -> user_groups": (8, 1, 0, 1, 1),
        "tickets.itilcategories_id -> categories": (10, 2, 1, 1, 1),
        "categories.itilcategories_id -> categories": (6, 0, 2, 1, 1)}


def test_repeated_rows(spark):
    later = IN_2025 + dt.timedelta(microseconds=1)
    tables = make_tables(spark, {
        "users": [dict(id=i, name=n) for i, n in [
            (1, "a"), (1, "a"), (1, None), (2, None), (2, None), (None, "x"), (None, "x"),
            (3, "")]],
        "tickets": [dict(id=1, date=IN_2025), dict(id=1, date=later), dict(id=2, name="date")]})
    found = {r[0]: tuple(r[1:]) for r in quality.repeated_rows_by_table(tables).collect()}
    assert found.pop("users") == (8, 5, 2, 2)
    assert found.pop("tickets") == (3, 3, 1, 0)
    assert set(found.values()) == {(0, 0, 0, 0)} and len(found) == 5


def test_rolling_mean_skips_no_month(spark):
    months = [(1, 1), (2, 1), (3, 3), (4, 4), (5, 4)]
    tables = make_tables(spark, {
        "categories": tree(),
        "tickets": [dict(id=i, date=dt.datetime(2025, m, 9), is_deleted=0, itilcategories_id=3)
                    for i, m in months],
        # User 233 takes ticket 5 out of the satisfaction reports.
        "participants": [dict(id=1, tickets_id=5, users_id=233, type=2)],
        "surveys": [dict(id=i, tickets_id=i, satisfaction=s)
                    for i, s in [(1, 4), (1, 4), (2, 2), (3, 5), (4, 1), (5, 5)]]})
    assert normalise(satisfaction.satisfaction_rolling_mean(tables).collect()) == normalise([
        ("ORG > IT", dt.date(2025, 1, 1), 2, 3.0), ("ORG > IT", dt.date(2025, 3, 1), 3, 11 / 3),
        ("ORG > IT", dt.date(2025, 4, 1), 2, 3.0)])


def test_a_survey_counts_once_per_requester_group(spark):
    tables = make_tables(spark, {
        "tickets": [dict(id=i, date=IN_2025, is_deleted=0) for i in (1, 2)],
        "participants": numbered([dict(tickets_id=t, users_id=u, type=1)
                                  for t, u in [(1, 10), (1, 11), (1, 12), (2, 10)]]),
        "users": [dict(id=u, is_active=1, is_deleted=0) for u in (10, 11, 12)],
        "memberships": numbered([dict(users_id=u, groups_id=g) for u, g in [
            (10, 41), (10, 42), (11, 41), (11, 23), (12, 42)]]),
        "user_groups": [dict(id=41, name="Sales"), dict(id=42, name="Ops")],
        "surveys": [dict(id=1, tickets_id=1, satisfaction=4),
                    dict(id=2, tickets_id=2, satisfaction=1)]})
    got = satisfaction.satisfaction_by_requester_group(tables).collect()
    assert normalise(got) == [(41, "Sales", 2, 2.5), (42, "Ops", 1, 4.0)]
