"""Both reports against a plain-Python reading of their rules on random small tables.

The tables are random rows made up for the test: repeated links, NULL keys,
unknown users and groups, orphan and root categories, NULL levels and dates
on both sides of the range bounds.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskpulse.plans import satisfaction
from deskpulse.plans import tickets_by_area as tba
from tests.conftest import make_tables

START, END = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
FALLBACK = "Sem categoria (nível 2)"
CATS = [(1, 0, 1, "R"), (2, 1, 2, "R > A"), (3, 1, 2, "R > B"), (4, 2, 3, "R > A > x"),
        (5, 4, None, "R > A > x > y"), (6, 77, 3, "L > z"), (7, 6, 2, "L > z > w")]
DATES = [None, dt.datetime(2024, 12, 31, 23, 59, 59), dt.datetime(2025, 1, 1),
         dt.datetime(2025, 1, 15, 8), dt.datetime(2025, 1, 31), dt.datetime(2025, 1, 31, 0, 0, 1)]


@st.composite
def helpdesk(draw):
    n_t = draw(st.integers(1, 12))
    tickets = [dict(id=i, date=draw(st.sampled_from(DATES)), status=draw(st.sampled_from([5, 6])),
                    is_deleted=draw(st.sampled_from([0, 0, 1])),
                    itilcategories_id=draw(st.sampled_from([None, 0, 1, 2, 3, 4, 5, 6, 7, 99])))
               for i in range(1, n_t + 1)]
    user_ids = list(range(1, 7)) + [233]
    users = [dict(id=u, is_active=draw(st.sampled_from([1, 1, 0, None])),
                  is_deleted=draw(st.sampled_from([0, 0, 1]))) for u in user_ids]
    memberships = [dict(id=k, users_id=draw(st.sampled_from(user_ids)),
                        groups_id=draw(st.sampled_from([None, 10, 11, 12, 23, 40])))
                   for k in range(draw(st.integers(0, 12)))]
    parts = [dict(id=k, tickets_id=draw(st.sampled_from([None, *range(1, n_t + 1)])),
                  users_id=draw(st.sampled_from([None, 0, 9, *user_ids])),
                  type=draw(st.sampled_from([1, 1, 2, 3, 4])))
             for k in range(draw(st.integers(0, 25)))]
    surveys = [dict(id=k, tickets_id=draw(st.sampled_from([*range(1, n_t + 1), 50])),
                    satisfaction=draw(st.sampled_from([None, 0, 3, 5])),
                    comment=draw(st.sampled_from([None, "", "ok"])))
               for k in range(draw(st.integers(0, 10)))]
    # Repeated delivery: some link and survey rows arrive twice.
    parts += parts[: draw(st.integers(0, len(parts)))]
    surveys += surveys[: draw(st.integers(0, len(surveys)))]
    return dict(tickets=tickets, users=users, memberships=memberships, participants=parts,
                surveys=surveys)


def area_of(cat):
    by_id = {c[0]: c for c in CATS}
    node = by_id.get(cat)
    while node is not None:
        if node[2] == 2:
            return node[3]
        node = by_id.get(node[1])
    return None


def in_range(d):
    return d is not None and dt.datetime(2025, 1, 1) <= d <= dt.datetime(2025, 1, 31)


def brute_tickets_by_area(data):
    groups = {10: "G", 11: "H", 12: "G", 40: "K"}
    users = {u["id"]: u for u in data["users"]}
    main = {}
    for m in data["memberships"]:
        g = m["groups_id"]
        if g is not None and g != 23:
            main[m["users_id"]] = min(g, main.get(m["users_id"], g))
    seen = set()
    tickets = {t["id"]: t for t in data["tickets"]}
    for p in data["participants"]:
        t = tickets.get(p["tickets_id"])
        u = users.get(p["users_id"])
        if p["type"] != 1 or t is None or u is None:
            continue
        if t["is_deleted"] != 0 or t["status"] != 6 or not in_range(t["date"]):
            continue
        if u["is_active"] != 1 or u["is_deleted"] != 0:
            continue
        g = main.get(u["id"])
        if g is None or g not in groups:
            continue
        seen.add((g, groups[g], area_of(t["itilcategories_id"]) or FALLBACK, t["id"]))
    counts = {}
    for g, name, area, _ in seen:
        counts[(g, name, area)] = counts.get((g, name, area), 0) + 1
    return sorted((name, area, n) for (g, name, area), n in counts.items())


def brute_satisfaction(data, area):
    tickets = {t["id"]: t for t in data["tickets"]}
    blocked = {p["tickets_id"] for p in data["participants"]
               if p["users_id"] == 233 and p["type"] in (1, 2, 3) and p["tickets_id"] is not None}
    out = {}
    for s in data["surveys"]:
        t = tickets.get(s["tickets_id"])
        if s["satisfaction"] is None or t is None or t["is_deleted"] != 0:
            continue
        if not in_range(t["date"]) or t["id"] in blocked or area_of(t["itilcategories_id"]) != area:
            continue
        out[s["id"]] = (t["id"], area, s["satisfaction"], s["comment"])
    return sorted(out.values(), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=helpdesk())
def test_reports_follow_their_rules(spark, data):
    rows = dict(data)
    rows["categories"] = [dict(id=a, itilcategories_id=b, level=c, completename=d,
                               name=d.split(" > ")[-1]) for a, b, c, d in CATS]
    rows["user_groups"] = [dict(id=10, name="G"), dict(id=11, name="H"), dict(id=12, name="G"),
                           dict(id=40, name="K")]
    tables = make_tables(spark, rows)
    got = sorted(map(tuple, tba.tickets_by_area(tables, START, END, 6).collect()))
    assert got == brute_tickets_by_area(data)
    detail = satisfaction.satisfaction_detail(tables, START, END, "R > A").collect()
    assert sorted(map(tuple, detail), key=repr) == brute_satisfaction(data, "R > A")
