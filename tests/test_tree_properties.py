"""The category-tree operators against a plain parent-pointer walk on random forests."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskpulse.operators import hierarchy
from tests.conftest import make_tables


@st.composite
def forests(draw):
    """Random category tables: parents point to lower ids (no cycle), 0 or missing ids."""
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for cid in range(1, n + 1):
        parent = draw(st.one_of(st.just(0), st.integers(1, cid - 1) if cid > 1 else st.just(0),
                                st.integers(100, 105)))
        level = draw(st.one_of(st.none(), st.integers(1, 4)))
        rows.append((cid, parent, level))
    return rows


def brute_area(rows, level):
    by_id = {r[0]: r for r in rows}
    out = {}
    for cid, *_ in rows:
        node, found = by_id[cid], None
        while node is not None:
            if node[2] == level:
                found = node[0]
                break
            node = by_id.get(node[1])
        out[cid] = found
    return out


def brute_closure(rows):
    by_id = {r[0]: r for r in rows}
    pairs = set()
    for cid, *_ in rows:
        node, d = by_id[cid], 0
        while node is not None:
            pairs.add((cid, node[0], d))
            node, d = by_id.get(node[1]), d + 1
    return pairs


def as_tables(spark, rows):
    return make_tables(spark, {"categories": [
        dict(id=c, itilcategories_id=p, level=lv, name=f"n{c}", completename=f"p{c}")
        for c, p, lv in rows]})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=forests(), level=st.integers(1, 3))
def test_area_map_equals_parent_walk(spark, rows, level):
    cats = as_tables(spark, rows).categories
    want = brute_area(rows, level)
    fast = {r.cat_id: r.l2_id for r in hierarchy.area_map(cats, level).collect()}
    assert fast == want
    walk = hierarchy.ancestor_walk(cats, level).where("l2_id IS NOT NULL").collect()
    assert {r.cat_id: r.l2_id for r in walk} == {k: v for k, v in want.items() if v}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=forests())
def test_closure_equals_parent_walk(spark, rows):
    cats = as_tables(spark, rows).categories
    got = {(r.cat_id, r.ancestor_id, r.distance)
           for r in hierarchy.closure(cats).collect()}
    assert got == brute_closure(rows)
