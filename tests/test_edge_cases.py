"""Hand-derived answers on a small fixture that pins down the reports' rules.

The rows are invented for the test.  Dates are 2025-01-01 to 2025-01-31.
"""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from deskpulse.operators import hierarchy
from deskpulse.operators.relational import main_group
from deskpulse.plans import exports, satisfaction, tickets_by_area
from deskpulse.plans.common import ReportInputs
from tests.conftest import make_tables

START, END = dt.date(2025, 1, 1), dt.date(2025, 1, 31)


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


CATEGORIES = [(1, 0, 1, "ORG"), (2, 1, 2, "ORG > IT"), (3, 1, 2, "ORG > HR"),
              (4, 2, 3, "ORG > IT > Net"), (5, 4, 4, "ORG > IT > Net > VPN"),
              (6, 99, 3, "LOST > X > Y")]
TICKETS = [
    (101, "2025-01-01 00:00:00", 6, 0, 5), (102, "2025-01-10 09:00:00", 6, 0, 4),
    (103, "2025-01-31 00:00:00", 6, 0, 2), (104, "2025-01-31 00:00:01", 6, 0, 2),
    (105, "2024-12-31 23:59:59", 6, 0, 2), (106, "2025-01-11 09:00:00", 6, 1, 2),
    (107, "2025-01-12 09:00:00", 5, 0, 2), (108, "2025-01-13 09:00:00", 6, 0, 0),
    (109, "2025-01-14 09:00:00", 6, 0, 1), (110, "2025-01-15 09:00:00", 6, 0, 6),
    (111, "2025-01-16 09:00:00", 6, 0, 3), (112, "2025-01-17 09:00:00", 6, 0, 2),
    (113, "2025-01-18 09:00:00", 1, 0, 2), (114, "2025-01-19 09:00:00", 2, 0, 2),
    (115, None, 6, 0, 2),
]
PARTICIPANTS = [
    (101, 1, 1), (101, 8, 1), (102, 1, 1), (102, 2, 1), (103, 3, 1), (104, 1, 1), (105, 1, 1),
    (106, 1, 1), (107, 1, 1), (108, 1, 1), (109, 1, 1), (110, 1, 1), (111, 233, 1),
    (112, 4, 1), (112, 5, 1), (112, 6, 1), (112, 7, 1), (112, 1, 2), (112, 233, 3),
    (113, 233, 4), (115, 1, 1), (None, 233, 2),
]
USERS = [(1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 0, 0), (5, 1, 1), (6, 1, 0), (7, 1, 0),
         (8, 1, 0), (233, 1, 0)]
MEMBERSHIPS = [(1, 10), (1, 11), (2, 11), (3, 23), (3, 30), (4, 10), (5, 10), (6, 23),
               (7, 9), (7, 10), (8, 10), (233, 10)]
GROUPS = [(10, "Finance"), (11, "Sales"), (23, "Everyone"), (30, "Sales")]
SURVEYS = [(101, 5, "Ótimo"), (102, 4, None), (103, 4, ""), (104, 1, "late"),
           (105, 1, "early"), (106, 1, "deleted"), (107, 3, 'a;b "c"'), (108, 5, "no area"),
           (111, 2, "blocked"), (112, 1, "blocked"), (113, 0, " padded"),
           (114, None, "unanswered")]


def fixture_rows(extra_surveys: list[tuple] = ()) -> dict[str, list[dict]]:
    surveys = [*SURVEYS, *extra_surveys]
    return {
        "categories": [dict(id=a, itilcategories_id=b, level=c, completename=d,
                            name=d.split(" > ")[-1]) for a, b, c, d in CATEGORIES],
        "tickets": [dict(id=a, date=ts(b), status=c, is_deleted=d, itilcategories_id=e)
                    for a, b, c, d, e in TICKETS],
        "participants": [dict(id=i, tickets_id=a, users_id=b, type=c)
                         for i, (a, b, c) in enumerate(PARTICIPANTS, 1)],
        "users": [dict(id=a, is_active=b, is_deleted=c) for a, b, c in USERS],
        "memberships": [dict(id=i, users_id=a, groups_id=b)
                        for i, (a, b) in enumerate(MEMBERSHIPS, 1)],
        "user_groups": [dict(id=a, name=b) for a, b in GROUPS],
        "surveys": [dict(id=i, tickets_id=a, satisfaction=b, comment=c)
                    for i, (a, b, c) in enumerate(surveys, 1)],
    }


@pytest.fixture(scope="module")
def tables(spark):
    return make_tables(spark, fixture_rows())


def test_walk_has_a_row_per_visited_node(tables):
    walk = hierarchy.ancestor_walk(tables.categories).collect()
    assert len(walk) == 9
    per_cat = {}
    for r in walk:
        per_cat[r.cat_id] = per_cat.get(r.cat_id, 0) + 1
    assert per_cat == {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 1}


def test_area_map_takes_nearest_level_two(tables):
    amap = {r.cat_id: r.l2_id for r in hierarchy.area_map(tables.categories).collect()}
    assert amap == {1: None, 2: 2, 3: 3, 4: 2, 5: 2, 6: None}


def test_main_group_is_lowest_eligible_id(tables):
    got = {r.users_id: r.groups_id for r in main_group(tables.memberships).collect()}
    assert got == {1: 10, 4: 10, 5: 10, 8: 10, 233: 10, 2: 11, 3: 30, 7: 9}


def test_tickets_by_area_rows_and_order(tables):
    rows = [tuple(r) for r in tickets_by_area.tickets_by_area(tables, START, END, 6).collect()]
    assert rows == [
        ("Finance", "Sem categoria (nível 2)", 3),
        ("Finance", "ORG > IT", 2),
        ("Finance", "ORG > HR", 1),
        ("Sales", "ORG > IT", 1),
        ("Sales", "ORG > IT", 1),
    ]


def test_whole_end_day_adds_the_last_day(tables):
    rows = tickets_by_area.tickets_by_area(tables, START, END, 6, whole_end_day=True).collect()
    got = {(r.grupo_requisitante, r.categoria_nivel2): r.qtde_chamados for r in rows}
    assert got[("Finance", "ORG > IT")] == 3
    summary = satisfaction.satisfaction_summary(
        ReportInputs(tables), START, END, "ORG > IT").collect()
    assert (summary[0].total, summary[0].media) == (5, 3.2)


def test_satisfaction_detail_rows(tables):
    rows = [tuple(r) for r in
            satisfaction.satisfaction_detail(tables, START, END, "ORG > IT").collect()]
    assert rows == [(101, "ORG > IT", 5, "Ótimo"), (102, "ORG > IT", 4, None),
                    (103, "ORG > IT", 4, ""), (107, "ORG > IT", 3, 'a;b "c"'),
                    (113, "ORG > IT", 0, " padded")]


def test_summary_of_an_area_and_of_an_empty_one(tables):
    labels = {"ORG > IT": "Technology"}
    it = satisfaction.satisfaction_summary(tables, START, END, "ORG > IT", labels).collect()
    assert [tuple(r) for r in it] == [("Technology", START, END, 5, 3.2)]
    hr = satisfaction.satisfaction_summary(tables, START, END, "ORG > HR").collect()
    assert [tuple(r) for r in hr] == [("ORG > HR", START, END, 0, 0.0)]


def test_two_surveys_on_one_ticket_both_count(spark):
    tables = make_tables(spark, fixture_rows([(101, 1, "second")]))
    detail = satisfaction.satisfaction_detail(tables, START, END, "ORG > IT").collect()
    assert [r.ticket_id for r in detail].count(101) == 2
    s = satisfaction.satisfaction_summary(tables, START, END, "ORG > IT").collect()[0]
    assert (s.total, s.media) == (6, 2.83)


def test_repeated_delivery_changes_nothing(spark, tables):
    rows = fixture_rows()
    for table in ("participants", "memberships", "surveys"):
        rows[table] = rows[table] + rows[table]
    doubled = make_tables(spark, rows)
    for fn in (lambda t: tickets_by_area.tickets_by_area(t, START, END, 6),
               lambda t: satisfaction.satisfaction_detail(t, START, END, "ORG > IT")):
        assert sorted(map(tuple, fn(doubled).collect()), key=repr) == \
            sorted(map(tuple, fn(tables).collect()), key=repr)


def test_reversed_range_is_empty(tables):
    assert tickets_by_area.tickets_by_area(tables, END, START, 6).count() == 0


def test_bad_parameters_are_rejected(tables):
    for bad in ({"start": ""}, {"start": "2025-13-01"}, {"status": "x"}, {"status": ""}):
        with pytest.raises(ValueError):
            tickets_by_area.tickets_by_area(tables, **{"start": START, "end": END,
                                                       "status": 6, **bad})


def test_status_text_is_read_as_integer(tables):
    a = tickets_by_area.tickets_by_area(tables, START, END, "6").collect()
    b = tickets_by_area.tickets_by_area(tables, START, END, 6).collect()
    assert a == b


def test_bound_statement_matches_and_treats_text_as_data(spark, tables):
    bound = tickets_by_area.tickets_by_area_bound_sql(spark, tables, START, END, "6").collect()
    assert [tuple(r) for r in bound] == [
        tuple(r) for r in tickets_by_area.tickets_by_area(tables, START, END, 6).collect()]
    hostile = tickets_by_area.tickets_by_area_bound_sql(spark, tables, START, END,
                                                        "6' OR '1'='1")
    assert hostile.count() == 0


def test_cycle_without_level_two_fails(spark):
    rows = {"categories": [dict(id=1, itilcategories_id=2, level=3, completename="A", name="A"),
                           dict(id=2, itilcategories_id=1, level=3, completename="B", name="B")]}
    cats = make_tables(spark, rows).categories
    with pytest.raises(Exception, match="(?i)recursion|limit"):
        hierarchy.area_map(cats).collect()


def _read_text(folder: str) -> str:
    parts = sorted(glob.glob(f"{folder}/part-*"))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_tickets_export_bytes(tables, scratch):
    path = exports.export_tickets_by_area(tables, scratch, START, END, 6)
    assert path.endswith("chamados_por_area_2025-01-01_2025-01-31.csv")
    assert _read_text(path) == (
        "\ufeffGrupo requisitante;Área do chamado;Quantidade de chamados\n"
        "Finance;Sem categoria (nível 2);3\n"
        "Finance;ORG > IT;2\n"
        "Finance;ORG > HR;1\n"
        "Sales;ORG > IT;1\n"
        "Sales;ORG > IT;1\n")


def test_satisfaction_export_bytes(tables, scratch):
    path = exports.export_satisfaction(tables, scratch, START, END, "ORG > IT",
                                       {"ORG > IT": "Technology"})
    assert path.endswith("media_satisfacao2025-01-01_2025-01-31.csv")
    assert _read_text(path) == (
        "\ufeffChamado;Área Responsável;Avaliação da pesquisa;Comentário\n"
        "101;ORG > IT;5;Ótimo\n"
        "102;ORG > IT;4;\n"
        "103;ORG > IT;4;\n"
        '107;ORG > IT;3;"a;b ""c"""\n'
        "113;ORG > IT;0; padded\n"
        "Total chamados: 5;Technology;Média: 3.2;\n")


def test_empty_satisfaction_export_has_header_and_footer(tables, scratch):
    path = exports.export_satisfaction(tables, scratch, START, END, "ORG > HR", single_file=True)
    assert _read_text(path) == (
        "\ufeffChamado;Área Responsável;Avaliação da pesquisa;Comentário\n"
        "Total chamados: 0;ORG > HR;Média: 0.0;\n")


def test_export_per_area_writes_every_area(tables, scratch):
    out = exports.export_satisfaction_all_areas(tables, scratch, START, END).collect()
    got = {r.area: (r.rows_written, r.footer) for r in out}
    assert got == {"ORG > IT": (5, "Total chamados: 5;ORG > IT;Média: 3.2;"),
                   "ORG > HR": (0, "Total chamados: 0;ORG > HR;Média: 0.0;")}
    files = glob.glob(f"{scratch}/area=*/part-*.csv")
    assert len(files) == 2
    it = [f for f in files if "IT" in f][0]
    text = open(it, encoding="utf-8").read()
    assert text.startswith("\ufeffChamado;") and text.endswith(
        "Total chamados: 5;ORG > IT;Média: 3.2;\n")
