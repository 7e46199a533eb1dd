"""Page numbers, the summary sentence and the comment search, against results written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from deskpulse.functions.params import resolve_page
from deskpulse.plans import exports, pages, satisfaction
from tests.conftest import make_tables

AREA = "TI > SUPORTE"


@pytest.fixture()
def tables(spark):
    comments = ["ΟΔΟΣΑ", "nada", None]
    return make_tables(spark, {
        "categories": [dict(id=1, itilcategories_id=0, level=2, name="s", completename=AREA)],
        "tickets": [dict(id=i, is_deleted=0, itilcategories_id=1, date=dt.datetime(2025, 3, i))
                    for i in (1, 2, 3)],
        "surveys": [dict(id=i, tickets_id=i, satisfaction=i + 1, comment=comments[i - 1])
                    for i in (1, 2, 3)]})


@pytest.mark.parametrize("text", ["--5", "²", "", None, "x"])
def test_texts_that_are_no_number_mean_the_first_page(text):
    assert resolve_page(text, 250, 100) == (1, 3)


def test_search_maps_single_letters(tables):
    assert [r.survey_id for r in satisfaction.survey_comment_search(tables, "ΟΔΟΣ").collect()] == [1]


def test_sentence_and_page_information(tables):
    args = dict(start="2025-03-01", end="2025-03-31", area=AREA)
    assert satisfaction.satisfaction_sentence(tables, **args).first().sentence == (
        "O departamento TI > SUPORTE obteve 3 respostas de pesquisa de satisfação entre "
        "01/03/2025 e 31/03/2025 e obteve uma média de 3.00 na avaliação de pesquisa de satisfação.")
    assert tuple(pages.satisfaction_page_info(tables, page=2, size=2, **args).first()) == (
        2, 2, True, False, 3)


def test_one_area_export_has_its_rows_and_footer(spark, tables, scratch):
    path = exports.export_satisfaction(tables, scratch, "2025-03-01", "2025-03-31", AREA,
                                       single_file=True)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert sum(AREA in line for line in lines) >= 3 and any("ΟΔΟΣΑ" in line for line in lines)
