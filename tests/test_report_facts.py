"""Both reports from stored facts equal the reports from the tables; exact export records."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from deskpulse.plans import exports, report_facts, satisfaction
from deskpulse.plans import tickets_by_area as tba
from deskpulse.sources.tables import read_parquet_tables
from tests.conftest import make_tables, normalise

AREA = "TI > SUPORTE"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_from_facts(spark, data_dir, scratch, folder):
    tables = read_parquet_tables(spark, f"{data_dir}/{folder}")
    facts = report_facts.build_report_facts(tables, scratch)
    for start, end, status in (("2025-01-01", "2025-12-31", 6), ("2023-01-01", "2026-12-31", [1, 2])):
        got = report_facts.tickets_by_area_from_facts(facts, tables.user_groups, start, end, status)
        want = tba.tickets_by_area(tables, start, end, status)
        assert normalise(got.collect()) == normalise(want.collect())
    for area in ("ORVANTE > TECNOLOGIA", "no such area"):
        got = report_facts.satisfaction_summary_from_facts(facts, area=area).first()
        want = satisfaction.satisfaction_summary(tables, area=area).first()
        assert tuple(got) == (want.total, want.media)


def test_export_records_are_the_file(spark, scratch):
    comments = ['=1+1;"x"', "a\r\nb", " #c ", None, "", "é😀"]
    tables = make_tables(spark, {
        "categories": [dict(id=1, itilcategories_id=0, level=2, name="s", completename=AREA)],
        "tickets": [dict(id=i, is_deleted=0, itilcategories_id=1, date=dt.datetime(2025, 3, 1))
                    for i in range(1, 7)],
        "surveys": [dict(id=i, tickets_id=i, satisfaction=i % 6, comment=comments[i - 1])
                    for i in range(1, 7)]})
    got = exports.satisfaction_export_bytes(tables, scratch, "2025-01-01", "2025-12-31", AREA)
    records = [r.record for r in got.orderBy("record_number").collect()]
    assert records == [
        "﻿Chamado;Área Responsável;Avaliação da pesquisa;Comentário\n",
        f'1;{AREA};1;"=1+1;""x"""\n', f'2;{AREA};2;"a\r\nb"\n', f"3;{AREA};3; #c \n",
        f"4;{AREA};4;\n", f"5;{AREA};5;\n", f"6;{AREA};0;é😀\n",
        f"Total chamados: 6;{AREA};Média: 2.5;\n"]
    parts = sorted(glob.glob(f"{scratch}/media_satisfacao2025-01-01_2025-12-31.csv/part-*"))
    assert b"".join(open(p, "rb").read() for p in parts).decode() == "".join(records)


def test_area_without_answers(spark):
    args = dict(start="2025-01-05", end="2025-12-31", area=AREA)
    nothing = make_tables(spark, {})
    assert satisfaction.satisfaction_sentence(nothing, **args).first().sentence == (
        "Nenhum chamado com pesquisa respondida para TI > SUPORTE entre 05/01/2025 e 31/12/2025.")
