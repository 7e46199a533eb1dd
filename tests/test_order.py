"""The two reports come back in their documented order on the shared tables."""

from __future__ import annotations

from deskpulse import jobs


def test_tickets_report_order(spark, data_dir):
    rows = jobs.tickets_by_area(spark, f"{data_dir}/sf0.01").collect()
    keys = [(r.grupo_requisitante.encode(), -r.qtde_chamados, r.categoria_nivel2.encode())
            for r in rows]
    assert len(rows) > 100 and keys == sorted(keys)


def test_satisfaction_detail_order(spark, data_dir):
    rows = jobs.satisfaction_detail(spark, f"{data_dir}/sf0.1").collect()
    keys = [(r.categoria_nivel2, r.ticket_id) for r in rows]
    assert len(rows) > 20 and keys == sorted(keys)


def test_page_rows_follow_the_report_order(spark, data_dir):
    page = sorted(jobs.tickets_by_area_page(spark, f"{data_dir}/sf0.01").collect(),
                  key=lambda r: r.row_number)
    report = jobs.tickets_by_area(spark, f"{data_dir}/sf0.01").collect()
    assert [r.row_number for r in page] == list(range(101, 201))
    assert [(r.grupo_requisitante, r.categoria_nivel2, r.qtde_chamados) for r in page] == [
        tuple(r) for r in report[100:200]]
