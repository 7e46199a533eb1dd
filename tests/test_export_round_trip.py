"""Per-area satisfaction files read back equal the detail report of each area."""

from __future__ import annotations

import csv
import glob
import io
import urllib.parse

from deskpulse.plans import exports, satisfaction
from deskpulse.plans.common import ReportInputs
from deskpulse.sources.tables import read_parquet_tables


def test_every_area_file_round_trips(spark, data_dir, scratch):
    inp = ReportInputs(read_parquet_tables(spark, f"{data_dir}/sf0.01"))
    summary = {r.area: r for r in exports.export_satisfaction_all_areas(inp, scratch).collect()}
    areas = {r.area for r in satisfaction.level2_areas(inp.tables.categories).collect()}
    assert set(summary) == areas
    files = glob.glob(f"{scratch}/area=*/part-*.csv")
    assert len(files) == len(areas)
    for path in files:
        area = urllib.parse.unquote(path.split("/area=")[1].split("/")[0])
        text = open(path, encoding="utf-8", newline="").read()
        assert text.startswith("\ufeffChamado;Área Responsável;Avaliação da pesquisa;Comentário\n")
        lines = list(csv.reader(io.StringIO(text[1:], newline=""), delimiter=";"))
        body, footer = lines[1:-1], lines[-1]
        assert ";".join(footer) == summary[area].footer
        assert len(body) == summary[area].rows_written
        want = satisfaction.satisfaction_detail(inp, area=area).collect()
        assert [r[0] for r in body] == [str(w.ticket_id) for w in want]
        assert sorted(body) == sorted([str(w.ticket_id), w.categoria_nivel2,
                                       str(w.nota_satisfacao), w.comentario_satisfacao or ""]
                                      for w in want)
