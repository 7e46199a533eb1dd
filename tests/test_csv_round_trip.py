"""The export dialect round-trips any comment text through a standard CSV reader.

The comments are random text made up for the test, including separators,
quotes, line breaks, leading '=' or '#', spaces and accents.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskpulse.plans.satisfaction import summarize
from deskpulse.sources.export import export_satisfaction_csv

ALPHABET = st.sampled_from(list("ab ;\"\n\r=#,'çÇé😀\t") + ["x"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(comments=st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)),
                         min_size=1, max_size=8))
def test_comments_round_trip(spark, comments):
    rows = [(i + 1, "A > B", i % 6, c) for i, c in enumerate(comments)]
    detail = spark.createDataFrame(
        rows, "ticket_id long, categoria_nivel2 string, nota_satisfacao int, "
              "comentario_satisfacao string")
    summary = summarize(detail, "A > B", dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out.csv"
    export_satisfaction_csv(detail, summary, path, single_file=True)
    text = "".join(open(p, encoding="utf-8", newline="").read()
                   for p in sorted(glob.glob(f"{path}/part-*")))
    assert text.startswith("\ufeff")
    parsed = list(csv.reader(io.StringIO(text[1:], newline=""), delimiter=";"))
    body = parsed[1:-1]
    assert [int(r[0]) for r in body] == [r[0] for r in rows]
    assert [r[3] for r in body] == [c or "" for c in comments]
    assert parsed[-1][0] == f"Total chamados: {len(rows)}"
