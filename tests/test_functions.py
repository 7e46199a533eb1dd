"""Column functions, parameter handling and paging."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskpulse.functions import params
from deskpulse.functions.scalar import (
    area_label,
    comment_or_dash,
    comment_preview,
    display_date,
    display_mean,
    round_mean,
    status_label,
    ticket_link,
)
from deskpulse.plans.pages import page_info, page_rows


def test_round_mean_matches_python_round(spark):
    cases = [(33, 8), (107, 40), (89, 40), (1, 3), (5, 1), (0, 7)]
    df = spark.createDataFrame(cases, "s long, n long")
    got = [r.m for r in df.select(round_mean(F.col("s") / F.col("n")).alias("m")).collect()]
    assert got == [round(s / n, 2) for s, n in cases]
    assert got[:3] == [4.12, 2.67, 2.23]


def test_round_mean_of_thousands_drops_separators(spark):
    df = spark.createDataFrame([(12345.678,)], "x double")
    assert df.select(round_mean(F.col("x")).alias("m")).first().m == 12345.68


def test_comment_display(spark):
    long50, long51 = "a" * 50, "b" * 51
    rows = [(None,), ("",), (" ",), (long50,), (long51,), ("e" + "\u0301" * 50,)]
    df = spark.createDataFrame(rows, "c string")
    got = df.select(comment_or_dash(F.col("c")).alias("d"),
                    comment_preview(F.col("c")).alias("p")).collect()
    assert [r.d for r in got[:3]] == ["—", "—", " "]
    assert got[3].p == long50
    assert got[4].p == "b" * 49 + "…"
    assert len(got[5].p) == 50 and got[5].p.endswith("…")


def test_labels_and_links(spark):
    df = spark.createDataFrame([(6, "A > B", 42), (5, "A > C", 7), (None, None, 1)],
                               "s int, a string, t long")
    got = df.select(status_label(F.col("s")).alias("sl"),
                    area_label(F.col("a"), {"A > B": "Bee"}).alias("al"),
                    ticket_link(F.col("t"), "https://x.invalid/?id=").alias("tl")).collect()
    assert [tuple(r) for r in got] == [("Fechado", "Bee", "https://x.invalid/?id=42"),
                                       (None, "A > C", "https://x.invalid/?id=7"),
                                       (None, None, "https://x.invalid/?id=1")]


def test_display_formats(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 9), 3.2)], "d date, m double")
    r = df.select(display_date(F.col("d")).alias("a"), display_date(F.col("d"), "yyyy-MM-dd")
                  .alias("b"), display_mean(F.col("m")).alias("c")).first()
    assert (r.a, r.b, r.c) == ("09/03/2025", "2025-03-09", "3.20")


def test_parameter_parsing():
    assert params.parse_date("2025-01-31") == dt.date(2025, 1, 31)
    assert params.parse_date(dt.datetime(2025, 1, 31, 10)) == dt.date(2025, 1, 31)
    assert params.parse_statuses("6") == (6,)
    assert params.parse_statuses(["1", 2, "2"]) == (1, 2)
    for bad in ("", " ", "31/01/2025", None):
        with pytest.raises(ValueError):
            params.parse_date(bad)
    for bad in ("x", "6;", True, 1.5):
        with pytest.raises(ValueError):
            params.parse_status(bad)


@pytest.mark.parametrize("requested,expected", [
    (None, 1), ("x", 1), (2, 2), ("3", 3), (9, 3), (0, 3), (-1, 3)])
def test_page_resolution(requested, expected):
    assert params.resolve_page(requested, 250, 100) == (expected, 3)


def test_empty_result_has_one_empty_page(spark):
    df = spark.createDataFrame([], "k int")
    rows, number, num_pages, total = page_rows(df, [F.col("k")], 5)
    assert (number, num_pages, total, rows.count()) == (1, 1, 0, 0)
    info = page_info(df, 5).first()
    assert (info.number, info.num_pages, info.has_previous, info.has_next) == (1, 1, False, False)


def test_pages_concatenate_to_the_whole_result(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(250)], "g int, i int")
    order = [F.col("g").asc(), F.col("i").desc()]
    seen = []
    for page in (1, 2, 3):
        rows, number, num_pages, total = page_rows(df, order, page)
        got = sorted(rows.collect(), key=lambda r: r.row_number)
        assert number == page and num_pages == 3 and total == 250
        seen.extend((r.row_number, r.g, r.i) for r in got)
    assert len(seen) == 250 and [s[0] for s in seen] == list(range(1, 251))
    want = sorted(((r.g, r.i) for r in df.collect()), key=lambda x: (x[0], -x[1]))
    assert [(g, i) for _, g, i in seen] == want
    last, *_ = page_rows(df, order, 3)
    assert last.count() == 50


def test_binary_order_is_the_default(spark):
    df = spark.createDataFrame([("Zeta",), ("Ágil",), ("beta",)], "n string")
    assert [r.n for r in df.orderBy("n").collect()] == ["Zeta", "beta", "Ágil"]
    ci = df.orderBy(F.collate(F.col("n"), "UNICODE_CI_AI")).collect()
    assert [r.n for r in ci] == ["Ágil", "beta", "Zeta"]
